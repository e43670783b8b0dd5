"""Read and write token ids as binary files that a training job can memory-map.

A folder holds shard files and a Parquet ``manifest`` that lists them in order. The shard layout is little-endian:

    header      magic, bytes per id, number of ids, first doc_id, size in bytes of each of the two indexes
    ids         the concatenated token ids of all documents
    boundaries  each document's start offset, plus the final end offset, Elias-Fano encoded
    doc_ids     each doc_id minus the first, Elias-Fano encoded; documents with a null id come last and have no entry

The two indexes take about two bytes per document, compared with sixteen for arrays of 64-bit integers.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from tillhouse.llm import elias_fano
from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    find_run_offsets,
)
from tillhouse.llm.frames import document_id, map_batches, slice_batches, sanitized_text
from tillhouse.llm.token_ids import id_encoder
from tillhouse.operators.relational import (
    repartition_across_cores,
    add_exclusive_running_totals,
)
from tillhouse.sources.folders import arrow_location
from tillhouse.sources.workspace import stage
from tillhouse.sources.writers import table_exists, write_table

MAGIC = b"TILLIDS1"
_HEADER = struct.Struct("<8sQQqQQ")
_IDS_PER_READ = 2**20
# A word is looked up once per slice of text, so these slices are larger than usual.
_BYTES_PER_ENCODING = 2**22


class ShardReader:
    """Random access to the documents of one open shard file. Only the header and the indexes are read up front."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        header = file.read_at(_HEADER.size, 0).ljust(_HEADER.size)
        magic, self._id_bytes, n_ids, self._first_id, boundary_bytes, doc_id_bytes = (
            _HEADER.unpack(header)
        )
        index_offset = _HEADER.size + n_ids * self._id_bytes
        if (
            magic != MAGIC
            or file.size() != index_offset + boundary_bytes + doc_id_bytes
        ):
            raise ValueError("not a complete shard of token ids")
        self._boundaries = elias_fano.EliasFano(
            file.read_at(boundary_bytes, index_offset)
        )
        self._names = elias_fano.EliasFano(
            file.read_at(doc_id_bytes, index_offset + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def offsets(self, first: int, end: int) -> np.ndarray:
        """Return the starting token offset of each document in ``[first, end)``, plus the final end offset."""
        return self._boundaries.select(np.arange(first, end + 1)).astype(np.int64)

    def ids(self, first: int, end: int) -> np.ndarray:
        """Return the concatenated token ids of the documents in ``[first, end)``."""
        start, stop = (
            self._id_bytes * int(offset)
            for offset in self._boundaries.select([first, end])
        )
        return np.frombuffer(
            self._file.read_at(stop - start, _HEADER.size + start),
            f"<u{self._id_bytes}",
        )

    def doc_ids(self, first: int, end: int) -> pa.Array:
        """Return the ``doc_id`` of each document in ``[first, end)``."""
        non_null_ids = (
            self._names.select(np.arange(first, min(end, len(self._names)))).view(
                np.int64
            )
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(end - first - len(non_null_ids), pa.int64()),
            ]
        )


# An ordered batch of documents as (doc_ids, concatenated token ids, token count per document).
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _write_shard(file: pa.NativeFile, batches: list[_EncodedBatch]) -> tuple[int, int]:
    """Write the batches as one shard and return its document and token counts."""
    doc_ids, ids, sizes = zip(*batches)
    non_null_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    offsets = sizes_to_offsets(np.concatenate(sizes))
    first_id = non_null_ids[0] if len(non_null_ids) else 0
    indexes = [
        elias_fano.encode(offsets),
        elias_fano.encode((non_null_ids - first_id).view(np.uint64)),
    ]
    file.write(
        _HEADER.pack(MAGIC, ids[0].itemsize, offsets[-1], first_id, *map(len, indexes))
    )
    for section in (*ids, *indexes):
        file.write(section)
    return len(offsets) - 1, int(offsets[-1])


def _group_into_shards(
    batches: Iterable[_EncodedBatch], shard_ids: int
) -> Iterator[list[_EncodedBatch]]:
    """Group batches into shards by size. Each document counts as 64 extra ids, which caps shards of empty documents."""
    shard_batches, shard_size = [], 0
    for batch in batches:
        shard_batches.append(batch)
        shard_size += 64 * len(batch[0]) + len(batch[1])
        if shard_size >= shard_ids:
            yield shard_batches
            shard_batches, shard_size = [], 0
    if shard_batches:
        yield shard_batches


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_ids: int = 2**24,
) -> DataFrame:
    """Encode every text, append ``eos_id``, and write shards of about ``shard_ids`` ids in ascending ``doc_id`` order.

    Rows with the same id are ordered by a hash of their text, and null ids sort last. Returns the manifest:
    each shard's ``file``, ``n_documents``, ``n_tokens`` and ``start``, the number of ids in the preceding shards.

    Each task attempt writes uniquely named files, which are committed only by the manifest. A failed or retried
    task can leave orphan files but cannot corrupt the output. Raises ``FileExistsError`` if a manifest already exists.
    """
    spark = docs.sparkSession
    if table_exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    file_system, path = arrow_location(spark, folder)
    broadcast_definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batch(batch: pa.RecordBatch) -> _EncodedBatch:
        encoder = id_encoder(broadcast_definition.value)
        ids, offsets = encoder.encode(batch["text"])
        id_dtype = "<u2" if max(encoder.largest_id, eos_id) < 2**16 else "<u4"
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        return (
            doc_ids,
            np.insert(ids.astype(id_dtype), offsets[1:], eos_id),
            np.diff(offsets) + 1,
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        encoded = map(
            encode_batch, slice_batches(batches, min(shard_ids, _BYTES_PER_ENCODING))
        )
        for shard_index, shard_batches in enumerate(
            _group_into_shards(encoded, shard_ids)
        ):
            file_name = f"{partition_id:06d}-{shard_index:06d}-{attempt_id}.ids"
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{file_name}") as file:
                n_documents, n_tokens = _write_shard(file, shard_batches)
            yield [[partition_id], [file_name], [n_documents], [n_tokens]]

    # The input partition id only serves to split large groups of identical rows, whose order doesn't matter.
    keyed = docs.select(document_id(), sanitized_text(), xxhash64("text").alias("tie"))
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    partitioned = keyed.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys)
    shards = stage(
        map_batches(
            ordered,
            write_partition,
            "slice int, file string, n_documents long, n_tokens long",
        )
    )
    manifest = add_exclusive_running_totals(
        shards, [], ["file"], F.sum, {"start": col("n_tokens")}
    ).drop("slice")
    return write_table(manifest, f"{folder}/manifest", "error")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary value.
    """
    file_system, path = arrow_location(spark, folder)

    def read_shard(shard: ShardReader, shard_start: int) -> Iterator[list]:
        offsets = shard.offsets(0, len(shard))
        for first, end in pairwise(find_run_offsets(offsets[:-1] // _IDS_PER_READ)):
            ids = shard.ids(first, end).astype("<u4")
            batch_offsets = offsets[first : end + 1] - offsets[first]
            ids_column = (
                to_binary_array(ids, 4 * batch_offsets)
                if packed
                else to_list_array(ids, batch_offsets)
            )
            yield [
                shard.doc_ids(first, end),
                shard_start + offsets[first:end],
                np.diff(batch_offsets),
                ids_column,
            ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                yield from read_shard(ShardReader(file), entry["start"])

    manifest = repartition_across_cores(
        spark.read.parquet(f"{folder}/manifest").select("file", "start"), "file"
    )
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        manifest,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )
