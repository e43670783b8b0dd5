"""Shuffle many small fixed-size records by packing those with the same target partition into one row."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.arrays import to_binary_array, flatten_binary_array, find_run_offsets
from tillhouse.llm.frames import map_batches
from tillhouse.operators.relational import get_parallelism

PACKET_SCHEMA = "bucket int, records binary"
# Each bucket is sorted in memory by a single task.
RECORDS_PER_BUCKET = 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def choose_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Choose a bucket count that keeps buckets small and uses the cluster's full parallelism."""
    return max(math.ceil(n_records / RECORDS_PER_BUCKET), get_parallelism(spark))


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to buckets using their high 32 bits."""
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def to_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Combine column arrays into a NumPy structured array."""
    return np.asarray(np.rec.fromarrays(fields, dtype)).view(dtype)


def pack(records: np.ndarray, buckets: np.ndarray) -> list:
    """Pack records into one packet per bucket and return the ``bucket`` and ``records`` columns."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    run_offsets = find_run_offsets(buckets[order])
    return [
        buckets[order[run_offsets[:-1]]],
        to_binary_array(
            records.take(order).view(np.uint8), run_offsets * records.itemsize
        ),
    ]


def pack_batched(chunks: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[list]:
    """Buffer small chunks before calling ``pack``, so that packets stay large even with many buckets."""
    buffer, n_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_records += len(chunk[0])
        if n_records >= RECORDS_PER_BUCKET // 2:
            yield pack(*map(np.concatenate, zip(*buffer)))
            buffer, n_records = [], 0
    if buffer:
        yield pack(*map(np.concatenate, zip(*buffer)))


def exchange(
    packets: DataFrame,
    n_buckets: int,
    dtype: np.dtype,
    func: Callable[[np.ndarray], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Repartition packets by bucket and apply ``func`` to each bucket's records. Record order is not guaranteed."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Sequence]:
        buffer = bytearray()
        for batch in batches:
            buffer += flatten_binary_array(batch["records"])[0].data
        return func(np.frombuffer(buffer, dtype)) if buffer else []

    return map_batches(
        packets.repartitionById(n_buckets, "bucket"), process_partition, schema
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it.

    Otherwise the files remain until the next garbage collection, so a loop needs disk space for all its iterations
    at once. This is safe when every iteration writes a table. At worst, other queries in the session lose the
    ability to reuse a completed shuffle.
    """
    is_configured = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None
    if not is_configured:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
