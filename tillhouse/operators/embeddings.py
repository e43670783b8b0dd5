"""Embed text with a user-supplied model, incrementally update stored vectors, and audit them."""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    struct,
    try_element_at,
    when,
)

from tillhouse.operators.inference import BatchModel
from tillhouse.operators.relational import repartition_across_cores

VECTOR = "vector"
STATUS_OK = "OK"
PENDING = "PENDING"


@dataclass(frozen=True)
class Embedder:
    """A model that encodes each text in a batch as a vector of length ``dimensions``.

    ``encode`` is a function of the texts, or a ``BatchModel`` if the model needs per-task initialization.
    """

    dimensions: int
    encode: Callable[[Sequence[str]], Sequence[Sequence[float]]] | BatchModel

    @property
    def model(self) -> BatchModel:
        encode = self.encode
        return (
            encode
            if isinstance(encode, BatchModel)
            else BatchModel(lambda: encode, batch_size=256)
        )


def make_hashing_embedder(dimensions: int = 768) -> Embedder:
    """Create an offline feature-hashing embedder that counts lowercased ASCII alphanumeric tokens by MD5 bucket.

    It captures lexical overlap, not semantic similarity.
    """

    def encode(texts: Sequence[str]) -> np.ndarray:
        token_counts = [
            Counter(re.findall(rb"[a-z0-9]+", text.encode().lower())) for text in texts
        ]
        buckets = {
            token: int.from_bytes(hashlib.md5(token).digest()[:4]) % dimensions
            for token in set().union(*token_counts)
        }
        vectors = np.zeros((len(texts), dimensions))
        for vector, counts in zip(vectors, token_counts):
            np.add.at(
                vector, [buckets[token] for token in counts], list(counts.values())
            )
        return vectors

    return Embedder(dimensions, encode)


DEFAULT_EMBEDDER = make_hashing_embedder()


def embed_text(
    df: DataFrame,
    text_column: str,
    embedder: Embedder = DEFAULT_EMBEDDER,
    leave_pending: bool = False,
) -> DataFrame:
    """Add a ``vector`` column with each text's embedding, or null if the text is null.

    An embedder error or dimension mismatch fails the query, because missing vectors would silently drop search
    results. With ``leave_pending``, the affected rows get a null vector instead.
    """
    model = embedder.model
    dimensions = embedder.dimensions

    def validate_vector(output: object) -> np.ndarray | None:
        if np.shape(output) == (dimensions,):
            return np.asarray(output, np.float32)
        if leave_pending:
            return None
        raise ValueError(f"the embedder gave no vector of {dimensions} numbers")

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = model.start(isolate_failures=leave_pending)
        for batch in batches:
            texts = batch.drop_null().unique().to_pylist()
            vectors = dict(zip(texts, map(validate_vector, encode(texts))))
            yield pa.array(
                [vectors.get(text) for text in batch.to_pylist()],
                pa.list_(pa.float32()),
            )

    # Marked non-deterministic so that the optimizer never calls the model a second time for a filter.
    return df.withColumn(VECTOR, embed.asNondeterministic()(text_column))


def compute_embedding_changes(
    documents: DataFrame,
    stored: DataFrame,
    key: str,
    text_column: str,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Return the rows to upsert so stored embeddings match ``documents``, each with a ``status`` and ``action``.

    Only rows with a new key, changed text or pending vector are embedded. Rows where only other columns changed keep
    their vector and get the action ``unchanged``.
    """
    existing = stored.select(key, struct(*documents.columns).alias("stored"), VECTOR)
    joined = documents.join(existing, key, "left")
    is_current = col(VECTOR).isNotNull() & col(text_column).eqNullSafe(
        col("stored")[text_column]
    )
    metadata_updates = joined.filter(
        is_current & (struct(*documents.columns) != col("stored"))
    )
    action = when(col("stored").isNull(), "inserted").otherwise("updated")
    stale = joined.filter(~is_current).select(
        *documents.columns, action.alias("action")
    )
    embedded = embed_text(
        repartition_across_cores(stale, key), text_column, embedder, leave_pending=True
    )
    changes = embedded.unionByName(
        metadata_updates.drop("stored").withColumn("action", lit("unchanged"))
    )
    return changes.withColumn(
        "status", when(col(VECTOR).isNull(), PENDING).otherwise(STATUS_OK)
    )


def audit_vectors(df: DataFrame, vector_column: str, dimensions: int) -> DataFrame:
    """Replace a vector column with its size, its ``state``, and its first and last components."""
    size = array_size(vector_column)
    state = (
        when(size == dimensions, "completed")
        .when(size > 0, "wrong_size")
        .otherwise("pending")
    )
    components = {
        name: F.round(try_element_at(vector_column, lit(position)).cast("double"), 4)
        for name, position in (("first_component", 1), ("last_component", -1))
    }
    return df.withColumns({"dimensions": size, "state": state, **components}).drop(
        vector_column
    )


def summarize_vector_audit(audit: DataFrame) -> DataFrame:
    """Aggregate the output of ``audit_vectors`` into one summary row."""
    states = ("completed", "pending", "wrong_size")
    return audit.agg(
        count("*").alias("total_rows"),
        *(
            count_if(col("state") == state).alias(f"{state}_vectors")
            for state in states
        ),
        F.max("dimensions").alias("max_dimensions"),
    )
