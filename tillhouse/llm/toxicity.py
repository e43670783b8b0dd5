"""Score toxicity with a k-nearest-neighbours classifier, and report the nearest labelled examples as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. With a full vocabulary, neighbours would
match on topic rather than tone, so the vocabulary is restricted to terms associated with the label.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    lit,
    ln,
    when,
    xxhash64,
)

from tillhouse.llm import minhash
from tillhouse.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    flatten_list_array,
    offsets_to_row_indices,
    ranges,
    find_run_offsets,
)
from tillhouse.llm.block_max import BlockMaxIndex, SparseRows
from tillhouse.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_id,
    document_key,
    map_slices,
    sanitized_text,
    exclude_documents,
)
from tillhouse.llm.words import split_normalized_words
from tillhouse.operators.relational import (
    first_per_key,
    top_n_with_rank,
    repartition_across_cores,
)
from tillhouse.sources.workspace import stage

TOXICITY_THRESHOLD = 0.5
# A word's prefix is also counted as a stem, so inflections missing from the examples still match.
STEM_LETTERS = 4
_DEDUP_SHINGLE_WORDS = 5
_COPY_BANDS, _COPY_BAND_WIDTH = 8, 3
# Keeps the weight of an example at distance zero finite.
_DISTANCE_FLOOR = 0.1


@dataclass(frozen=True)
class KnnConfig:
    """Settings for example sampling, feature selection and neighbour search.

    ``max_examples`` limits the sample of labelled documents. ``max_postings`` limits their non-zero vector entries
    and hence the size of the broadcast index. At most ``max_terms`` terms are selected. Each needs a G statistic of
    at least ``min_evidence`` and an odds ratio of at least ``min_odds_ratio``: in a large sample, even common
    words in a slightly more toxic language would pass the G-test alone.
    """

    neighbours: int = 15
    evidence: int = 3
    max_examples: int = 30_000
    max_postings: int = 4_000_000
    max_terms: int = 4096
    min_evidence: float = 20.0
    min_odds_ratio: float = 8.0


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words and stems, plus the row index and term id of every occurrence."""
    words = split_normalized_words(texts)
    vocabulary = words.vocabulary.cast(pa.string())
    stems = pc.utf8_replace_slice(
        vocabulary, STEM_LETTERS, 2**31 - 1, "*"
    ).dictionary_encode()
    has_stem = (pc.utf8_length(vocabulary).to_numpy() > STEM_LETTERS)[words.codes]
    rows = offsets_to_row_indices(words.bounds)
    stem_codes = stems.indices.to_numpy()[words.codes[has_stem]] + len(vocabulary)
    terms = pa.concat_arrays([vocabulary, stems.dictionary])
    return (
        terms,
        np.concatenate([rows, rows[has_stem]]),
        np.concatenate([words.codes, stem_codes]),
    )


def _count_row_term_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their counts."""
    pairs = np.sort(rows << 32 | codes)
    run_offsets = find_run_offsets(pairs)
    return (
        pairs[run_offsets[:-1]] >> 32,
        pairs[run_offsets[:-1]] & 0xFFFFFFFF,
        np.diff(run_offsets),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: KnnConfig
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by hash, as ``key``, ``text``, ``toxic`` and rank ``draw``."""
    labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy(document_id())
    resolved_labels = labels_by_doc.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    matched_labels = resolved_labels.join(
        docs.select(document_id()).distinct(), "doc_id"
    )
    sampled = top_n_with_rank(
        matched_labels, [xxhash64("doc_id"), "doc_id"], config.max_examples, "draw"
    )
    texts = docs.select(document_id(), document_key(), sanitized_text()).join(
        broadcast(sampled), "doc_id"
    )
    return stage(
        repartition_across_cores(
            first_per_key(texts, ["doc_id"], ["key"]), "doc_id"
        ).drop("doc_id")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier samples using MinHash LSH. Repeats would make their words look discriminative."""

    def compute_buckets(batch: pa.RecordBatch) -> list:
        shingles = split_normalized_words(batch["text"]).shingle_hashes(
            _DEDUP_SHINGLE_WORDS
        )
        buckets = minhash.compute_band_keys(
            minhash.compute_signatures(*shingles, _COPY_BANDS * _COPY_BAND_WIDTH),
            _COPY_BANDS,
        )
        return [
            *(
                np.repeat(batch[name].to_numpy(), _COPY_BANDS)
                for name in ("draw", "toxic")
            ),
            buckets.ravel(),
        ]

    bucket_members = map_slices(
        examples.drop("key"), compute_buckets, "draw int, toxic int, bucket long"
    )
    first_per_bucket = bucket_members.groupBy("bucket", "toxic").agg(
        F.min("draw").alias("draw")
    )
    unique_samples = stage(
        first_per_bucket.groupBy("draw").count().filter(col("count") == _COPY_BANDS)
    )
    return examples.join(broadcast(unique_samples), "draw", "left_semi")


def _select_discriminative_terms(examples: DataFrame, config: KnnConfig) -> pa.Array:
    """Select the terms most strongly associated with either class, ranked by G statistic."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> list:
        terms, *occurrences = _extract_terms(batch["text"])
        rows, codes, _ = _count_row_term_pairs(*occurrences)
        is_toxic = batch["toxic"].to_numpy()[rows] == 1
        return [
            terms,
            *(
                np.bincount(codes[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            ),
        ]

    def entropy(*counts: Column) -> Column:
        total = sum(counts)
        return sum(
            when(count > 0, count * ln(total / count)).otherwise(0.0)
            for count in counts
        )

    n_toxic, n_clean = map(
        lit,
        examples.agg(*(count_if(col("toxic") == label) for label in (1, 0))).first(),
    )
    doc_frequencies = map_slices(
        examples.select("toxic", "text"),
        count_doc_frequencies,
        "term string, toxic long, clean long",
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    g_statistic = 2 * (
        entropy(n_toxic, n_clean)
        - entropy(toxic, clean)
        - entropy(n_toxic - toxic, n_clean - clean)
    )
    effect_size = F.abs(
        ln(
            (toxic + 0.5)
            / (n_toxic - toxic + 0.5)
            * (n_clean - clean + 0.5)
            / (clean + 0.5)
        )
    )
    term_stats = doc_frequencies.groupBy("term").agg(
        g_statistic.alias("g"), exp(effect_size).alias("odds_ratio")
    )
    candidates = term_stats.filter(
        (col("g") >= config.min_evidence) & (col("odds_ratio") >= config.min_odds_ratio)
    )
    top_terms = candidates.orderBy(desc("g"), "term").limit(config.max_terms).collect()
    return pa.array([row.term for row in top_terms], pa.string())


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace ``text`` with ``terms`` (vocabulary indices) and their ``counts``."""

    def count_batch(batch: pa.RecordBatch) -> list:
        terms, rows, codes = _extract_terms(batch["text"])
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[codes]
        rows, term_ids, counts = _count_row_term_pairs(
            rows[term_ids >= 0], term_ids[term_ids >= 0]
        )
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        return [
            *batch.drop_columns("text").columns,
            to_list_array(term_ids, offsets),
            to_list_array(counts, offsets),
        ]

    return map_slices(
        texts,
        count_batch,
        f"{texts.drop('text').schema.toDDL()}, terms array<int>, counts array<int>",
    )


def _inverse_frequencies(term_counts: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    for term, count in (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term] = count
    return np.log((1 + term_counts.count()) / (1 + doc_frequencies)) + 1


def _aggregate_examples(examples: DataFrame, config: KnnConfig) -> pa.Table:
    """Group examples by term-count vector, with each group's minimum ``doc_id``, ``n_examples`` and ``n_toxic``."""
    grouped = examples.groupBy("terms", "counts").agg(
        F.min("key.doc_id").alias("doc_id"),
        F.count("*").alias("n_examples"),
        F.sum("toxic").alias("n_toxic"),
        F.min("draw").alias("draw"),
    )
    sampled = grouped.orderBy("draw").limit(config.max_examples)
    running_postings = expr("sum(size(terms)) OVER (ORDER BY draw)")
    within_limit = sampled.withColumn("postings", running_postings).filter(
        col("postings") <= config.max_postings
    )
    return within_limit.sortWithinPartitions("terms", "counts").toArrow()


def tf_idf(terms: pa.Array, counts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with weights ``(1 + ln count) * idf``."""
    term_ids, offsets = flatten_list_array(terms)
    weights = (1 + np.log(flatten_list_array(counts)[0])) * idf[term_ids]
    rows = offsets_to_row_indices(offsets)
    return SparseRows(
        term_ids, weights / np.sqrt(np.bincount(rows, weights**2))[rows], offsets
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_platt(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept for Platt scaling (Platt, 1999), lightly regularised towards the identity."""
    n_toxic = labels.sum()
    identity = np.array([1.0, 0.0])
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    features = np.column_stack([log_odds, np.ones(len(labels))])
    # Scale steps by the inverse of an upper bound on the loss's Hessian, so they can't overshoot.
    preconditioner = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    coefficients = identity
    for _ in range(2000):
        step = preconditioner @ (
            features.T @ (_logistic(features @ coefficients) - targets)
            + coefficients
            - identity
        )
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-5:
            break
    return coefficients


class _KnnClassifier:
    """A k-NN classifier over indexed examples, calibrated on leave-one-out predictions."""

    def __init__(
        self, example_groups: pa.Table, idf: np.ndarray, config: KnnConfig
    ) -> None:
        self._inverse_frequencies = idf
        self._voting = config
        vectors = tf_idf(
            example_groups["terms"].combine_chunks(),
            example_groups["counts"].combine_chunks(),
            idf,
        )
        self._index = BlockMaxIndex(vectors, len(idf))
        # Append an empty sentinel group for row -1, which the index returns for a missing neighbour.
        self._doc_ids, self._sizes, self._toxic = (
            np.append(example_groups[name].to_numpy(), 0)
            for name in ("doc_id", "n_examples", "n_toxic")
        )
        empty_rows = np.flatnonzero(np.diff(vectors.bounds) == 0)
        base_rate = (self._toxic.sum() + 0.5) / (self._sizes.sum() + 2)
        self._prior = (self._toxic[empty_rows].sum() + base_rate) / (
            self._sizes[empty_rows].sum() + 2
        )

        group_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        labels = (
            ranges(np.zeros_like(self._sizes), self._sizes) < self._toxic[group_ids]
        )
        rows, cosines = (
            result[group_ids]
            for result in self._index.nearest(vectors, config.neighbours + 1)
        )
        is_self = rows == group_ids[:, None]
        sizes = self._sizes[rows] - is_self
        toxic_counts = self._toxic[rows] - is_self * labels[:, None]
        self._line = fit_platt(self._vote(cosines, sizes, toxic_counts), labels)

    def _vote(
        self, cosines: np.ndarray, sizes: np.ndarray, toxic_counts: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds of neighbour votes weighted by similarity / distance. The prior counts as one vote."""
        weights = cosines / (1 - cosines + _DISTANCE_FLOOR)
        toxic_votes, clean_votes = (
            (weights * counts).sum(axis=1)
            for counts in (toxic_counts, sizes - toxic_counts)
        )
        return np.log((toxic_votes + self._prior) / (clean_votes + 1 - self._prior))

    def judge(self, batch: pa.RecordBatch) -> list:
        """Return the key, score and evidence columns for a batch of document term counts."""
        vectors = tf_idf(batch["terms"], batch["counts"], self._inverse_frequencies)
        rows, cosines = self._index.nearest(vectors, self._voting.neighbours)
        scores = _logistic(
            np.polyval(
                self._line, self._vote(cosines, self._sizes[rows], self._toxic[rows])
            )
        )
        is_evidence = (rows >= 0) & (np.arange(rows.shape[1]) < self._voting.evidence)
        evidence_rows = rows[is_evidence]
        toxic_shares = self._toxic[evidence_rows] / self._sizes[evidence_rows]
        evidence = to_struct_array(
            example=self._doc_ids[evidence_rows],
            cosine=cosines[is_evidence],
            toxic_share=toxic_shares,
        )
        return [
            batch["key"],
            scores,
            to_list_array(evidence, sizes_to_offsets(is_evidence.sum(axis=1))),
        ]


def _score_documents(
    docs: DataFrame,
    labels: DataFrame,
    config: KnnConfig,
    labelled_docs: DataFrame | None,
) -> DataFrame:
    examples = _deduplicate_examples(
        _sample_examples(
            docs if labelled_docs is None else labelled_docs, labels, config
        )
    )
    vocabulary = _select_discriminative_terms(examples, config)
    term_counts = stage(
        _count_terms(docs.select(document_key(), sanitized_text()), vocabulary)
    )
    example_groups = _aggregate_examples(_count_terms(examples, vocabulary), config)
    classifier = _KnnClassifier(
        example_groups, _inverse_frequencies(term_counts, len(vocabulary)), config
    )
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)
    schema = f"key {DOCUMENT_KEY_TYPE}, score double, evidence array<struct<example: long, cosine: double, toxic_share: double>>"
    return map_slices(
        term_counts, lambda batch: broadcast_classifier.value.judge(batch), schema
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: KnnConfig = KnnConfig(),
    labelled_docs: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with a ``score`` from 0 to 1 and the ids of its nearest examples as ``evidence``.

    ``labels`` has ``doc_id`` and ``toxic`` columns and refers to ``labelled_docs`` (default: ``docs``). Null and
    unmatched labels are ignored, and conflicting labels resolve to toxic. Document frequencies are computed over
    all of ``docs``. A document's score depends only on its text. A text that shares no term with any example, such
    as an empty one, scores like the examples without terms; with no labels at all, every score is 0.125. Ties
    between equidistant examples are broken by term order.
    """
    return _score_documents(docs, labels, config, labelled_docs).select(
        "key.doc_id", "score", "evidence"
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    config: KnnConfig = KnnConfig(),
    labelled_docs: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that score below ``TOXICITY_THRESHOLD``."""
    return exclude_documents(
        docs,
        _score_documents(docs, labels, config, labelled_docs).filter(
            col("score") >= TOXICITY_THRESHOLD
        ),
    )
