"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's strength is a weighted sum of its text features, and the probability that one document is preferred to
another is the logistic function of the difference of their strengths. The weights minimise the logistic loss on the
feature differences of the preference pairs. Strengths only define a ranking, so the classification threshold is a
quantile of the strengths across the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import to_binary_array, flatten_bytes, mix64, find_run_offsets
from lotledger.llm.frames import bounded_sample, clean_labels
from lotledger.llm.tasks import make_text_udf
from lotledger.llm.words import Words
from lotledger.session import materialize

MAX_LABELLED = 20_000
MAX_PAIRS = 100_000
WORD_BUCKETS = 64
# One bucket per ASCII byte (0-127), plus one shared by all higher bytes.
BYTE_BUCKETS = 129
NUM_STATISTICS = 8
NUM_FEATURES = NUM_STATISTICS + BYTE_BUCKETS + WORD_BUCKETS

# Quantiles use strength bins of width 1 / _HISTOGRAM_RESOLUTION. Features are bounded, so the bin count is too.
_HISTOGRAM_RESOLUTION = 1024
_TEXT_BITS = 24


@dataclass(frozen=True)
class QualityRanker:
    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return the Bradley-Terry strength of ``text`` (higher is better). Null and empty texts score zero."""
        return make_text_udf(
            lambda texts: pa.array(
                (extract_text_features(texts) * self.weights).sum(axis=1)
            ),
            "double",
        )(text)


def preferences_from_labels(
    labels: DataFrame, max_labelled: int = MAX_LABELLED, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Build pairs of ``better_id`` (label 1) and ``worse_id`` (label 0) from at most ``max_labelled`` documents.

    Documents within each class appear about equally often. Returns no pairs unless both classes are present.
    """
    sample = (
        bounded_sample(clean_labels(labels), ["doc_id"], max_labelled)
        .toArrow()
        .sort_by("doc_id")
    )
    ids = sample["doc_id"].to_numpy()
    is_positive = sample["label"].to_numpy() == 1
    n_pairs = min(max_pairs, int(is_positive.sum() * (~is_positive).sum()))
    rng = np.random.default_rng(0)
    better_ids, worse_ids = (
        rng.permutation(np.resize(ids[mask], n_pairs))
        for mask in (is_positive, ~is_positive)
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"better_id": better_ids, "worse_id": worse_ids})
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2: float = 1e-5,
    max_iter: int = 30,
) -> QualityRanker:
    """Fit a ranker on at most ``max_pairs`` of the ``preferences`` (``better_id``, ``worse_id``), using full texts.

    Executors extract ``NUM_FEATURES`` features per text, and only those are collected. Pairs that reference a null
    or missing document are ignored, and documents are deduplicated by id. With no pairs, all strengths are zero.
    """
    id_cols = ["better_id", "worse_id"]
    pairs = materialize(
        bounded_sample(preferences.select(*id_cols).dropna(), id_cols, max_pairs)
    )
    referenced_ids = pairs.select(
        F.explode(F.array(*id_cols)).alias("doc_id")
    ).distinct()
    feature_table = (
        docs.join(F.broadcast(referenced_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            make_text_udf(_extract_packed_features, "binary")("text").alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = feature_table["doc_id"].to_numpy()
    features = (
        flatten_bytes(feature_table["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, NUM_FEATURES)
    )
    pair_ids = np.array([column.to_numpy() for column in pairs.toArrow().columns])
    better_idx, worse_idx = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    return QualityRanker(
        fit_bradley_terry(features, better_idx, worse_idx, l2, max_iter)
    )


def fit_bradley_terry(
    features: np.ndarray,
    better_idx: np.ndarray,
    worse_idx: np.ndarray,
    l2: float,
    max_iter: int,
) -> np.ndarray:
    """Minimise the mean logistic loss on pairwise feature differences plus an L2 penalty, using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(max_iter):
        gradient = l2 * weights
        hessian = l2 * np.eye(len(weights))
        for batch in np.array_split(
            np.arange(len(better_idx)), 1 + len(better_idx) // 4096
        ):
            differences = (
                features[better_idx[batch]] - features[worse_idx[batch]]
            ).astype(float)
            misrank_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
            gradient -= differences.T @ misrank_prob / max(len(better_idx), 1)
            differences *= np.sqrt(
                misrank_prob * (1 - misrank_prob) / max(len(better_idx), 1)
            )[:, None]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if gradient @ step < 1e-9:
            break
    return weights


def rank_quality(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Return a materialized DataFrame with the ``doc_id`` and ``strength`` of every row.

    Texts are never truncated, and null texts are treated as empty. Duplicate and null ids are kept, other columns
    are ignored, and empty input produces empty output.
    """
    return materialize(docs.select("doc_id", ranker.strength("text").alias("strength")))


def estimate_reject_share(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all documents below the strength threshold that best separates labels 0 and 1.

    If several thresholds tie, their midpoint is used. Returns 0 if no document is labelled 0.
    """
    labelled_df = strengths.join(clean_labels(labels), "doc_id", "left")
    bins, counts, negatives, positives = _build_histogram(
        labelled_df,
        F.count("*"),
        *(F.count_if(F.col("label") == label) for label in (0, 1)),
    )
    if not negatives.any():
        return 0.0
    error_deltas = np.append(0, np.cumsum(positives - negatives))
    best_splits = np.flatnonzero(error_deltas == error_deltas.min())
    lower = np.append(-np.inf, bins)[best_splits[0]]
    upper = np.append(bins, bins[-1] + 1)[best_splits[-1]]
    return float(counts[bins < (lower + upper) / 2].sum() / counts.sum())


def threshold_quality(strengths: DataFrame, reject_share: float) -> DataFrame:
    """Add ``score``, the probability of outranking a document at the ``reject_share`` quantile, and ``predicted``.

    ``predicted`` is 1 where the score is at least 0.5. Documents that tie at the quantile are all kept.
    """
    bins, counts = _build_histogram(strengths, F.count("*"))
    n_rejected_bins = int(
        np.searchsorted(np.cumsum(counts), reject_share * counts.sum() + 0.5)
    )
    edges = (
        np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2])
        if len(bins)
        else np.zeros(2)
    )
    threshold = (
        float(edges[n_rejected_bins] + 1 + edges[n_rejected_bins + 1])
        / 2
        / _HISTOGRAM_RESOLUTION
    )
    scored_df = strengths.withColumn(
        "score", 1 / (1 + F.exp(threshold - F.col("strength")))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_FEATURES`` features per text: length and repetition statistics, and byte and word frequencies."""
    words, n_texts = Words.of(texts), len(texts)
    hashes = words.hashes()
    text_idx = words.text_numbers()
    n_words = np.maximum(words.counts, 1)
    word_bytes = np.bincount(text_idx, words.lengths, n_texts)

    def compute_word_fraction(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, n_texts) / n_words

    def find_duplicates(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the text index of each value that duplicates an earlier one in the same text."""
        keys = np.sort(
            text_indices.astype(np.uint64) << (64 - _TEXT_BITS) | values >> _TEXT_BITS
        )
        return (keys[1:][keys[1:] == keys[:-1]] >> (64 - _TEXT_BITS)).astype(np.int64)

    bigram_hashes = mix64(hashes[:-1] * np.uint64(3) + hashes[1:])
    is_same_text = text_idx[:-1] == text_idx[1:]
    line_starts = find_run_offsets(
        text_idx, np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
    )[:-1]
    n_lines = np.maximum(np.bincount(text_idx[line_starts], minlength=n_texts), 1)
    duplicate_lines = find_duplicates(
        text_idx[line_starts], np.add.reduceat(hashes, line_starts)
    )
    statistics = [
        np.log1p(words.counts) / 8,
        np.log1p(words.counts / n_lines) / 8,
        np.log1p(word_bytes / n_words) / 2,
        compute_word_fraction(text_idx[words.lengths == 1]),
        compute_word_fraction(find_duplicates(text_idx, hashes)),
        compute_word_fraction(
            find_duplicates(text_idx[1:][is_same_text], bigram_hashes[is_same_text])
        ),
        compute_word_fraction(text_idx[1:][is_same_text & (hashes[1:] == hashes[:-1])]),
        np.bincount(duplicate_lines, minlength=n_texts) / n_lines,
    ]

    byte_bucket_offsets = np.repeat(
        np.arange(n_texts) * BYTE_BUCKETS,
        np.diff(words.text_starts, append=len(words.data)),
    )
    byte_counts = np.bincount(
        byte_bucket_offsets + np.minimum(words.data, BYTE_BUCKETS - 1),
        minlength=n_texts * BYTE_BUCKETS,
    )
    byte_counts = byte_counts.reshape(n_texts, BYTE_BUCKETS)
    byte_counts[:, ord(" ")] = 0
    buckets = text_idx * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.int64)
    word_counts = np.bincount(buckets, minlength=n_texts * WORD_BUCKETS).reshape(
        n_texts, WORD_BUCKETS
    )
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in (byte_counts, word_counts)
    ]
    return np.column_stack([*statistics, np.sqrt(frequencies[0]), frequencies[1]])


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return to_binary_array(
        extract_text_features(texts).astype(np.float32).ravel(),
        np.arange(len(texts) + 1) * NUM_FEATURES,
    )


def _build_histogram(strengths: DataFrame, *count_exprs: Column) -> list[np.ndarray]:
    """Return the non-empty strength bins in ascending order, followed by the per-bin values of each count expression."""
    table = (
        strengths.groupBy(
            F.floor(F.col("strength") * _HISTOGRAM_RESOLUTION).alias("step")
        )
        .agg(*count_exprs)
        .toArrow()
    )
    return [column.to_numpy() for column in table.sort_by("step").columns]
