"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013) gives each feature its own
learning rate and keeps a weight at exactly zero until its accumulated gradient exceeds the L1 penalty. Only a few
hundred of millions of features get a nonzero weight, so the model is broadcast and scoring needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.arrays import distinct, mix64
from lotledger.llm.frames import bounded_sample, clean_labels
from lotledger.llm.tasks import releasing_memory, ship_library, make_text_udf
from lotledger.llm.words import WHITE_SPACE, Words, iter_chunk_slices
from lotledger.session import materialize

TOXICITY_THRESHOLD = 0.7
# Hashes this wide almost never collide, so a long clean text does not hit a toxic word's weight by chance.
FEATURE_BITS = 40
# Word prefixes of these byte lengths are also features, so inflected forms share weights. A single harmless word may
# share a prefix with an insult, so a stem that starts two distinct words in a text is an additional feature.
STEM_BYTES = range(3, 11)
# Word pairs at these distances: bigrams, and skip-grams over one word.
PAIR_DISTANCES = (1, 2)

_BIAS_FEATURE = -1
_FEATURE_MASK = (1 << FEATURE_BITS) - 1
_PREFILTER_MASK = (1 << 20) - 1
_PART_MASK = (1 << 3) - 1
_SEPARATORS = WHITE_SPACE + string.punctuation
# The Latin-1, general and CJK punctuation blocks.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters. ``alpha``, ``beta``, ``l1`` and ``l2`` are as defined in the paper.

    Training uses at most ``max_examples`` labelled documents, untruncated. They are split into shards of about
    ``shard_bytes``; one task trains on each shard and the weights are averaged. The ``max_weights`` largest are kept.
    ``prior_documents`` is the document count at which a feature's observed toxic rate and the prior have equal weight.
    """

    alpha: float = 6.0
    beta: float = 0.5
    l1: float = 0.4
    l2: float = 0.001
    epochs: int = 8
    prior_documents: float = 10.0
    max_examples: int = 40_000
    shard_bytes: int = 16 << 20
    max_weights: int = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: feature hashes in ascending order, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[self.features & _PREFILTER_MASK] = True
        candidates = [
            occurrences[prefilter[occurrences & _PREFILTER_MASK]]
            for occurrences in _extract_feature_occurrences(texts)
        ]
        unique_candidates = distinct(np.concatenate(candidates))
        indices, is_known = _search_sorted(
            self.features, unique_candidates & _FEATURE_MASK
        )
        weight_sums = np.bincount(
            unique_candidates[is_known] >> FEATURE_BITS,
            self.weights[indices[is_known]],
            minlength=len(texts),
        )
        return _sigmoid(self.bias + weight_sums)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored on the bias alone."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        probability_udf = make_text_udf(
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)), "double"
        )
        return probability_udf(F.make_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``), where 1 is toxic and 0 is not.

    Identical texts are deduplicated into one example with their mean label, so duplicates cannot dominate training.
    Null labels are ignored, and null text is treated as empty. With no examples, every text scores 0.5.
    """
    sampled_labels = bounded_sample(
        clean_labels(labels), ["doc_id"], settings.max_examples
    )
    examples = materialize(
        docs.select(
            "doc_id", F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
        )
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
    )
    [total_bytes] = examples.agg(F.sum(F.octet_length("text"))).first()
    num_shards = math.ceil((total_bytes or 1) / settings.shard_bytes)
    ship_library(docs.sparkSession.sparkContext)
    mean_weights = dict(
        examples.withColumn("draw", F.xxhash64("text"))
        .groupBy(F.pmod("draw", F.lit(num_shards)))
        .applyInArrow(
            lambda shard: _train_shard(shard, settings), "feature long, weight double"
        )
        .groupBy("feature")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .orderBy(F.col("feature") != _BIAS_FEATURE, F.abs("weight").desc(), "feature")
        .limit(settings.max_weights + 1)
        .collect()
    )
    bias = mean_weights.pop(_BIAS_FEATURE, 0.0)
    features = sorted(mean_weights)
    return ToxicityModel(
        np.array(features, np.int64),
        np.array([mean_weights[feature] for feature in features]),
        bias,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``) for every row.

    Text is never truncated, and a feature counts once however often it occurs. Null and empty texts get the same
    score. Duplicate and null IDs are kept, extra columns are ignored, and empty input gives empty output.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts as toxic. All columns are preserved, whatever their names."""
    return docs.where(model.score("text") < threshold)


class FtrlOptimizer:
    """An FTRL-proximal optimizer. Tracks the adjusted gradient sum and the sum of squared gradients per coordinate."""

    def __init__(self, size: int, settings: FtrlSettings):
        self._settings = settings
        self._evidence = np.zeros(size)
        self._squares = np.zeros(size)

    def weights(self, coordinates: np.ndarray | slice = slice(None)) -> np.ndarray:
        settings = self._settings
        gradient_sums = self._evidence[coordinates]
        inverse_rates = (
            settings.beta + np.sqrt(self._squares[coordinates])
        ) / settings.alpha
        return (np.clip(gradient_sums, -settings.l1, settings.l1) - gradient_sums) / (
            inverse_rates + settings.l2
        )

    def learn(self, coordinates: np.ndarray, values: np.ndarray, label: float) -> None:
        """Run one update step on a sparse example with ``values`` at ``coordinates``, which must be distinct."""
        weights = self.weights(coordinates)
        squares = self._squares[coordinates]
        gradients = (_sigmoid(weights @ values) - label) * values
        updated_squares = squares + gradients**2
        self._evidence[coordinates] += (
            gradients
            - (np.sqrt(updated_squares) - np.sqrt(squares))
            / self._settings.alpha
            * weights
        )
        self._squares[coordinates] = updated_squares


@releasing_memory()
def _train_shard(shard: pa.Table, settings: FtrlSettings) -> pa.Table:
    shard = shard.sort_by("draw")
    labels = shard["label"].to_numpy()
    vocabulary, examples = _index_features(shard["text"].combine_chunks())
    values = _compute_feature_values(
        examples, labels, len(vocabulary), settings.prior_documents
    )
    values[vocabulary == _BIAS_FEATURE] = 1.0
    optimizer = FtrlOptimizer(len(vocabulary), settings)
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(examples)):
            optimizer.learn(examples[row], values[examples[row]], labels[row])
    weights = optimizer.weights() * values
    return pa.table(
        {"feature": vocabulary[weights != 0], "weight": weights[weights != 0]}
    )


def _index_features(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary (the bias plus features found in at least two texts) and each text's indices into it."""
    chunks = [
        (
            row_slice,
            distinct(
                np.concatenate(list(_extract_feature_occurrences(texts[row_slice])))
            ),
        )
        for row_slice in iter_chunk_slices(texts)
    ]
    # Avoid holding the features in memory twice: scan one hash partition at a time, and free each chunk once indexed.
    frequent_features = (
        _find_duplicates(
            np.concatenate(
                [
                    occurrences[occurrences & _PART_MASK == partition] & _FEATURE_MASK
                    for _, occurrences in chunks
                ]
            )
        )
        for partition in range(_PART_MASK + 1)
    )
    vocabulary = np.sort(np.concatenate([[_BIAS_FEATURE], *frequent_features]))
    examples = []
    while chunks:
        row_slice, occurrences = chunks.pop(0)
        split_offsets = np.searchsorted(
            occurrences >> FEATURE_BITS, np.arange(1, row_slice.stop - row_slice.start)
        )
        for features in np.split(occurrences & _FEATURE_MASK, split_offsets):
            indices, is_known = _search_sorted(
                vocabulary, np.append(_BIAS_FEATURE, features)
            )
            examples.append(indices[is_known])
    return vocabulary, examples


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return each duplicated value once, in ascending order. Sorts ``values`` in place to avoid a copy."""
    values.sort()
    is_second_occurrence = values[1:] == values[:-1]
    is_second_occurrence[1:] &= values[1:-1] != values[:-2]
    return values[1:][is_second_occurrence]


def _compute_feature_values(
    examples: Sequence[np.ndarray], labels: np.ndarray, size: int, prior: float
) -> np.ndarray:
    """Scale each feature by how far its smoothed toxic rate is from the base rate across all features.

    A text has around a thousand features, of which only a few are toxic. Without scaling, the rest would dominate.
    """
    doc_counts = np.zeros(size)
    toxic_counts = np.zeros(size)
    for coordinates, label in zip(examples, labels, strict=True):
        doc_counts[coordinates] += 1
        toxic_counts[coordinates] += label
    base_rate = toxic_counts.sum() / doc_counts.sum()
    return np.abs(
        (toxic_counts + prior * base_rate) / (doc_counts + prior) - base_rate
    ) / max(base_rate, 1 - base_rate)


def _extract_feature_occurrences(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the occurrences of each feature type, with the text index packed into the bits above the feature hash."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _SEPARATORS,
    )
    hashes = words.hashes()
    text_bits = words.text_numbers() << FEATURE_BITS

    def hash_features(values: np.ndarray) -> np.ndarray:
        return mix64(values).view(np.int64) & _FEATURE_MASK

    unigrams, word_indices = np.unique(
        text_bits | hash_features(hashes), return_index=True
    )
    yield unigrams
    for length in STEM_BYTES:
        word_indices = word_indices[words.lengths[word_indices] >= length]
        stems = text_bits[word_indices] | hash_features(
            words.stem_hashes(word_indices, length)
        )
        shared_stems = _find_duplicates(stems)
        yield stems
        yield shared_stems & ~_FEATURE_MASK | hash_features(
            (shared_stems & _FEATURE_MASK).view(np.uint64)
        )
    for distance in PAIR_DISTANCES:
        pairs = text_bits[distance:] | hash_features(
            hashes[:-distance] * np.uint64(2 * distance + 1) + hashes[distance:]
        )
        yield pairs[text_bits[distance:] == text_bits[:-distance]]


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in the ascending ``sorted_array`` and a mask of the values found."""
    indices = np.searchsorted(sorted_array, values)
    is_found = indices < len(sorted_array)
    is_found[is_found] = sorted_array[indices[is_found]] == values[is_found]
    return indices, is_found


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
