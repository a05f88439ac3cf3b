"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions can be shifted by the same amount,
less than the period, so that both fall in the set. Two equal windows, wherever they start, therefore share a shorter
n-gram at the same offset that starts on a cover position in both texts. That n-gram is an anchor. For 50-word
windows, 6 out of every 31 positions are anchors, and no match is missed.

1. Hash and shuffle only the anchors. Each anchor also carries a hash of its context, the span covered by all windows
   that contain it. If an earlier document has the same anchor and context, all of those windows are duplicates. This
   resolves exact copies and the interior of long passages.
2. If documents share an anchor but its context differs, the anchor is contested, and each window containing it gets
   its own 128-bit hash. Among equal windows, all except those with the smallest ``doc_id`` are duplicates.
3. Remove the words covered by duplicate windows.

Occurrences are never compared pairwise. Each task deduplicates locally before both shuffles, so however many
documents contain a passage, its hash key receives about one row per chunk of a few thousand documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    mix64,
    ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from lotledger.llm.frames import apply_preserving_columns
from lotledger.llm.tasks import Batches, map_batches
from lotledger.llm.words import WindowHasher, Words, iter_text_chunks

WINDOW_WORDS = 50
# Minimal difference covers by period. In each, every non-zero difference occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Task-local state of an occurrence: undecided, needs a window-level comparison, or confirmed duplicate.
_OPEN, _CONTESTED, _REPEATED = range(3)
# Larger chunks resolve more duplicates locally, before the shuffle.
_CHUNK_BYTES = 8 << 20
_TAGS = 1 << 20
_OCCURRENCE_SCHEMA = (
    "high long, low long, doc_id long, state long, position long, more array<long>"
)
_REMOVAL_STATS_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start long, stop long>>"
)


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor layout for ``window``-word windows. Anchors span at least a third of a window to stay selective."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, 2 * self.window // 3)
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def is_anchor(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]

    def windows_through(
        self, words: Words, text_idx: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices in ``words`` of the first and last window containing each anchor."""
        first = np.maximum(anchors - (self.period - 1), 0)
        last = np.minimum(anchors, words.counts[text_idx] - self.window)
        return words.bounds[text_idx] + first, words.bounds[text_idx] + last


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove and report every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed_spans``, whose ``start`` and
    exclusive ``stop`` are zero-based word indices. Windows are matched against the input, not the deduplicated text.
    Whitespace following a removed span is removed with it; the rest of the text is unchanged.

    A null text stays null and, like an empty one, has no words. Long texts are searched in full. Repetition within a
    document, or between rows that share an id, is not removed; each such row is evaluated on its own text. Rows with
    a null id are excluded from matching and left intact. Other columns are ignored. Empty input gives empty output.
    """
    return _deduplicate_substrings(docs.select("doc_id", "text"), window)


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate ``text`` as in ``find_duplicate_spans``, preserving all rows and the other columns of ``docs``."""
    return apply_preserving_columns(
        docs, ["doc_id", "text"], lambda rows: _deduplicate_substrings(rows, window)
    )


def _deduplicate_substrings(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window must have at least one word")
    scheme = AnchorScheme(window)
    # Both joins use this DataFrame, so Spark shuffles the texts once and reuses the exchange.
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    anchors = map_batches(
        docs_with_id.select("doc_id", "text"),
        lambda rows: _hash_anchors(rows, scheme),
        _OCCURRENCE_SCHEMA,
    )
    candidate_docs = docs_with_id.join(
        _find_shared_anchors(anchors).hint("shuffle_hash"), "doc_id"
    )
    windows = map_batches(
        candidate_docs, lambda rows: _hash_windows(rows, scheme), _OCCURRENCE_SCHEMA
    )
    annotated_docs = docs_with_id.join(
        _find_duplicate_windows(windows).hint("shuffle_hash"), "doc_id", "left"
    )

    all_docs = docs.where(F.col("doc_id").isNull()).unionByName(
        annotated_docs, allowMissingColumns=True
    )
    doc_fields = all_docs.drop("positions").schema.toNullable().fields
    schema = StructType(doc_fields + StructType.fromDDL(_REMOVAL_STATS_SCHEMA).fields)
    return map_batches(
        all_docs,
        lambda rows: (_remove_spans(chunk, window) for chunk in iter_text_chunks(rows)),
        schema,
    )


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Collect each document's ``repeated`` (duplicate context) and ``contested`` (windows need comparing) anchors."""
    anchor_window = Window.partitionBy("high")

    def has_multiple_values(column: str) -> Column:
        return F.min(column).over(anchor_window) < F.max(column).over(anchor_window)

    any_contested = F.bool_or(F.col("state") == _CONTESTED).over(anchor_window)
    return (
        anchors.withColumns(
            {
                "is_shared": has_multiple_values("doc_id"),
                "is_disputed": any_contested,
                "differs": has_multiple_values("low"),
            }
        )
        .where(
            F.col("is_shared") | F.col("is_disputed") | (F.col("state") == _REPEATED)
        )
        .withColumn("is_repeat", _is_duplicate())
        .withColumn(
            "is_contested",
            ~F.col("is_repeat") & (F.col("is_disputed") | F.col("differs")),
        )
        .where(F.col("is_repeat") | F.col("is_contested"))
        .groupBy("doc_id")
        .agg(
            _collect_positions("is_repeat").alias("repeated"),
            _collect_positions("is_contested").alias("contested"),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    duplicates = windows.withColumn("is_repeat", _is_duplicate()).where("is_repeat")
    return duplicates.groupBy("doc_id").agg(
        _collect_positions("is_repeat").alias("positions")
    )


def _is_duplicate() -> Column:
    return (F.col("state") == _REPEATED) | (
        F.min("doc_id").over(Window.partitionBy("high", "low")) < F.col("doc_id")
    )


def _collect_positions(flag_column: str) -> Column:
    """Collect a document's positions where ``flag_column`` is true. Its word count bounds the size of the result."""
    row_positions = F.concat(F.array("position"), F.coalesce("more", F.array()))
    return F.flatten(F.collect_list(F.when(F.col(flag_column), row_positions)))


class _Occurrences(NamedTuple):
    """Hashed n-grams in columnar form. For anchors, ``high`` is the anchor hash and ``low`` is the context hash."""

    high: np.ndarray
    low: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    def earliest(self, *hashes: np.ndarray) -> np.ndarray:
        """For each row, return the index of a row with the smallest ``doc_id`` among those with equal ``hashes``."""
        order = np.argsort(hashes[0])
        group_offsets = find_run_offsets(*(values[order] for values in hashes))
        group_idx = offsets_to_row_indices(group_offsets)
        doc_ids = self.doc_id[order]
        is_earliest = (
            doc_ids == np.minimum.reduceat(doc_ids, group_offsets[:-1])[group_idx]
        )
        earliest_by_group = np.empty(len(group_offsets), np.int64)
        earliest_by_row = np.empty(len(order), np.int64)
        earliest_by_group[group_idx[is_earliest]] = order[is_earliest]
        earliest_by_row[order] = earliest_by_group[group_idx]
        return earliest_by_row

    def for_shuffle(self, state: np.ndarray, is_witness: np.ndarray) -> pa.RecordBatch:
        """Build the batch to shuffle. ``is_witness`` marks the chunk's earliest occurrences of each hash.

        Only those rows keep their hashes for matching across tasks; the rest are keyed by a hash of their ``doc_id``.
        Rows that then differ only in position are merged, with the additional positions stored in ``more``.
        """
        doc_id_hash = mix64(self.doc_id.view(np.uint64))
        high = np.where(is_witness, self.high, doc_id_hash)
        low = np.where(is_witness, self.low, 0)
        order = np.argsort(high + mix64(low + doc_id_hash) + state.astype(np.uint64))
        columns = {
            "high": high.view(np.int64),
            "low": low.view(np.int64),
            "doc_id": self.doc_id,
            "state": state,
        }
        group_offsets = find_run_offsets(
            *(values[order] for values in columns.values())
        )
        first_idx = order[group_offsets[:-1]]
        extra_counts = np.diff(group_offsets) - 1
        extra_positions = to_list_array(
            self.position[np.delete(order, group_offsets[:-1])],
            lengths_to_offsets(extra_counts),
        )
        merged = {name: values[first_idx] for name, values in columns.items()} | {
            "position": self.position[first_idx]
        }
        return pa.record_batch(
            merged | {"more": pc.if_else(extra_counts > 0, extra_positions, None)}
        )


class _Chunk:
    """A record batch and its words. Positions pack a word index (high bits) with a hash of the text (low bits).

    The hash distinguishes the positions of rows that share an id but have different texts.
    """

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.words = Words.of(rows["text"])
        texts = np.split(self.words.data, self.words.text_starts[1:])
        self._tags = np.array([zlib.crc32(text) % _TAGS for text in texts])

    def occurrences(
        self,
        text_idx: np.ndarray,
        starts: np.ndarray,
        high: np.ndarray,
        low: np.ndarray,
    ) -> _Occurrences:
        positions = (starts - self.words.bounds[text_idx]) * _TAGS + self._tags[
            text_idx
        ]
        return _Occurrences(
            high,
            low,
            self.rows["doc_id"].to_numpy().astype(np.int64)[text_idx],
            positions,
        )

    def places(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Decode the positions in ``column`` into text and word indices, dropping those from another row's text."""
        positions, offsets = flatten_lists(self.rows[column])
        text_idx, (word_idx, tag) = offsets_to_row_indices(offsets), np.divmod(
            positions, _TAGS
        )
        matches_text = (tag == self._tags[text_idx]) & (
            word_idx < self.words.counts[text_idx]
        )
        return text_idx[matches_text], word_idx[matches_text]


def _hash_anchors(batches: Batches, scheme: AnchorScheme) -> Iterator[pa.RecordBatch]:
    for chunk in map(_Chunk, iter_text_chunks(batches, _CHUNK_BYTES)):
        words = chunk.words
        counts = np.where(
            words.counts >= scheme.window, words.counts - scheme.anchor_words + 1, 0
        )
        text_idx = offsets_to_row_indices(lengths_to_offsets(counts))
        word_idx = ranges(0, counts)
        is_anchor = scheme.is_anchor(word_idx)
        text_idx = text_idx[is_anchor]
        word_idx = word_idx[is_anchor]
        starts, (first, last) = words.bounds[
            text_idx
        ] + word_idx, scheme.windows_through(words, text_idx, word_idx)
        context_hashes = WindowHasher(words, seed=1)(
            first, last + scheme.window - first
        )
        anchors = chunk.occurrences(
            text_idx,
            starts,
            WindowHasher(words)(starts, scheme.anchor_words),
            context_hashes,
        )

        earliest = anchors.earliest(anchors.high)
        is_witness = anchors.doc_id == anchors.doc_id[earliest]
        context_differs = ~is_witness & (anchors.low != anchors.low[earliest])
        is_contested = context_differs | is_witness & np.isin(
            earliest, earliest[context_differs], kind="table"
        )
        yield anchors.for_shuffle(
            np.select([is_contested, is_witness], [_CONTESTED, _OPEN], _REPEATED),
            is_witness,
        )


def _hash_windows(batches: Batches, scheme: AnchorScheme) -> Iterator[pa.RecordBatch]:
    for chunk in map(_Chunk, iter_text_chunks(batches, _CHUNK_BYTES)):
        words, text_idx = chunk.words, chunk.words.text_numbers()
        window_ranges = (
            scheme.windows_through(words, *chunk.places(column))
            for column in ("repeated", "contested")
        )
        is_duplicate, is_contested = (
            _coverage_mask(first, last + 1, len(text_idx))
            for first, last in window_ranges
        )

        # In a run of duplicate windows, one per window length plus the last is enough to cover the same words.
        run_offsets = find_run_offsets(is_duplicate, text_idx)
        is_required = ranges(0, np.diff(run_offsets)) % scheme.window == 0
        is_required[run_offsets[1:] - 1] = True
        starts = np.flatnonzero(is_duplicate & is_required)
        duplicates = chunk.occurrences(
            text_idx[starts], starts, *np.zeros((2, len(starts)), np.uint64)
        )
        yield duplicates.for_shuffle(
            np.full(len(starts), _REPEATED), is_witness=np.zeros(len(starts), bool)
        )

        starts = np.flatnonzero(is_contested & ~is_duplicate)
        hashes = (WindowHasher(words, seed)(starts, scheme.window) for seed in (2, 3))
        candidates = chunk.occurrences(text_idx[starts], starts, *hashes)
        is_witness = (
            candidates.doc_id
            == candidates.doc_id[candidates.earliest(candidates.high, candidates.low)]
        )
        yield candidates.for_shuffle(np.where(is_witness, _OPEN, _REPEATED), is_witness)


def _remove_spans(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    chunk = _Chunk(rows)
    words, (text_idx, word_idx) = chunk.words, chunk.places("positions")
    starts = words.bounds[text_idx] + word_idx
    is_removed = _coverage_mask(starts, starts + window, len(words.starts))
    text_idx = words.text_numbers()
    run_offsets = find_run_offsets(is_removed, text_idx)
    is_removed_run = is_removed[run_offsets[:-1]]
    span_starts = run_offsets[:-1][is_removed_run]
    span_stops = run_offsets[1:][is_removed_run]
    text_idx = text_idx[span_starts]

    sizes = pc.binary_length(rows["text"]).fill_null(0).to_numpy()
    text_ends = words.text_starts + sizes
    byte_starts = words.starts[span_starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[span_stops], text_ends[text_idx]
    )
    boundaries = np.sort(
        np.concatenate([words.text_starts, byte_starts, byte_stops, text_ends])
    )
    keep_mask = np.repeat(
        np.arange(len(boundaries)) % 2 == 0, np.diff(boundaries, append=len(words.data))
    )
    deduped_sizes = sizes - np.bincount(
        text_idx, byte_stops - byte_starts, len(rows)
    ).astype(np.int64)
    deduped_texts = to_binary_array(
        words.data[keep_mask], lengths_to_offsets(deduped_sizes)
    ).view(pa.string())

    spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[text_idx], span_stops - words.bounds[text_idx]],
        ["start", "stop"],
    )
    columns = {name: rows[name] for name in rows.schema.names if name != "positions"}
    columns["text"] = pc.if_else(rows["text"].is_null(), rows["text"], deduped_texts)
    columns["n_words"] = words.counts
    columns["n_removed"] = np.bincount(
        text_idx, span_stops - span_starts, len(rows)
    ).astype(np.int64)
    columns["removed_spans"] = to_list_array(
        spans, lengths_to_offsets(np.bincount(text_idx, minlength=len(rows)))
    )
    return pa.record_batch(columns)


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the indices covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )
