"""Tokenize batches of texts into flat arrays of words. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    ranges,
    offsets_to_row_indices,
    slice_by_size,
)

WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"

# Texts are processed in chunks of about this many bytes to bound the memory used by intermediate arrays.
CHUNK_BYTES = 1 << 20

_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITE_SPACE) -> Words:
        """Split texts on the ASCII ``separators``, which must include the space. A null text has no words."""
        # Padding separates the words of adjacent texts and lets any word be read in full 8-byte lanes.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" " * _LANE_BYTES
        )
        data, text_offsets = flatten_bytes(padded)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(chr(b) not in separators for b in range(256))
            ),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets[:-1], starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_row_indices(self.bounds)

    def as_binary(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets including that space."""
        offsets = lengths_to_offsets(self.lengths + 1)
        buffer = self.data[ranges(self.starts, self.lengths + 1)]
        buffer[offsets[1:] - 1] = ord(" ")
        return buffer.tobytes(), offsets

    def stem_hashes(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``length`` bytes of each selected word, which must be at least that long."""
        hashes = mix64(np.full(len(word_indices), length, np.uint64))
        for offset in range(0, length, _LANE_BYTES):
            hashes = mix64(
                hashes
                ^ self._lanes(
                    self.starts[word_indices] + offset,
                    min(length - offset, _LANE_BYTES),
                )
            )
        return hashes * _GOLDEN_RATIO

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give unrelated hashes."""
        lengths = self.lengths
        salts = mix64((lengths + (seed << 32)).astype(np.uint64))
        hashes = mix64(
            self._lanes(self.starts, np.minimum(lengths, _LANE_BYTES)) + salts
        )
        long_words = np.flatnonzero(lengths > _LANE_BYTES)
        extra_lanes = (lengths[long_words] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_words, extra_lanes)
        lane_idx = ranges(1, extra_lanes)
        values = self._lanes(
            self.starts[word_idx] + _LANE_BYTES * lane_idx,
            np.minimum(lengths[word_idx] - _LANE_BYTES * lane_idx, _LANE_BYTES),
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(
                values + salts[word_idx] + lane_idx.astype(np.uint64) * _GOLDEN_RATIO
            ),
        )
        return hashes

    def _lanes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sliding_view = np.ndarray(
            max(len(self.data) - _LANE_BYTES + 1, 0), "<u8", self.data, strides=1
        )
        return sliding_view[starts] & _LOW_BYTE_MASKS[lengths]


def split_binary_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and each text's word offsets. Runs in chunks, as tokenizing uses many times the input's memory."""
    word_arrays = [pa.array([], pa.binary())]
    counts = np.empty(len(texts), np.int64)
    for row_slice in iter_chunk_slices(texts):
        words = Words.of(texts[row_slice])
        word_arrays.append(words.as_binary())
        counts[row_slice] = words.counts
    return pa.concat_arrays(word_arrays), lengths_to_offsets(counts)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value, treating it as a single word even if it contains separators."""
    data, offsets = flatten_bytes(words)
    return Words(
        np.pad(data, (0, _LANE_BYTES)),
        offsets[:-1],
        offsets[:-1],
        offsets[1:],
        np.arange(len(offsets)),
    ).hashes()


class WindowHasher:
    """A polynomial rolling hash that uses prefix sums to hash any window of consecutive words in constant time."""

    def __init__(self, words: Words, seed: int = 0):
        hashes = words.hashes(seed)
        # A base of the form 8k + 3 has the longest period modulo 2**64.
        base = int(mix64(np.array([seed + 1], np.uint64))[0]) & ~7 | 3
        powers = np.cumprod(np.full(len(hashes), base, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64)
        )

    def __call__(
        self, window_starts: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        return mix64(
            (self._sums[window_starts + length] - self._sums[window_starts])
            * self._inverse_powers[window_starts]
        )
