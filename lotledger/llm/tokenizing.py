"""Tokenization inside Spark tasks, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from lotledger.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from lotledger.llm.words import (
    WHITE_SPACE,
    split_binary_words,
    iter_chunk_slices,
    word_hashes,
)

# A flat array of token ids for several texts, and the offsets delimiting each text.
Encoded = tuple[np.ndarray, np.ndarray]

ID_TYPE = np.dtype("<u4")
# Each distinct word is looked up once per chunk, so tokenization uses larger chunks than other word-level operations.
ENCODING_CHUNK_BYTES = 6 << 20
CACHE_MAX_WORDS = 1_000_000
# In texts with few spaces a word can be a whole line, so a word limit alone does not bound memory use.
CACHE_MAX_BYTES = 40 << 20

_LIBRARY_CALL_BYTES = 16 << 10
_WORDS_PER_TEXT = 64
_WORD_END = "\n"
_PROBE_WORDS = [
    "It's",
    "a",
    "12",
    "...",
    "naïve",
    "(test)",
    "of",
    "white",
    "space",
    "日本",
]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def with_markers(
    encoded: Encoded, begin: int | None = None, end: int | None = None
) -> Encoded:
    """Prepend the ``begin`` token id and append the ``end`` token id to each text, if given."""
    ids, offsets = encoded
    for marker_id, offset_slice in ((begin, slice(None, -1)), (end, slice(1, None))):
        if marker_id is not None:
            ids = np.insert(ids, offsets[offset_slice], marker_id)
            offsets = offsets + np.arange(len(offsets))
    return ids, offsets


class WordCache:
    """Caches the token ids of the first ``capacity`` distinct words seen, which tend to include the frequent ones.

    Words and ids use at most ``max_bytes``. Uncached words are re-encoded in every chunk that contains them. Entries
    are stored in flat arrays, since Python objects would use several times the memory for the worker's lifetime.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], Encoded],
        capacity: int = CACHE_MAX_WORDS,
        max_bytes: int = CACHE_MAX_BYTES,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._free_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())
        # Word hashes in ascending order, and the index of the corresponding word for each.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> Encoded:
        """Encode texts given as a flat binary array of ``words`` delimited by ``text_offsets``."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        hashes = word_hashes(dict_encoded.dictionary)
        ids = self._recall(distinct_words, hashes)
        is_cache_miss = ids.is_null().to_numpy(zero_copy_only=False)
        new_words = distinct_words.filter(is_cache_miss)
        new_ids = to_binary_array(*self._encode_words(new_words))
        self._remember(new_words, hashes[is_cache_miss], new_ids)
        data, word_offsets = flatten_bytes(
            pc.replace_with_mask(ids, is_cache_miss, new_ids).take(dict_encoded.indices)
        )
        return data.view(ID_TYPE), word_offsets[text_offsets] // ID_TYPE.itemsize

    def _recall(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return each word's cached ids, or null on a miss. Words are compared directly to rule out hash collisions."""
        if not len(self._words):
            return pa.nulls(len(words), pa.binary())
        order = np.argsort(hashes)
        cache_idx = np.empty(len(words), np.int32)
        cache_idx[order] = self._places.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(cache_idx), words), cache_idx, None)
        )

    def _remember(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        cumulative_bytes = np.cumsum(
            pc.binary_length(words).to_numpy() + pc.binary_length(ids).to_numpy(),
            dtype=np.int64,
        )
        count = min(
            self._capacity - len(self._words),
            int(np.searchsorted(cumulative_bytes, self._free_bytes, "right")),
        )
        if not count:
            return
        order = np.argsort(hashes[:count])
        insert_idx = np.searchsorted(self._hashes, hashes[order])
        self._hashes, self._places, self._words, self._ids = (
            np.insert(self._hashes, insert_idx, hashes[order]),
            np.insert(self._places, insert_idx, len(self._words) + order),
            pa.concat_arrays([self._words, words[:count]]),
            pa.concat_arrays([self._ids, ids[:count]]),
        )
        self._free_bytes -= int(cumulative_bytes[count - 1])


class TextEncoder:
    """Encodes texts with a tokenizer from the ``tokenizers`` library, without special tokens or truncation.

    A tokenizer that discards whitespace encodes each word independently, so only uncached words are passed to it.
    Any other tokenizer receives the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._memo = None
        if self._drops_white_space():
            self._tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
            self._memo = WordCache(self._encode_words)

    @staticmethod
    @functools.lru_cache(maxsize=1)
    def shared(tokenizer_json: str) -> TextEncoder:
        """Return the encoder shared by all tasks in a worker process. Parallelism is left to Spark, not the library."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return TextEncoder(tokenizer_json)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode ``texts`` as token ids. Null and empty texts produce no ids."""
        if self._memo is None:
            return self._encode_each(texts.fill_null(""))
        return self._memo.encode(*split_binary_words(texts))

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode words in groups joined by a separator token, which is faster than encoding them individually."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(words, b"", _WORD_END.encode())
        )
        ids, _ = self._encode_each(
            to_binary_array(data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1]))
        )
        is_separator = ids == self._tokenizer.token_to_id(_WORD_END)
        return ids[~is_separator], np.append(
            0, np.flatnonzero(is_separator) - np.arange(len(words))
        )

    def _encode_each(self, texts: pa.Array) -> Encoded:
        token_counts = []

        def iter_token_ids() -> Iterator[list[int]]:
            for chunk_slice in iter_chunk_slices(texts, _LIBRARY_CALL_BYTES):
                strings = [
                    text.decode(errors="replace")
                    for text in texts[chunk_slice].cast(pa.binary()).to_numpy(False)
                ]
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                ):
                    token_counts.append(len(encoding))
                    yield encoding.ids

        return np.fromiter(
            chain.from_iterable(iter_token_ids()), ID_TYPE
        ), lengths_to_offsets(token_counts)

    def _drops_white_space(self) -> bool:
        expected_ids, _ = self._encode_each(pa.array(_PROBE_WORDS))
        probe_texts = [
            sep + sep.join(_PROBE_WORDS) + sep for sep in [*WHITE_SPACE, WHITE_SPACE]
        ]
        return np.array_equal(
            self._encode_each(pa.array(probe_texts))[0],
            np.tile(expected_ids, len(probe_texts)),
        )
