"""SentencePiece BPE encoding and decoding, vectorized over all words in a batch.

The symbols of all words are stored in one flat array. Each round looks up the rank of every adjacent pair, finds the
minimum per word, merges each word's leftmost best pair in one vectorized step, and compacts the array. Words with no
mergeable pairs are removed from the working set. The sentencepiece library is used only to read the model file and
to validate, on a probe text, that this implementation produces the same encoding.
"""

from __future__ import annotations

import functools
import heapq
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    find_run_offsets,
)
from lotledger.llm.tasks import Batches, map_batches
from lotledger.llm.tokenizing import ID_TYPE, Encoded, WordCache, with_markers
from lotledger.llm.words import iter_chunk_slices, iter_text_chunks

SPACE_MARK = "▁"
# Each merge in a word costs one round, so words with more symbols than this use a heap instead.
MAX_ROUND_SYMBOLS = 128

_NO_PIECE = -1
_NO_RANK = (1 << 30) - 1
_SYMBOL_BITS = 32
# Merge rounds are cheap, so only frequent words are worth caching in worker memory.
_CACHE_MAX_WORDS = 150_000
_WORD_CHUNK_BYTES = 256 << 10
_PROBE_TEXT = "  Mixed CASE,   ﬁne ① spacing\tand\nbytes: naïve 日本語 🦜 12345 <s> unbelievably long-winded "


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no normalization other than prepending a space.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    size: int
    begin_id: int
    end_id: int
    symbol_of_character: np.ndarray
    # Sorted keys of the mergeable symbol pairs, and the piece that each pair merges into.
    pair_keys: np.ndarray
    pair_pieces: np.ndarray
    # Sorted keys of the character bigrams that occur in any piece.
    neighbour_keys: np.ndarray
    # Lower ranks merge first, and equal scores have equal ranks. The last entry is the sentinel for _NO_PIECE.
    ranks: np.ndarray
    byte_ids: np.ndarray
    # Decoding table: the bytes for each id, then their start-of-text variants, then the replacement character.
    surfaces: pa.Array

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a serialized SentencePiece model, raising ``ValueError`` if it is unsupported."""
        processor = SentencePieceProcessor(model_proto=model_bytes)
        vocab_size = processor.vocab_size()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in range(vocab_size)
            if not any(is_special(i) for is_special in special_checks)
        ]
        vocab = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        char_to_symbol = vocab_size + np.arange(0x110000)
        merges, surfaces = (
            {},
            [processor.decode([i]).encode() for i in range(vocab_size)] * 2,
        )
        for text, piece_id in vocab.items():
            surfaces[piece_id], surfaces[vocab_size + piece_id] = (
                text.encode(),
                text.removeprefix(" ").encode(),
            )
            if len(text) == 1:
                char_to_symbol[ord(text)] = piece_id
            splits = ((text[:i], text[i:]) for i in range(1, len(text)))
            merges |= {
                _pack_key(vocab[a], vocab[b]): piece_id
                for a, b in splits
                if a in vocab and b in vocab
            }
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = surfaces[vocab_size + piece_id] = bytes([byte])
        bigrams = {
            _pack_key(char_to_symbol[ord(a)], char_to_symbol[ord(b)])
            for text in vocab
            for a, b in pairwise(text)
        }
        _, ranks = np.unique(
            [-processor.get_score(i) for i in range(vocab_size)], return_inverse=True
        )

        model = cls(
            size=vocab_size,
            begin_id=processor.bos_id(),
            end_id=processor.eos_id(),
            symbol_of_character=char_to_symbol,
            pair_keys=np.array(sorted(merges)),
            pair_pieces=np.array([merges[key] for key in sorted(merges)]),
            neighbour_keys=np.array(sorted(bigrams)),
            ranks=np.append(ranks, _NO_RANK),
            byte_ids=np.array(byte_ids),
            surfaces=pa.array([*surfaces, "�".encode()]),
        )
        if model.encode(pa.array([_PROBE_TEXT]))[0].tolist() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                "Only BPE models with byte fallback and without normalization are supported"
            )
        return model

    @staticmethod
    @functools.lru_cache(maxsize=1)
    def shared(model_bytes: bytes) -> PieceModel:
        """Return a cached model, so all tasks in a worker process share one instance and its word cache."""
        return PieceModel.parse(model_bytes)

    @functools.cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words, _CACHE_MAX_WORDS)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode each text as token ids, without BOS or EOS. Each word includes its leading spaces."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        data, text_offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._memo.encode(
            to_binary_array(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to text. Control tokens are dropped, and invalid UTF-8 bytes become U+FFFD."""
        if ids.max(initial=0) >= self.size:
            raise ValueError(f"The model has no id {ids.max()}")
        surface_indices = ids.astype(np.int32)
        row_indices = offsets_to_row_indices(offsets)
        nonempty_positions = np.flatnonzero(
            pc.binary_length(self.surfaces).to_numpy()[surface_indices]
        )
        invalid_positions = self._stray_bytes(surface_indices, row_indices)
        surface_indices[
            nonempty_positions[find_run_offsets(row_indices[nonempty_positions])[:-1]]
        ] += self.size
        surface_indices[invalid_positions] = 2 * self.size
        data, piece_offsets = flatten_bytes(self.surfaces.take(surface_indices))
        return to_binary_array(data, piece_offsets[offsets]).view(pa.string())

    def _stray_bytes(self, ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the positions of byte tokens that are not part of a valid UTF-8 sequence."""
        id_to_byte = np.full(self.size, -1, np.int16)
        id_to_byte[self.byte_ids] = np.arange(256)
        positions = np.flatnonzero(id_to_byte[ids] >= 0)
        run_indices = offsets_to_row_indices(
            find_run_offsets(
                positions - np.arange(len(positions)), row_indices[positions]
            )
        )
        padded_positions = np.arange(len(positions)) + run_indices
        data = np.zeros(2 * len(positions), np.uint8)
        data[padded_positions] = id_to_byte[ids[positions]]
        sanitized = (
            data.tobytes().decode(errors="surrogateescape").encode(errors="replace")
        )
        return positions[(np.frombuffer(sanitized, np.uint8) != data)[padded_positions]]

    def _encode_words(self, words: pa.Array) -> Encoded:
        ids = [np.empty(0, ID_TYPE)]
        counts = [np.empty(0, np.int64)]
        for row_slice in iter_chunk_slices(words, _WORD_CHUNK_BYTES):
            data, _ = flatten_bytes(words[row_slice])
            word_offsets = lengths_to_offsets(
                pc.utf8_length(words[row_slice].view(pa.string())).to_numpy()
            )
            symbols = self.symbol_of_character[
                np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
            ]
            positions, symbols = self._merge(
                symbols, offsets_to_row_indices(word_offsets)
            )
            chunk_ids, symbol_offsets = self._with_byte_fallback(symbols)
            ids.append(chunk_ids)
            counts.append(
                np.diff(symbol_offsets[np.searchsorted(positions, word_offsets)])
            )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def _merge(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the start positions and values of the resulting symbols."""
        # A merge cannot span a bigram that occurs in no piece, so split there too. This also segments unspaced text.
        _, is_known_bigram = _search_sorted(
            self.neighbour_keys, _pack_key(symbols[:-1], symbols[1:])
        )
        word_indices = np.cumsum(
            np.append(0, ~is_known_bigram | (word_indices[1:] != word_indices[:-1]))
        )
        offsets = find_run_offsets(word_indices)
        is_long = np.diff(offsets) > MAX_ROUND_SYMBOLS
        merged = np.full(len(symbols), _NO_PIECE)
        in_short_word = ~is_long[word_indices]
        merged[in_short_word] = self._merge_in_rounds(
            symbols[in_short_word], word_indices[in_short_word]
        )
        for word_index in np.flatnonzero(is_long):
            span = slice(offsets[word_index], offsets[word_index + 1])
            merged[span] = self._merge_with_heap(symbols[span].tolist())
        positions = np.flatnonzero(merged != _NO_PIECE)
        return positions, merged[positions]

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Merge in vectorized rounds. Return each final symbol at its start position and ``_NO_PIECE`` elsewhere."""
        merged = np.full(len(symbols), _NO_PIECE)
        positions = np.arange(len(symbols))
        while len(symbols):
            pair_indices, is_pair = _search_sorted(
                self.pair_keys, _pack_key(symbols[:-1], symbols[1:])
            )
            piece_ids = np.where(
                is_pair & (word_indices[1:] == word_indices[:-1]),
                self.pair_pieces[pair_indices],
                _NO_PIECE,
            )
            ranks = np.append(self.ranks[piece_ids], _NO_RANK)
            offsets = find_run_offsets(word_indices)
            best_keys = np.minimum.reduceat(
                _pack_key(ranks, np.arange(len(ranks))), offsets[:-1]
            )
            has_pair = best_keys >> _SYMBOL_BITS < _NO_RANK
            merge_indices = best_keys[has_pair] & ((1 << _SYMBOL_BITS) - 1)

            is_active = np.repeat(has_pair, np.diff(offsets))
            merged[positions[~is_active]] = symbols[~is_active]
            symbols[merge_indices] = piece_ids[merge_indices]
            is_active[merge_indices + 1] = False
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
            positions = positions[is_active]
        return merged

    @functools.cached_property
    def _ranked_pairs(self) -> dict[int, tuple[int, int]]:
        ranked_pieces = zip(
            self.ranks[self.pair_pieces].tolist(),
            self.pair_pieces.tolist(),
            strict=True,
        )
        return dict(zip(self.pair_keys.tolist(), ranked_pieces, strict=True))

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Apply the same merges as ``_merge_in_rounds`` to a single word in O(n log n) time."""
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := next_index[left]) < len(symbols):
                if merge := self._ranked_pairs.get(
                    _pack_key(symbols[left], symbols[right])
                ):
                    heapq.heappush(
                        heap,
                        (
                            merge[0],
                            left,
                            right,
                            symbols[left],
                            symbols[right],
                            merge[1],
                        ),
                    )

        for position in range(len(symbols)):
            push_candidate(position)
        while heap:
            _, left, right, left_symbol, right_symbol, piece_id = heapq.heappop(heap)
            if symbols[left] == left_symbol and symbols[right] == right_symbol:
                symbols[left], symbols[right] = piece_id, _NO_PIECE
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols

    def _with_byte_fallback(self, symbols: np.ndarray) -> Encoded:
        """Expand each out-of-vocabulary character into its UTF-8 byte tokens."""
        is_unknown = symbols >= self.size
        code_points = (symbols[is_unknown] - self.size).astype("<u4")
        counts = np.ones(len(symbols), np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, counts)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_unknown, counts)] = self.byte_ids[utf8_bytes]
        return ids.astype(ID_TYPE), lengths_to_offsets(counts)


def encode_pieces(
    docs: DataFrame, model_file: Path, add_special_tokens: bool = True
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and ``ids`` (32-bit little-endian), with BOS and EOS by default.

    Null text is treated as empty, and texts and words are never truncated. Rank ties are broken by merging the
    leftmost pair. Every row is encoded, even if its id is duplicated or null. Other columns are ignored, and empty
    input produces empty output.
    """
    broadcast_model = _validate_and_broadcast_model(docs, model_file)

    def encode(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            model = PieceModel.shared(broadcast_model.value)
            encoded = model.encode(chunk["text"])
            ids = to_binary_array(
                *(
                    with_markers(encoded, model.begin_id, model.end_id)
                    if add_special_tokens
                    else encoded
                )
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_batches(texts_df, encode, "doc_id long, ids binary")


def decode_pieces(encoded_df: DataFrame, model_file: Path) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``. Null ids decode to empty text; unknown ids raise an error."""
    broadcast_model = _validate_and_broadcast_model(encoded_df, model_file)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["ids"]):
                data, offsets = flatten_bytes(batch["ids"][row_slice].fill_null(b""))
                texts = PieceModel.shared(broadcast_model.value).decode(
                    data.view(ID_TYPE), offsets // ID_TYPE.itemsize
                )
                yield batch[row_slice].append_column("text", texts)

    ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    return map_batches(ids_df, decode, "doc_id long, ids binary, text string")


def _validate_and_broadcast_model(df: DataFrame, model_file: Path):
    """Broadcast the model file to the executors, failing fast on the driver if the model is unsupported."""
    model_bytes = Path(model_file).read_bytes()
    PieceModel.shared(model_bytes)
    return df.sparkSession.sparkContext.broadcast(model_bytes)


def _pack_key(high, low):
    return high << _SYMBOL_BITS | low


def _search_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys
