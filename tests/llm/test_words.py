"""Tests for splitting, hashing and tokenizing words within a task."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotledger.llm.arrays import lengths_to_offsets, flatten_bytes, slice_by_size
from lotledger.llm.components import UnionFind
from lotledger.llm.tokenizing import (
    ID_TYPE,
    TextEncoder,
    WordCache,
    tokenizer_file,
    with_markers,
)
from lotledger.llm.words import WindowHasher, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    label_connected_components,
    words_of,
)

texts_with_spaces = st.lists(
    st.none() | st.text(st.sampled_from(" \t\n\r'.sA") | st.characters(codec="utf-8"))
)


def split_by_offsets(values, offsets) -> list[list]:
    return [
        list(values[start:stop])
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]


@given(texts_with_spaces)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_words = [word.decode() for word in words.as_binary().to_pylist()]
    assert split_by_offsets(decoded_words, words.bounds) == [
        words_of(text) for text in texts
    ]
    assert words.single_spaced()[0].decode() == "".join(
        f"{word} " for word in decoded_words
    )


def test_hashes_are_equal_only_for_equal_words():
    vocabulary = [
        *generate_words(0, 5000),
        *("a" * n for n in range(1, 40)),
        *("a" * n + "\0" for n in range(40)),
    ]
    vocabulary += ["12345678" + "a" * 8 + "b" * 8, "12345678" + "b" * 8 + "a" * 8]
    hashes = Words.of(pa.array([" ".join(vocabulary)])).hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(vocabulary))
        == len(set(zip(vocabulary, hashes, strict=True)))
    )


def test_window_hash_is_independent_of_position():
    hasher = WindowHasher(Words.of(pa.array(["a b c x a b c", "b a c a\n\tb c"])))
    abc, bcx, abc_later, bac, abc_other_text = hasher(np.array([0, 1, 4, 7, 10]), 3)
    assert abc == abc_later == abc_other_text
    assert len({abc, bcx, bac}) == 3


def test_oversized_row_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer_on_full_texts(name):
    tokenizer_json = tokenizer_file(name).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)

    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            split_by_offsets(*encoder.encode(pa.array(texts, pa.string()))) == expected
        )

    assert_matches_reference(EDGE_CASE_TEXTS)
    settings(deadline=None)(given(texts_with_spaces)(assert_matches_reference))()


def test_full_cache_still_encodes_every_word():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.append(words.to_pylist())
        data, offsets = flatten_bytes(words)
        return data.astype(ID_TYPE), offsets

    cache = WordCache(encode_as_bytes, capacity=2)
    for _ in range(2):
        encoded = cache.encode(
            pa.array([b"a", b"bb", b"a", b"c"]), lengths_to_offsets([3, 0, 1])
        )
        assert split_by_offsets(*encoded) == [list(b"abba"), [], list(b"c")]
    assert cache_misses == [[b"a", b"bb", b"c"], [b"c"]]


def test_adds_bos_and_eos_tokens_even_to_empty_texts():
    encoded = with_markers(
        (np.array([7, 8]), lengths_to_offsets([0, 2, 0])), begin=1, end=2
    )
    assert split_by_offsets(*encoded) == [[1, 2], [1, 7, 8, 2], [1, 2]]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
@settings(deadline=None)
def test_union_find_root_is_smallest_node_in_component(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    union_find = UnionFind(20)
    adjacency = np.eye(20, dtype=bool)
    adjacency[left, right] = adjacency[right, left] = True
    for batch in (slice(0, 5), slice(5, None)):
        union_find.link(left[batch], right[batch])
    assert union_find.roots.tolist() == label_connected_components(adjacency)
