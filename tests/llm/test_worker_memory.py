"""Tests for a Python worker's peak memory during a task and retained memory after it. All words are synthetic."""

import mmap
import os
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm import tokenizing
from lotledger.llm.arrays import lengths_to_offsets, flatten_bytes
from lotledger.llm.tasks import map_batches, make_text_udf
from lotledger.llm.tokenizing import ID_TYPE, TextEncoder, WordCache
from lotledger.llm.toxicity import _index_features
from tests.llm.support import generate_words

MB = 1 << 20


def trace_memory(func):
    """Call ``func`` and return its result, retained bytes (including Arrow), and peak Python and NumPy bytes."""
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        result = func()
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return (
        result,
        retained_bytes + pa.total_allocated_bytes() - arrow_bytes_before,
        peak_bytes,
    )


def spell(words):
    data, offsets = flatten_bytes(words)
    return data.astype(ID_TYPE), offsets


def assert_cache_encodes_words(cache, words):
    ids, offsets = cache.encode(pa.array(words, pa.binary()), np.arange(len(words) + 1))
    assert ids.astype(np.uint8).tobytes() == b"".join(words)
    assert np.array_equal(offsets, lengths_to_offsets([len(word) for word in words]))


def test_word_cache_has_low_memory_overhead():
    miss_counts = []
    cache = WordCache(lambda words: miss_counts.append(len(words)) or spell(words))
    words = [b"%05d" % number for number in range(100_000)]
    _, retained_bytes, _ = trace_memory(
        lambda: [
            assert_cache_encodes_words(cache, batch)
            for batch in (words[::2], words, words[::-1])
        ]
    )
    assert miss_counts == [50_000, 50_000, 0]
    assert retained_bytes < 2 * len(words) * (5 + 5 * ID_TYPE.itemsize)


def test_word_cache_encodes_long_words_with_bounded_memory():
    cache = WordCache(spell)
    batches = [
        [b"%02d%03d" % (batch_index, number) * 1000 for number in range(100)]
        for batch_index in range(40)
    ]
    _, retained_bytes, _ = trace_memory(
        lambda: [assert_cache_encodes_words(cache, words) for words in batches * 2]
    )
    assert retained_bytes < 50 * MB


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        tokenizing, "word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    cache = WordCache(spell)
    for words in (
        [b"a", b"bb", b"a"],
        [b"c", b"bb", b"a", b"a\0"],
        [],
        [b"a\0", b" a", b"c"],
    ):
        assert_cache_encodes_words(cache, words)


def test_encoding_many_short_words_has_low_peak_memory(word_tokenizer, library_ids):
    encoder = TextEncoder(word_tokenizer.read_text("utf-8"))
    texts = ["a b c d " * 250, None, "e f " * 500]
    batch = pa.array(texts * 1500)
    (ids, offsets), _, peak_bytes = trace_memory(lambda: encoder.encode(batch))
    assert peak_bytes < 8 * batch.nbytes
    expected = [library_ids(text) for text in texts]
    assert np.array_equal(ids, np.tile(np.concatenate(expected), 1500))
    assert np.diff(offsets).tolist() == [len(row) for row in expected] * 1500


def test_feature_indexing_does_not_duplicate_features_in_memory():
    texts = pa.array([" ".join(generate_words(seed, 250)) for seed in range(100)] * 60)
    (_, examples), retained_bytes, peak_bytes = trace_memory(
        lambda: _index_features(texts)
    )
    assert peak_bytes < 1.6 * retained_bytes
    assert len(examples) == len(texts)
    assert all(
        np.array_equal(example, examples[index % 100])
        for index, example in enumerate(examples)
    )


@pytest.mark.parametrize("kind", ["batches", "column"])
def test_worker_releases_freed_memory_to_os_after_task(spark, kind):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_and_report_rss(_texts):
        blocks = [np.ones(MB // 32, np.uint8) for _ in range(200 * 32)]
        # Keep a few blocks alive after the task, like a cached model, so the heap cannot simply shrink.
        sys.surviving_blocks = blocks[::-100]
        return pa.array([[os.getpid(), get_rss_bytes(os.getpid())]])

    texts_df = spark.range(1, numPartitions=1).selectExpr("'word' AS text")
    schema = "array<long>"
    if kind == "batches":
        usage_df = map_batches(
            texts_df,
            lambda batches: (
                pa.record_batch({"seen": allocate_and_report_rss(batch)})
                for batch in batches
            ),
            f"seen {schema}",
        )
    else:
        usage_df = texts_df.select(
            make_text_udf(allocate_and_report_rss, schema)("text")
        )
    [[(worker_pid, rss_during_task)]] = usage_df.collect()
    assert get_rss_bytes(worker_pid) < rss_during_task - 150 * MB
