"""Near-duplicate detection with SimHash, using an inverted index over fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 byte positions. The index maps each
(position, byte value) to a posting list of fingerprints. Pairs in a list with at least that many matching bytes
become candidates, and their exact Hamming distance is then verified.

A byte has only 256 values, so single-byte posting lists would grow with the corpus. The index therefore precomputes
list intersections: at depth ``k``, each list is keyed by the bytes at ``k`` positions. No match is missed at any
depth, since the first ``k`` positions that a matching pair shares are among the first ``d + k``. The index uses the
smallest depth that keeps posting lists short.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotledger.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    ranges,
    offsets_to_row_indices,
    slice_by_size,
)
from lotledger.llm.components import UnionFind, assign_component_ids
from lotledger.llm.frames import apply_preserving_columns
from lotledger.llm.tasks import Batches, map_batches, make_text_udf
from lotledger.llm.words import Words
from lotledger.operators.joins import broadcast_if_small, join_lookup
from lotledger.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
FINGERPRINT_BYTES = 8

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_POSTINGS_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class IndexSettings:
    """Partitioning settings for the search. They affect performance only, never the matches found.

    Index depth increases until posting lists average at most ``mean_list_size`` fingerprints. Lists longer than
    ``block_size`` are hash-partitioned into blocks, and each pair of blocks is processed independently.
    """

    mean_list_size: float = 32
    block_size: int = 1024


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: a bit is set if it is set in over half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    texts and texts with no words hash to zero.
    """
    return make_text_udf(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)), "long"
    )(text)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Every shingle contributes regardless of text length, and tied bits resolve to 0. Null and empty texts have
    fingerprint zero, so they share a cluster. Every row is returned, even if its id is duplicated or null;
    ``component_id`` is null only if all ids in the cluster are null. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance, settings)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_simhash`` cluster, with all columns unchanged."""
    # Break ties by text hash so that one row is kept even when ids are null or duplicated.
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = materialize(
        docs.select(
            sort_key.alias("doc_id"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    clusters = group_fingerprints(fingerprints, max_distance)
    representatives = clusters.where(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias("rank")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        matched_df = df.withColumn("rank", sort_key).join(
            representatives.hint("shuffle_hash"), "rank", "left_semi"
        )
        row_number = F.row_number().over(Window.partitionBy("rank").orderBy("doc_id"))
        return matched_df.withColumn("copy", row_number).where(F.col("copy") == 1)

    return apply_preserving_columns(docs, ["doc_id", "text"], deduplicate)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. Fingerprints are deduplicated before indexing."""
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"Shared bytes can vouch only for distances from 0 to {FINGERPRINT_BYTES - 1}"
        )
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    posting_lists = _build_posting_lists(nodes.select("node"), max_distance, settings)
    edges = map_batches(
        posting_lists,
        lambda batches: _find_links(batches, max_distance),
        "node long, other long",
    )
    components = assign_component_ids(nodes, edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )
    return join_lookup(fingerprints, components, ["fingerprint"])


def _build_posting_lists(
    nodes: DataFrame, max_distance: int, settings: IndexSettings
) -> DataFrame:
    n_nodes, depth = nodes.count(), 1
    while (
        depth < FINGERPRINT_BYTES - max_distance
        and n_nodes > settings.mean_list_size * 256**depth
    ):
        depth += 1
    byte_columns = [
        F.shiftrightunsigned("node", 8 * position).bitwiseAND(255)
        for position in range(FINGERPRINT_BYTES)
    ]
    keys = [
        F.xxhash64(
            F.lit(table_index), *(byte_columns[position] for position in positions)
        )
        for table_index, positions in enumerate(
            combinations(range(max_distance + depth), depth)
        )
    ]
    postings = nodes.select("node", F.explode(F.array(*keys)).alias("key"))

    block_counts = postings.groupBy("key").agg(
        F.ceil(F.count("*") / settings.block_size).cast("int").alias("blocks")
    )
    skewed_keys = broadcast_if_small(
        materialize(block_counts.where(F.col("blocks") > 1))
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.hash("node"), n_blocks)
    block_pair_id = F.least(block_id, "other_block").cast(
        "long"
    ) * n_blocks + F.greatest(block_id, "other_block")
    return (
        postings.join(skewed_keys, "key", "left")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select("node", F.xxhash64("key", block_pair_id).alias("tile"))
        .repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select("nodes")
    )


def _find_links(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["nodes"].value_lengths().to_numpy(), _POSTINGS_BATCH_SIZE
        ):
            yield _build_spanning_forest(
                *flatten_lists(batch["nodes"][row_slice]), max_distance
            )


def _build_spanning_forest(
    postings: np.ndarray, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each posting list and return the edges of a spanning forest of the matches."""
    nodes, node_indices = np.unique(postings, return_inverse=True)
    forest = UnionFind(len(nodes))
    list_end = offsets[1:][offsets_to_row_indices(offsets)]
    left, step = np.arange(len(postings)), 1
    while len(left := left[left + step < list_end[left]]):
        diff_bits = (postings[left] ^ postings[left + step]).view(np.uint64)
        n_matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(
            n_matching_bytes >= FINGERPRINT_BYTES - max_distance
        )
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        forest.link(node_indices[matches], node_indices[matches + step])
        step += 1
    return pa.record_batch(
        [nodes[endpoints] for endpoints in forest.edges()], ["node", "other"]
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_indices = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    start_indices = ranges(words.bounds[:-1], shingle_counts)
    end_indices = np.minimum(
        start_indices + shingle_words, words.bounds[text_indices + 1]
    )
    normalized_text, word_offsets = words.single_spaced()
    shingle_spans = zip(
        word_offsets[start_indices].tolist(),
        (word_offsets[end_indices] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [
            xxh64_intdigest(normalized_text[start:end], HASH_SEED)
            for start, end in shingle_spans
        ],
        "<u8",
    )
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, FINGERPRINT_BYTES).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
