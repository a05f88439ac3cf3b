"""Find near-duplicate embeddings by cosine similarity using an inverted multi-index.

Each vector is assigned to its nearest (primary) cell and also probes the next nearest cells. Two vectors are compared
exactly if either probes the other's primary cell. The probe count is increased until the target recall is reached, both
for synthetic neighbours at the threshold and for a sample of queries searched by brute force against all other vectors.
Both are measured on held-out vectors, since the codebooks' training vectors fit their cells more closely. Dense
clusters and the remaining vectors must each reach the target, so that neither masks the other's false negatives.

Identical vectors are indexed once. Vectors within half the threshold angle of a pivot form a *ball* and all link to
each other by the triangle inequality, so large near-duplicate clusters are counted without pairwise comparisons. The
remaining comparisons in a skewed cell are split into tiles across tasks. Each tile returns link counts and a spanning
forest rather than individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import flatten_lists, to_list_array
from lotledger.llm.components import UnionFind, assign_component_ids
from lotledger.llm.frames import bounded_sample
from lotledger.llm.multi_index import MultiIndex, to_unit_vectors
from lotledger.llm.tasks import Batches, map_batches
from lotledger.operators.joins import Measured, join_lookup
from lotledger.session import materialize

MIN_COSINE = 0.95

_BATCH_ROWS = 1024
# Minimum number of sampled vectors in a cluster for it to get a ball.
_MIN_BALL_SAMPLE = 8
# Number of synthetic neighbours generated at the similarity threshold per brute-force query.
_PROBES_PER_QUERY = 8
_LINK_SCHEMA = "node long, n_links long, other long"


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Cells hold about ``cell_size`` vectors, and tiles at most about ``block_size`` per side.

    The codebooks are trained on ``sample_per_codeword`` vectors per codeword, capped at ``sample_values`` scalar
    values in total and at half of the vectors. Up to ``recall_queries`` training vectors can each seed a ball. Recall
    is measured by brute-force search on held-out vectors: up to ``recall_queries`` from dense clusters and as many
    from outside them. Every vector is indexed and queried.
    """

    target_recall: float = 0.95
    cell_size: int = 256
    block_size: int = 1024
    max_codewords: int = 4096
    sample_per_codeword: int = 256
    sample_values: int = 4_000_000
    recall_queries: int = 500


@dataclass(frozen=True)
class SearchPlan:
    """A fitted index, the number of cells probed per vector (``visits``), the measured recall and the ball centers."""

    index: MultiIndex
    visits: int
    measured_recall: float
    pivots: np.ndarray


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows by linking pairs with a cosine similarity of at least ``min_cosine``.

    Returns, for every row, ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). The search may miss pairs, but
    has no false positives. Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a
    null id have no links. Vectors of different dimensions never link. Duplicate rows link to each other. Other columns
    are ignored, and empty input produces empty output.
    """
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    vectors = deduplicate_vectors(df.where(is_valid))
    result = df.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    if not vectors.isEmpty():
        links = materialize(
            _search_neighbours(
                vectors,
                plan_search(vectors, min_cosine, settings),
                min_cosine,
                settings,
            )
        )
        components = assign_component_ids(
            vectors.select("node", F.col("node").alias("first_id")), links
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        # Use a 128-bit hash as the join key to avoid shuffling the vectors again.
        hash_cols = {
            f"hash_{seed}": F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2)
        }
        clustered = vectors.withColumns(hash_cols).join(
            components.join(link_counts, "node", "left"), "node"
        )
        joined = join_lookup(
            df.where(is_valid).withColumns(hash_cols), clustered, list(hash_cols)
        )
        result = result.union(joined.select("vec_id", n_links, "component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return each distinct ``embedding`` with its smallest id as ``node`` and its row count as ``copies``."""
    return materialize(
        df.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )


def plan_search(
    vectors: DataFrame, min_cosine: float, settings: SearchSettings = SearchSettings()
) -> SearchPlan:
    """Fit the index on non-empty ``deduplicate_vectors`` output and tune the probe count to reach the target recall."""
    if settings.target_recall > 1:
        raise ValueError("A recall above 1 cannot be reached")
    n_vectors, dim = vectors.agg(
        F.count("*"), F.mode(F.size("embedding"), deterministic=True)
    ).first()
    n_codewords = min(
        math.ceil(math.sqrt(n_vectors / settings.cell_size)), settings.max_codewords
    )
    same_dim = vectors.where(F.size("embedding") == dim).selectExpr(
        "node", "embedding", "xxhash64(embedding) key"
    )
    max_sample_size = math.ceil(same_dim.count() / 2)
    sample_size = min(
        settings.sample_per_codeword * n_codewords,
        1 + settings.sample_values // dim,
        max_sample_size,
    )
    train_table = bounded_sample(same_dim, ["node"], sample_size).toArrow()
    sample = to_unit_vectors(train_table["embedding"].combine_chunks())
    index = MultiIndex.fit(sample, n_codewords)
    pivots = _find_pivots(sample, settings.recall_queries, min_cosine)
    if index.cells == 1:
        return SearchPlan(index, 1, 1.0, pivots)

    held_out = _sample_held_out_queries(
        same_dim,
        train_table["key"].to_numpy(),
        pivots,
        min_cosine,
        settings.recall_queries,
    )
    unit_vectors = to_unit_vectors(held_out["embedding"].combine_chunks())
    nodes = held_out["node"].to_numpy()
    groups = held_out["group"].to_numpy()
    strata = [np.flatnonzero(mask) for mask in (groups == 0, groups > 0) if mask.any()]
    anchor_idx = np.concatenate(
        [
            np.resize(stratum, _PROBES_PER_QUERY * settings.recall_queries)
            for stratum in strata
        ]
    )
    query_idx = np.concatenate(
        [stratum[: settings.recall_queries] for stratum in strata]
    )

    anchors = unit_vectors[anchor_idx]
    neighbours = _generate_neighbours_at_cosine(anchors, min_cosine)
    n_probes = 1
    while n_probes < index.cells:
        anchor_cells = index.nearest_cells(anchors, n_probes)
        neighbour_cells = index.nearest_cells(neighbours, n_probes)
        is_candidate = (
            (anchor_cells == neighbour_cells[:, :1])
            | (neighbour_cells == anchor_cells[:, :1])
        ).any(axis=1)
        if _recall(is_candidate, groups[anchor_idx]) >= settings.target_recall:
            linked_idx, query_recalls = _measure_recall(
                same_dim,
                unit_vectors[query_idx],
                nodes[query_idx],
                index,
                n_probes,
                min_cosine,
            )
            if (
                recall := _recall(query_recalls, groups[query_idx][linked_idx])
            ) >= settings.target_recall:
                return SearchPlan(index, n_probes, recall, pivots)
        n_probes = math.ceil(1.25 * n_probes)
    return SearchPlan(index, index.cells, 1.0, pivots)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _find_pivots(sample: np.ndarray, max_seeds: int, min_cosine: float) -> np.ndarray:
    """Return the normalized centroids of the dense clusters around the first ``max_seeds`` sample vectors."""
    pivots = [np.empty((0, sample.shape[1]))]
    is_assigned = np.zeros(len(sample), bool)
    for i, vector in enumerate(sample[:max_seeds]):
        if (
            not is_assigned[i]
            and (is_neighbour := sample @ vector >= min_cosine).sum()
            >= _MIN_BALL_SAMPLE
        ):
            vector_sum = sample[is_neighbour].sum(axis=0)
            pivots.append(vector_sum / np.linalg.norm(vector_sum))
            is_assigned |= is_neighbour
    return np.vstack(pivots)


def _generate_neighbours_at_cosine(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Generate a random neighbour for each unit vector at exactly this cosine similarity, the worst case for recall."""
    orthogonal = np.random.default_rng(0).normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _sample_held_out_queries(
    vectors: DataFrame,
    train_keys: np.ndarray,
    pivots: np.ndarray,
    min_cosine: float,
    n_queries: int,
) -> pa.Table:
    """Sample vectors not in ``train_keys``, in random order, with the ``group`` of their linked pivot (0 if none).

    Vectors with and without a group are sampled separately, so both strata are represented regardless of group size.
    """
    broadcast = vectors.sparkSession.sparkContext.broadcast((train_keys, pivots))

    def assign_groups(batches: Batches) -> Batches:
        train_keys, pivots = broadcast.value
        for batch in _split_batches(batches):
            similarities = np.column_stack(
                [
                    np.full(len(batch), min_cosine),
                    to_unit_vectors(batch["embedding"]) @ pivots.T,
                ]
            )
            labelled = pa.record_batch(
                {"key": batch["key"], "group": similarities.argmax(axis=1)}
            )
            yield labelled.filter(~np.isin(batch["key"].to_numpy(), train_keys))

    labels = materialize(map_batches(vectors, assign_groups, "key long, group long"))
    ungrouped_sample = bounded_sample(
        labels.where(F.col("group") == 0), ["key"], _PROBES_PER_QUERY * n_queries
    )
    grouped_sample = bounded_sample(
        labels.where(F.col("group") > 0), ["key"], n_queries
    )
    return (
        vectors.join(F.broadcast(ungrouped_sample.union(grouped_sample)), "key")
        .toArrow()
        .sort_by("key")
    )


def _recall(query_recalls: np.ndarray, groups: np.ndarray) -> float:
    """Return the lower of the mean recall outside dense clusters and the macro-average across them, or 1 if empty."""
    group_ids, inverse = np.unique(groups, return_inverse=True)
    means = np.bincount(inverse, query_recalls) / np.bincount(inverse)
    return min(
        (
            float(means[mask].mean())
            for mask in (group_ids == 0, group_ids > 0)
            if mask.any()
        ),
        default=1.0,
    )


def _measure_recall(
    vectors: DataFrame,
    queries: np.ndarray,
    query_nodes: np.ndarray,
    index: MultiIndex,
    n_probes: int,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of queries that have true neighbours, and each one's recall against brute-force search."""
    broadcast = vectors.sparkSession.sparkContext.broadcast(
        (index, queries, index.nearest_cells(queries, n_probes))
    )

    def count_links(batches: Batches) -> Batches:
        index, queries, query_cells = broadcast.value
        n_links, n_found = np.zeros((2, len(queries)), np.int64)
        for batch in _split_batches(batches):
            unit_vectors = to_unit_vectors(batch["embedding"])
            is_linked = (unit_vectors @ queries.T >= min_cosine) & (
                batch["node"].to_numpy()[:, None] != query_nodes
            )
            has_link = is_linked.any(axis=1)
            cells = index.nearest_cells(unit_vectors[has_link], n_probes)
            is_candidate = (
                _probe_mask(cells, query_cells[:, 0])
                | _probe_mask(query_cells, cells[:, 0]).T
            )
            n_links += is_linked.sum(axis=0)
            n_found += (is_linked[has_link] & is_candidate).sum(axis=0)
        yield pa.record_batch(
            {"place": np.arange(len(queries)), "links": n_links, "found": n_found}
        ).filter(n_links > 0)

    counts = map_batches(
        vectors.select("node", "embedding"),
        count_links,
        "place long, links long, found long",
    )
    recalls = (
        counts.groupBy("place")
        .agg((F.sum("found") / F.sum("links")).alias("share"))
        .toArrow()
        .sort_by("place")
    )
    return recalls["place"].to_numpy(), recalls["share"].to_numpy()


def _search_neighbours(
    vectors: DataFrame, plan: SearchPlan, min_cosine: float, settings: SearchSettings
) -> DataFrame:
    """Return rows with a ``node``, a partial ``n_links`` count and one ``other`` node in the same component."""
    broadcast = vectors.sparkSession.sparkContext.broadcast(plan)

    def assign_cells(batches: Batches) -> Batches:
        index = broadcast.value.index
        n_probes = broadcast.value.visits
        pivots = broadcast.value.pivots
        for batch in _split_batches(batches):
            unit_vectors = to_unit_vectors(batch["embedding"], index.width)
            cells = index.nearest_cells(unit_vectors, n_probes).astype(np.int32)
            # Ball 0 means no ball: argmax selects it unless a pivot is within half the threshold angle.
            similarities = np.column_stack(
                [
                    np.full(len(batch), math.sqrt((1 + min_cosine) / 2) + 1e-9),
                    unit_vectors @ pivots.T,
                ]
            )
            ball_ids = similarities.argmax(axis=1) * (
                batch["embedding"].value_lengths().to_numpy() == index.width
            )
            cell_lists = to_list_array(
                cells.ravel(), np.arange(len(batch) + 1) * cells.shape[1]
            )
            yield batch.append_column("cells", cell_lists).append_column(
                "ball", pa.array(ball_ids)
            )

    # Materialize the cell assignments so a retried task cannot break ties between cells differently.
    indexed = materialize(
        map_batches(
            vectors,
            assign_cells,
            f"{vectors.schema.toDDL()}, cells array<int>, ball long",
        )
    )
    tiles = _assign_tiles(
        indexed.withColumn("cell", F.explode("cells")), settings.block_size
    )
    tile_links = tiles.groupBy("cell", "row", "column").applyInArrow(
        lambda tile: _find_tile_links(tile, min_cosine), _LINK_SCHEMA
    )

    members = indexed.where(F.col("ball") > 0)
    ball_stats = members.groupBy("ball").agg(
        F.sum("copies").alias("size"), F.min("node").alias("other")
    )
    return tile_links.union(
        members.join(F.broadcast(ball_stats), "ball").selectExpr(
            "node", "size - copies", "other"
        )
    )


def _assign_tiles(probes: DataFrame, block_size: int) -> DataFrame:
    """Assign each vector to (``row``, ``column``) tiles as a query (``visits``) and/or a candidate (``resides``).

    Most cells fit in one tile. In a skewed cell, each ball's queries and candidates are hash-partitioned into blocks.
    Each pair of a query block and a candidate block forms a tile, unless both belong to the same ball.
    """
    ball = F.col("ball")
    is_primary = F.col("cell") == F.col("cells")[0]
    sizes = probes.groupBy("cell", "ball").agg(
        F.count("*").alias("row"), F.count_if(is_primary).alias("column")
    )
    block_counts = F.struct(
        *(F.ceil(F.col(axis) / block_size).alias(axis) for axis in ("row", "column"))
    )
    blocks_by_ball = F.map_from_entries(
        F.collect_list(F.struct(ball, block_counts))
    ).alias("blocks")
    skewed_cells = (
        sizes.groupBy("cell")
        .agg(F.sum("row").alias("size"), blocks_by_ball)
        .where(F.col("size") > block_size)
    )

    def get_block_id(axis: str) -> Column:
        return F.shiftleft(ball, 32) + F.pmod(
            F.hash("node"), F.col("blocks")[ball][axis]
        )

    def get_paired_block_ids(axis: str) -> Column:
        def list_block_ids(entry: Column) -> Column:
            first = F.shiftleft(entry.key, 32)
            count = entry.value[axis]
            return F.when(
                (count > 0) & ((entry.key != ball) | (ball == 0)),
                F.sequence(first, first + count - 1),
            )

        return F.flatten(
            F.array_compact(F.transform(F.map_entries("blocks"), list_block_ids))
        )

    def build_tile(*values: Column | int) -> Column:
        names = ("row", "column", "visits", "resides")
        return F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(names, values, strict=True)
            )
        )

    query_tiles = F.transform(
        get_paired_block_ids("column"),
        lambda column: build_tile(get_block_id("row"), column, True, False),
    )
    candidate_tiles = F.transform(
        get_paired_block_ids("row"),
        lambda row: build_tile(row, get_block_id("column"), False, True),
    )
    tiles = F.when(
        F.isnull("blocks"), F.array(build_tile(0, 0, True, is_primary))
    ).when(is_primary, F.concat(query_tiles, candidate_tiles))
    with_blocks = probes.join(Measured.of(skewed_cells).for_join, "cell", "left")
    return with_blocks.select(*probes.columns, F.inline(tiles.otherwise(query_tiles)))


def _find_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return, for each linked vector in the tile, the number of rows it links to there and its local component root."""
    embeddings = tile["embedding"].combine_chunks()
    unit_vectors = to_unit_vectors(embeddings)
    dims = embeddings.value_lengths().to_numpy()
    nodes, copies, ball_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "ball")
    )
    cells = flatten_lists(tile["cells"].combine_chunks())[0].reshape(len(tile), -1)
    query_idx = np.flatnonzero(tile["visits"].to_numpy())
    candidate_idx = np.flatnonzero(tile["resides"].to_numpy())

    is_similar = (
        unit_vectors[query_idx] @ unit_vectors[candidate_idx].T >= min_cosine
    ) & (dims[query_idx, None] == dims[candidate_idx])
    # A pair appears twice if each probes the other's primary cell. Count it only where the smaller node is the query.
    is_canonical = (nodes[query_idx, None] < nodes[candidate_idx]) | ~_probe_mask(
        cells[candidate_idx], cells[query_idx, 0]
    ).T
    in_same_ball = (ball_ids[query_idx, None] == ball_ids[candidate_idx]) & (
        ball_ids[candidate_idx] > 0
    )
    src, dst = np.nonzero(is_similar & is_canonical & ~in_same_ball)
    src, dst = query_idx[src], candidate_idx[dst]

    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    forest = UnionFind(len(tile))
    forest.link(src, dst)
    result = pa.table(
        {
            "node": nodes,
            "n_links": n_links.astype(np.int64),
            "other": nodes[forest.roots],
        }
    )
    return result.filter(n_links > 0)


def _probe_mask(probed_cells: np.ndarray, primary_cells: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating whether each row of ``probed_cells`` contains each of ``primary_cells``."""
    unique_cells, inverse = np.unique(primary_cells, return_inverse=True)
    mask = np.zeros((len(probed_cells), len(unique_cells)), bool)
    for cell_ids in probed_cells.T:
        mask |= cell_ids[:, None] == unique_cells
    return mask[:, inverse]


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)
