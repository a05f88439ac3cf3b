"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Only the histogram of piece lengths is collected to the driver. ``packing_plan`` uses it to fill as many sequences as
it can exactly and packs the rest by best fit. Each piece is then assigned to a sequence by its rank among pieces of
the same length, so packing is global and no space is wasted at partition boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import to_binary_array, ranges
from lotledger.llm.frames import materialize_as_parquet
from lotledger.llm.packing_plan import Layout, plan_sequences
from lotledger.llm.tasks import Batches, map_batches
from lotledger.llm.tokenizing import ENCODING_CHUNK_BYTES, TextEncoder, with_markers
from lotledger.llm.words import iter_text_chunks
from lotledger.operators.ordering import with_global_row_number

CAPACITY = 2048

_SLOT_COLUMNS = (
    "length",
    "first_position",
    "n_pieces",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: Path, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the result only if it exceeds ``capacity`` tokens.

    Each piece has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (32-bit little-endian). A null or empty text yields only the end id. Rows are processed independently, including
    those with duplicate or null ids. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = with_markers(
                TextEncoder.shared(tokenizer_broadcast.value).encode(chunk["text"]),
                end=end_id,
            )
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_idx = ranges(0, piece_counts)
            piece_offsets = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each row of ``pieces`` (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in it.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are assigned in id order, and duplicate
    rows each get their own position. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns
    are replaced. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    record = F.struct("*").alias("record")
    keyed_df = pieces.drop("sequence_id", "offset").select(
        record, F.monotonically_increasing_id().alias("row")
    )
    materialized_df = materialize_as_parquet(keyed_df, "pieces")
    sort_cols = ["length", "doc_id", "piece"]
    ranked_df = with_global_row_number(
        materialized_df.select("row", *(f"record.{name}" for name in sort_cols)),
        [*sort_cols, "row"],
    )
    # There are at most `capacity` valid lengths, so collecting one extra is enough to detect an out-of-range length.
    counts = dict(ranked_df.groupBy("length").count().limit(capacity + 1).collect())
    slots = pieces.sparkSession.createDataFrame(
        _build_slots(plan_sequences(counts, capacity), counts)
    )

    rank = F.col("position") - F.col("first_position")
    assignments = (
        ranked_df.join(F.broadcast(slots), "length")
        .where((rank >= 0) & (rank < F.col("n_pieces")))
        .select(
            "row",
            (F.col("first_sequence") + F.floor(rank / F.col("per_sequence"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )
    return materialized_df.join(assignments.hint("shuffle_hash"), "row").select(
        "record.*", "sequence_id", "offset"
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slots(layouts: Sequence[Layout], counts: Mapping[int, int]) -> pa.Table:
    """Build a lookup table mapping each run of each layout to a range of positions in the length-sorted pieces."""
    lengths = sorted(counts)
    next_position = dict(
        zip(
            lengths,
            accumulate((counts[length] for length in lengths), initial=1),
            strict=False,
        )
    )
    slots, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.runs:
            slots.append(
                (
                    length,
                    next_position[length],
                    layout.copies * n_pieces,
                    sequence_id,
                    n_pieces,
                    offset,
                )
            )
            next_position[length] += layout.copies * n_pieces
            offset += length * n_pieces
        sequence_id += layout.copies
    return pa.Table.from_struct_array(
        pa.array(slots, pa.struct(dict.fromkeys(_SLOT_COLUMNS, pa.int64())))
    )
