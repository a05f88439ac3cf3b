"""On-disk storage for token ids, with each document compressed separately using a shared zstandard dictionary.

Short documents compress poorly on their own, while compressing many together means decompressing the whole block to
read one. With a dictionary trained on id arrays, each document is a small independent frame, addressable by offset.

A store is a directory of three Parquet tables, so it works on any file system that Spark can write to and task
retries leave no orphaned files:

``blocks``
    Groups of consecutive documents sorted by ``doc_id``. ``frames`` holds their concatenated zstandard frames,
    indexed by ``byte_offsets`` and ``token_offsets``. A frame decompresses to little-endian unsigned ids. Every block
    records the SHA-256 of the dictionary it requires.
``parts``
    The starting token offset of each ``doc_id`` range partition, one row per write task.
``dictionary``
    A single row with the dictionary and the id width in bytes. It is written last; a store without it is incomplete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_size
from lotledger.llm.frames import bounded_sample
from lotledger.llm.tasks import Batches, map_batches
from lotledger.llm.tokenizing import (
    ENCODING_CHUNK_BYTES,
    ID_TYPE,
    TextEncoder,
    with_markers,
)
from lotledger.llm.words import iter_text_chunks

BLOCK_SCHEMA = (
    "part long, first_doc_id long, last_doc_id long, dictionary_sha256 string, "
    "doc_ids array<long>, token_offsets array<long>, byte_offsets array<long>, frames binary"
)
_PART_SCHEMA = "part long, tokens_before long"
_DICTIONARY_SCHEMA = "dictionary binary, id_bytes long"
# Small row groups let point lookups skip the rest of a file.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class StoreSettings:
    """Compression settings for a token store.

    Dictionary training samples ``sample_documents`` texts and uses those of at most ``short_bytes``, since short
    documents are the ones that benefit from it. All documents are stored regardless of length.
    """

    dictionary_bytes: int = 112_640
    sample_documents: int = 3_000
    short_bytes: int = 8_192
    level: int = 3
    block_bytes: int = 32 << 10


@dataclass(frozen=True)
class Codec:
    """The compression dictionary and token id width, in bytes, used for a store's frames."""

    dictionary: bytes
    id_bytes: int

    @classmethod
    def train(
        cls, samples: Sequence[bytes], id_bytes: int, dictionary_bytes: int
    ) -> Codec:
        """Train a dictionary, falling back to the raw sample content if there are too few samples."""
        try:
            return cls(
                zstandard.train_dictionary(
                    dictionary_bytes, list(samples), k=256, d=8
                ).as_bytes(),
                id_bytes,
            )
        except zstandard.ZstdError:
            return cls(bytes(8) + b"".join(samples)[:dictionary_bytes], id_bytes)

    @cached_property
    def sha256(self) -> str:
        return hashlib.sha256(self.dictionary).hexdigest()

    def compressor(self, level: int) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )


class TokenStore:
    """A fully written token store at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        metadata = self._table("dictionary", _DICTIONARY_SCHEMA).first()
        self.codec = Codec(bytes(metadata.dictionary), metadata.id_bytes)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        tokenizer_path: Path,
        end_id: int,
        settings: StoreSettings = StoreSettings(),
    ) -> TokenStore:
        """Tokenize each ``text`` without truncation, append ``end_id``, and write the ids to a new store.

        ``location`` must not already contain a store. A null or empty text is stored as just ``end_id``, and a very
        long one gets its own block. Rows that share a ``doc_id`` are all stored, ordered by text, and null ids sort
        first. Other columns are ignored. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        tokenizer_json = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        )
        id_bytes = (
            2
            if max(TextEncoder.shared(tokenizer_json.value).largest_id, end_id)
            < 1 << 16
            else 4
        )

        def tokenize_batches(batches: Batches) -> Batches:
            for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
                ids, offsets = with_markers(
                    TextEncoder.shared(tokenizer_json.value).encode(chunk["text"]),
                    end=end_id,
                )
                serialized_ids = to_binary_array(ids.astype(f"<u{id_bytes}"), offsets)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": serialized_ids}
                )

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        short_text = F.when(
            F.octet_length("text") <= settings.short_bytes, F.col("text")
        )
        sample_docs = bounded_sample(
            texts.withColumn("text", short_text), ["doc_id"], settings.sample_documents
        ).dropna()
        samples = sorted(
            bytes(row.ids)
            for row in map_batches(
                sample_docs, tokenize_batches, "doc_id long, ids binary"
            ).collect()
        )
        codec = Codec.train(samples, id_bytes, settings.dictionary_bytes)

        sorted_docs = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        blocks = map_batches(
            sorted_docs,
            lambda batches: _compress(tokenize_batches(batches), codec, settings),
            BLOCK_SCHEMA,
        )
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{location}/blocks")
        _compute_part_offsets(
            spark.read.schema(BLOCK_SCHEMA).parquet(f"{location}/blocks")
        ).write.parquet(f"{location}/parts")
        metadata = pa.table(
            {"dictionary": [codec.dictionary], "id_bytes": [codec.id_bytes]}
        )
        spark.createDataFrame(metadata).write.parquet(f"{location}/dictionary")
        return cls(spark, location)

    def blocks(self) -> DataFrame:
        return self._table("blocks", BLOCK_SCHEMA)

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

        The read fails on a corrupt frame or a block compressed with a different dictionary.
        """
        return self._unpack(self.blocks(), None)

    def fetch(self, doc_ids: Collection[int]) -> DataFrame:
        """Like ``read``, but for a few documents. Reads only their blocks and decompresses only their frames."""
        predicates = [
            f"{int(doc_id)} BETWEEN first_doc_id AND last_doc_id" for doc_id in doc_ids
        ]
        return self._unpack(
            self.blocks().where(" OR ".join(predicates) or "false"), frozenset(doc_ids)
        )

    def _unpack(
        self, blocks: DataFrame, doc_id_filter: frozenset[int] | None
    ) -> DataFrame:
        codec = self.codec
        schema = "part long, doc_id long, start long, n_tokens long, ids binary"
        docs = map_batches(
            blocks, lambda batches: _decompress(batches, codec, doc_id_filter), schema
        )
        # Safe to broadcast: the parts table has one row per write task, regardless of data size.
        docs_with_offsets = docs.join(
            F.broadcast(self._table("parts", _PART_SCHEMA)), "part"
        )
        return docs_with_offsets.select(
            "doc_id",
            (F.col("tokens_before") + F.col("start")).alias("start"),
            "n_tokens",
            "ids",
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}")


def _compute_part_offsets(blocks: DataFrame) -> DataFrame:
    token_counts = dict(
        sorted(
            blocks.groupBy("part")
            .agg(F.max(F.element_at("token_offsets", -1)))
            .collect()
        )
    )
    offsets = list(accumulate(token_counts.values(), initial=0))[:-1]
    table = pa.table(
        {
            "part": pa.array(list(token_counts), pa.int64()),
            "tokens_before": pa.array(offsets, pa.int64()),
        }
    )
    return blocks.sparkSession.createDataFrame(table).coalesce(1)


def _compress(
    batches: Batches, codec: Codec, settings: StoreSettings
) -> Iterator[pa.RecordBatch]:
    compressor = codec.compressor(settings.level)
    total_tokens = 0
    for batch in batches:
        serialized_ids = batch["ids"].to_pylist()
        frames = [compressor.compress(ids) for ids in serialized_ids]
        frame_sizes = np.array([len(frame) for frame in frames])
        token_offsets = total_tokens + lengths_to_offsets(
            [len(ids) // codec.id_bytes for ids in serialized_ids]
        )
        total_tokens = token_offsets[-1]
        block_slices = list(slice_by_size(frame_sizes, settings.block_bytes))
        doc_ids = [
            batch["doc_id"][block_slice].to_pylist() for block_slice in block_slices
        ]
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()] * len(block_slices),
                "first_doc_id": pa.array(
                    [min(set(ids) - {None}, default=None) for ids in doc_ids],
                    pa.int64(),
                ),
                "last_doc_id": pa.array([ids[-1] for ids in doc_ids], pa.int64()),
                "dictionary_sha256": [codec.sha256] * len(block_slices),
                "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
                "token_offsets": [
                    token_offsets[block_slice.start : block_slice.stop + 1]
                    for block_slice in block_slices
                ],
                "byte_offsets": [
                    lengths_to_offsets(frame_sizes[block_slice])
                    for block_slice in block_slices
                ],
                "frames": [
                    b"".join(frames[block_slice]) for block_slice in block_slices
                ],
            }
        )


def _decompress(
    batches: Batches, codec: Codec, doc_id_filter: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    decompressor = codec.decompressor()
    column_types = dict.fromkeys(
        ["part", "doc_id", "start", "n_tokens"], pa.int64()
    ) | {"ids": pa.binary()}
    for batch in batches:
        for row_idx in range(len(batch)):
            [block] = batch.slice(row_idx, 1).to_pylist()
            if block["dictionary_sha256"] != codec.sha256:
                raise ValueError(
                    f"A block needs the dictionary {block['dictionary_sha256']}, not {codec.sha256}"
                )
            documents = []
            for doc_id, token_start, (byte_start, byte_stop) in zip(
                block["doc_ids"],
                block["token_offsets"][:-1],
                pairwise(block["byte_offsets"]),
                strict=True,
            ):
                if doc_id_filter is None or doc_id in doc_id_filter:
                    ids = np.frombuffer(
                        decompressor.decompress(block["frames"][byte_start:byte_stop]),
                        f"<u{codec.id_bytes}",
                    )
                    documents.append(
                        (
                            block["part"],
                            doc_id,
                            token_start,
                            len(ids),
                            ids.astype(ID_TYPE).tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(documents, pa.struct(column_types))
            )
