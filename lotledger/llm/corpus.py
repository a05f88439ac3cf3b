"""Read a corpus: a directory of Parquet tables, each a file or subdirectory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """Check whether an id is in the evaluation holdout, a deterministic third whose labels are never trained on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    source: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self._table("embeddings")

    def conversations(self) -> DataFrame:
        """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._table("conversations")

    def training_labels(self, label_col: str) -> DataFrame:
        """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from the labels table, excluding held-out rows."""
        labels = self._table("labels").where(~is_held_out(F.col("doc_id")))
        return labels.select("doc_id", F.col(label_col).alias("label"))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.source}/{name}.parquet")
