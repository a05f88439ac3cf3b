"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except packing
preserve the document schema. Usage: ``python corpus_pipeline.py CORPUS OUTPUT``.

Every stage processes text without truncation, accepts nulls in any column, and returns empty output for empty input.
Extra columns of any name pass through all stages except packing. Duplicate rows remain until the near-duplicate stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import Corpus
from lotledger.llm.jobs import PACKING_END_ID, WORD_TOKENIZER
from lotledger.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from lotledger.llm.quality_rules import drop_low_quality
from lotledger.llm.simhash import drop_near_duplicates
from lotledger.llm.substring_dedup import remove_duplicate_spans
from lotledger.llm.tokenizing import tokenizer_file
from lotledger.llm.toxicity import drop_toxic, fit_toxicity
from lotledger.session import build_session, new_scratch_path


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive, or outliers in their group."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop toxic documents. Null text is scored as an empty string.

    The model is trained on the unfiltered corpus, since documents dropped by earlier stages are still useful examples.
    """
    corpus = Corpus(spark, corpus_dir)
    return drop_toxic(
        docs, fit_toxicity(corpus.documents(), corpus.training_labels("toxic"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document and recompute ``n_chars``. Rows are kept even if left empty."""
    return remove_duplicate_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, checksum and position. Null text counts as empty."""
    pieces = tokenize_into_pieces(docs, tokenizer_file(WORD_TOKENIZER), PACKING_END_ID)
    return assign_pieces_to_sequences(
        pieces.select(
            "doc_id",
            "piece",
            "start",
            "length",
            F.crc32("ids").alias("ids_crc32"),
            "ids",
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", filter_toxicity),
    ("simhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, corpus_dir: str, *, location: str | None = None
) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output.

    Each stage writes Parquet to a new ``<location>/<stage name>`` directory, which the next stage reads.
    """
    location = location or new_scratch_path(spark, "corpus")
    docs = Corpus(spark, corpus_dir).documents()
    for name, stage in STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{location}/{name}")
        docs = spark.read.parquet(f"{location}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets one table for each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, location=arguments.output)
