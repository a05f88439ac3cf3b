"""Jobs that run each operator on a full corpus with default settings. Texts and token ids are hashed for auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import Corpus, is_held_out
from lotledger.llm.embedding_dedup import cluster_embeddings
from lotledger.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from lotledger.llm.quality_ranking import (
    fit_ranker,
    estimate_reject_share,
    preferences_from_labels,
    rank_quality,
    threshold_quality,
)
from lotledger.llm.quality_rules import evaluate_quality
from lotledger.llm.sentence_pieces import decode_pieces, encode_pieces
from lotledger.llm.simhash import cluster_by_simhash
from lotledger.llm.substring_dedup import find_duplicate_spans
from lotledger.llm.text_statistics import WORD_PATTERN
from lotledger.llm.token_store import TokenStore
from lotledger.llm.tokenizing import ID_TYPE, tokenizer_file
from lotledger.llm.toxicity import fit_toxicity, score_toxicity
from lotledger.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# End-of-document token ids for token stores and packed sequences, respectively.
STORE_END_ID = 2
PACKING_END_ID = 0


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training labels."""
    corpus = Corpus(spark, source)
    model = fit_toxicity(corpus.documents(), corpus.training_labels("toxic"))
    return _with_held_out_flag(score_toxicity(corpus.documents(), model))


def stored_token_ids(
    spark: SparkSession,
    source: str,
    *,
    location: str | None = None,
    tokenizers: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each one's start offset, token count and token id CRC-32."""
    location = location or new_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizers)
    store = TokenStore.write(
        Corpus(spark, source).documents(), location, tokenizer_path, STORE_END_ID
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return evaluate_quality(Corpus(spark, source).documents())


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and the CRC-32 of its token ids."""
    pieces = tokenize_into_pieces(
        Corpus(spark, source).documents(),
        tokenizer_file(WORD_TOKENIZER, tokenizers),
        PACKING_END_ID,
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier ones, with the SHA-256 of the space-joined rest."""
    retained_text = F.array_join(
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0), " "
    )
    deduplicated_df = find_duplicate_spans(Corpus(spark, source).documents())
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(retained_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being high quality with a ranker fitted on the training labels."""
    corpus = Corpus(spark, source)
    docs = corpus.documents()
    labels = corpus.training_labels("quality")
    strengths = rank_quality(docs, fit_ranker(docs, preferences_from_labels(labels)))
    return _with_held_out_flag(
        threshold_quality(strengths, estimate_reject_share(strengths, labels))
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(Corpus(spark, source).documents())
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_round_trip(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and return the SHA-256 of its token ids and decoded text."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizers)
    return decode_pieces(
        encode_pieces(Corpus(spark, source).documents(), model_path), model_path
    ).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster, and whether it is the cluster's representative."""
    return cluster_embeddings(Corpus(spark, source).embeddings())


def _with_held_out_flag(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )
