"""Small test corpora and helpers. All text is synthetic."""

import random
import re

import numpy as np

from tests.support.frames import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "or",
    "bin",
    "ze",
    "pa",
    "qui",
    "dor",
    "el",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two  WORDS ",
    "tabs\tand\r\nline\n\nfeeds\vare\fwhite space",
    "no break and wide　spaces\x1c\x85 are not",
    "nul\x00 inside, é and ́ marks, ΟΔΟΣ İß ﬁ",
    "日本語のテキストと🦜 emoji 𝔘, it's 12345 <|endoftext|> <s> ▁marked▁▁ �",
    "x" * 20_000,
    "long " * 30_000,
]
# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "predicted",
    "label",
    "kept",
    "n_words",
    "point",
    "row_hash",
    "fingerprint",
    "component_id",
    "rank",
    "copy",
    "positions",
    "ids",
    "start",
    "length",
    "row",
    "node",
    "cells",
    "carried_0",
    "dotted.name",
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with a fixed language and source and IDs starting at 0."""
    return create_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = np.minimum(labels, min_labels)
    return labels.tolist()
