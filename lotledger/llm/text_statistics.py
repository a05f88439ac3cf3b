"""Text statistics computed row by row with built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
UPPERCASE_PATTERN = r"\p{Lu}+"
REPEAT_WINDOW = 3


def text_statistics(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and the statistics of ``text`` for each row. Null text is treated as empty.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a repeated trigram, including its first occurrence.
    """
    text = F.coalesce("text", F.lit(""))
    words_and_lines = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def compute_stats(parsed: Column) -> Column:
        columns = {
            "n_words": F.size(parsed.words),
            "word_chars": F.length(F.array_join(parsed.words, "")),
            "n_symbols": _count_matching_characters(text, SYMBOL_PATTERN),
            "n_dup_lines": F.size(parsed.lines)
            - F.size(F.array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_words(parsed.words),
            "n_lines": F.size(parsed.lines),
            "n_capitals": _count_matching_characters(text, UPPERCASE_PATTERN),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    return docs.select(
        *passthrough_columns,
        F.inline(F.transform(F.array(words_and_lines), compute_stats))
    )


def _count_matching_characters(text: Column, pattern: str) -> Column:
    return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes equal n-grams adjacent, so this is O(n log n)."""
    ngram_count = F.size(words) - (REPEAT_WINDOW - 1)

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(
            F.hash(phrase).alias("order"), phrase.alias("phrase"), start.alias("start")
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        indices = F.sequence(F.lit(1), ngram_count - 1)
        duplicate_indices = F.filter(
            indices, lambda i: sorted_ngrams[i].phrase == sorted_ngrams[i - 1].phrase
        )
        covered_positions = F.transform(
            duplicate_indices,
            lambda i: F.array(
                *(
                    sorted_ngrams[i - lag].start + offset
                    for lag in (0, 1)
                    for offset in range(REPEAT_WINDOW)
                )
            ),
        )
        return F.size(F.array_distinct(F.flatten(covered_positions)))

    ngrams = F.transform(F.sequence(F.lit(0), ngram_count - 1), build_ngram)
    return F.when(
        ngram_count > 1, let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
