"""Counts and ratios that tell prose from junk, from built-in functions and without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.functions.columns import let
from starboard.llm.documents import text_or_empty, unwrap_rows

REPEAT_WINDOW_WORDS = 5

# Bodies of character classes.
_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}

BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), starts AS (
    SELECT id, words, unnest(range(1, len(words) - 3)) AS start FROM texts
), repeats AS (
    SELECT id, start FROM starts QUALIFY count(*) OVER (PARTITION BY id, words[start : start + 4]) > 1
), covered AS (
    SELECT id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT id, unnest(range(start, start + 5)) AS place FROM repeats) GROUP BY id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words
FROM texts LEFT JOIN covered USING (id)
"""


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` and ``RATIOS`` of each text. All are 0 for a null or blank one.

    Words are separated by ASCII white space. ``word_chars`` counts their code points, ``n_symbols`` the characters
    of markup, ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the words
    within a window of five that occurs more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    pieces = (
        docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
        .select(
            "row",
            F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0).alias("words"),
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ).alias("lines"),
            # Little is left of prose after this, which makes the other counts cheap.
            F.regexp_replace(text, f"[a-z{_SPACE}]+", "").alias("unusual"),
        )
        .withColumn("windows", _word_windows(words))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_symbols": _count_characters(_SYMBOLS),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_digits": _count_characters(r"\p{N}"),
        "n_punctuation": _count_characters(r"\p{P}"),
    }
    counted = pieces.select(
        "row", *(count.cast("long").alias(name) for name, count in counts.items())
    )
    ratios = {
        name: F.col(part) / F.greatest(whole, F.lit(1))
        for name, (part, whole) in RATIOS.items()
    }
    return unwrap_rows(counted, {name: F.col(name) for name in COUNTS} | ratios)


def _count_characters(character_class: str) -> Column:
    return F.length(F.regexp_replace("unusual", f"[^{character_class}]+", ""))


def _word_windows(words: Column) -> Column:
    """Each window of words as one string, in which spaces keep the words apart."""
    count = F.greatest(F.size(words) - (REPEAT_WINDOW_WORDS - 1), F.lit(0))
    shifted = (F.slice(words, start + 1, count) for start in range(REPEAT_WINDOW_WORDS))
    return F.arrays_zip(*shifted).cast("array<string>")


def _count_repeated_words(windows: Column) -> Column:
    """Sorting puts equal windows side by side. Most texts have none, which a hash set shows sooner."""

    def places(window: Column) -> Column:
        return F.sequence(window["start"], window["start"] + (REPEAT_WINDOW_WORDS - 1))

    def places_if_equal(window: Column, following: Column) -> Column:
        return F.when(
            window["words"] == following["words"],
            F.concat(places(window), places(following)),
        )

    numbered = F.transform(
        windows,
        lambda words, start: F.struct(words.alias("words"), start.alias("start")),
    )
    covered = let(
        F.sort_array(numbered),
        lambda row: F.zip_with(row, F.slice(row, 2, F.size(row)), places_if_equal),
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats, F.size(F.array_distinct(F.flatten(F.array_compact(covered))))
    ).otherwise(0)
