"""Text normalization helpers for name-matching jobs. Loads compare text exactly, without normalization."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accents occur in precomposed letters, whose Unicode names give the base letter, or as separate combining marks.
_BASE_LETTERS = {
    letter: found[1].lower()
    for letter in map(chr, range(0x2000))
    if (
        found := re.match(r"LATIN SMALL LETTER (\w) WITH", unicodedata.name(letter, ""))
    )
}
_COMBINING_ACCENT = r"\p{InCombiningDiacriticalMarks}"


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Accents are preserved."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def words(text: Column) -> Column:
    """Tokenize text in any script into distinct lowercase words. Return an empty array for null input."""
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercase_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def fold_name(name: Column) -> Column:
    """Lowercase a name and strip Latin accents and non-alphanumeric characters. Return null if the result is empty."""
    unaccented = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.nullif(
        F.regexp_replace(
            unaccented, rf"[^\p{{L}}\p{{M}}\p{{N}}]|{_COMBINING_ACCENT}", ""
        ),
        F.lit(""),
    )
