"""Column expressions for words and character n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTERS = r"\p{L}\p{N}\-"


def normalize_phrase(text: Column | str) -> Column:
    """Return the text's words upper-cased and joined by single spaces, or an empty string if there are none.

    A word is a maximal run of letters, numbers and hyphens. The text is tokenized before it is
    upper-cased, because upper-casing can expand one letter into a letter and a combining mark.
    """
    words = F.regexp_extract_all(text, F.lit(f"[{WORD_CHARACTERS}]+"), 0)
    return F.upper(F.array_join(words, " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points)."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, 3)
        )
    )


def shape(text: Column | str) -> Column:
    """Return the word shape: runs of upper-case letters become ``A``, other letters ``a``, and numbers ``0``."""
    letter_shape = F.regexp_replace(
        F.regexp_replace(text, r"\p{Lu}+", "A"), r"[\p{L}\p{M}&&[^A]]+", "a"
    )
    return F.regexp_replace(letter_shape, r"\p{N}+", "0")


def text_suffix(text: Column | str, length: int) -> Column:
    return F.right(text, F.lit(length))
