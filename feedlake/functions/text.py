"""Text functions for tokenization, phrase matching, validation and truncation.

A word is a maximal sequence of Unicode letters and numbers. No Unicode normalization, stemming or accent folding is done.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[\p{L}\p{N}]+"


def tokenize(text: ColumnOrName) -> Column:
    """Split text into words, preserving order and case."""
    return F.regexp_extract_all(as_column(text), F.lit(WORD_PATTERN), 0)


def words(text: ColumnOrName) -> Column:
    """Lowercase and tokenize text, preserving word order."""
    return tokenize(F.lower(as_column(text)))


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct words of the lowercased text."""
    return F.array_distinct(words(text))


def normalize_words(text: ColumnOrName) -> Column:
    """Normalize case, punctuation and whitespace by joining the lowercased words with single spaces."""
    return F.array_join(words(text), " ")


def normalize_and_pad(text: ColumnOrName) -> Column:
    """Normalize text and pad both ends with a space, so substring matches align with word boundaries."""
    space = F.lit(" ")
    return F.concat(space, normalize_words(text), space)


def has_phrase(text: ColumnOrName, phrase: str) -> Column:
    """Check whether the words of `phrase` (at least one) occur consecutively in `text`. Never returns null."""
    text, phrase_col = as_column(text), F.lit(phrase)
    # A cheap substring prefilter avoids tokenizing most rows.
    is_candidate = F.lower(text).contains(F.get(words(phrase_col), 0))
    return F.coalesce(
        is_candidate & normalize_and_pad(text).contains(normalize_and_pad(phrase_col)),
        F.lit(False),
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or only Unicode whitespace, including tabs and non-breaking spaces."""
    text = as_column(text)
    # Fast path: skip the regex for strings that start with a visible ASCII character.
    return ~(text.between("!", "~") | text.rlike(r"(?U)\S"))


def is_digits(text: ColumnOrName, at_most: int | None = None) -> Column:
    """Check whether a string consists solely of one or more ASCII digits."""
    return as_column(text).rlike(rf"\A[0-9]{{1,{at_most or ''}}}\z")


def digits_to_long(text: ColumnOrName, at_most: int | None = None) -> Column:
    """Parse a string of ASCII digits as a long. Return null for signs, padding or 64-bit overflow."""
    return F.when(is_digits(text, at_most), as_column(text).try_cast("long"))


def truncate_text(text: ColumnOrName, length: int, always_dots: bool = True) -> Column:
    """Truncate text to `length` characters and append '...' for display. Nulls are preserved.

    If `always_dots` is False, text of at most `length` characters is returned unchanged.
    """
    text = as_column(text)
    preview = F.concat(text.substr(1, length), F.lit("..."))
    return (
        preview
        if always_dots
        else F.when(F.length(text) > length, preview).otherwise(text)
    )
