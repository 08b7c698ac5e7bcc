"""Test the date and text column functions."""

from datetime import date

from feedlake.functions.dates import compact_date, compact_date_to_iso, leading_iso_date
from feedlake.functions.text import (
    digits_to_long,
    has_phrase,
    is_blank,
    truncate_text,
    words,
)


def assert_outputs(spark, column_fn, cases: dict) -> None:
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(input_df.select("text", column_fn("text")).collect()) == cases


def test_compact_date_parses_only_valid_yyyymmdd(spark):
    valid = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    invalid = [
        "20230229",
        "20241399",
        "00000101",
        "2024011",
        "202401011",
        "2024-1-1",
        " 20240101",
        "20240101\n",
        "",
        None,
    ]
    assert_outputs(spark, compact_date, valid | dict.fromkeys(invalid))


def test_formats_and_parses_iso_cursor_dates(spark):
    assert_outputs(
        spark,
        compact_date_to_iso,
        {"20120815": "2012-08-15T00:00:00Z", "20241399": None},
    )
    assert_outputs(
        spark,
        leading_iso_date,
        {
            "2025-02-12T17:05:41+00:00": date(2025, 2, 12),
            "2023-13-40": None,
            "2023-1-4": None,
        },
    )


def test_tokenizes_into_lowercase_alphanumeric_words(spark):
    cases = {
        "It's 2_AÇAÍ": ["it", "s", "2", "açaí"],
        "jalapen\u0303o": ["jalapen", "o"],
        "抹茶🌶½": ["抹茶", "½"],
        "--": [],
    }
    assert_outputs(spark, words, cases)


def test_has_phrase_matches_whole_words_in_order(spark):
    cases = {
        "Class I": True,
        "(CLASS -- i)": True,
        "Class III": False,
        "I class": False,
        "subclass i": False,
        None: False,
    }
    assert_outputs(spark, lambda text: has_phrase(text, "Class I"), cases)
    assert_outputs(spark, lambda text: has_phrase(text, "--"), {"--": False, "": False})


def test_is_blank_handles_unicode_whitespace(spark):
    blank = ["", " \t\r\n", "\u00a0\u2003\u0085"]
    assert_outputs(
        spark,
        is_blank,
        dict.fromkeys(blank, True)
        | dict.fromkeys([" x", "~~", "\u200b", "é", "N/A"], False),
    )


def test_truncate_text_counts_code_points(spark):
    assert_outputs(
        spark,
        lambda text: truncate_text(text, 2),
        {"🌶🌶🌶": "🌶🌶...", "a": "a...", None: None},
    )
    assert_outputs(
        spark,
        lambda text: truncate_text(text, 2, always_dots=False),
        {"🌶🌶🌶": "🌶🌶...", "🌶🌶": "🌶🌶"},
    )


def test_digits_to_long_accepts_only_ascii_digits_within_int64_range(spark):
    invalid = [str(2**63), "-1", "+1", "1.0", " 1", "1\n", "١", ""]
    assert_outputs(
        spark,
        digits_to_long,
        {"007": 7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(invalid),
    )
