"""Tests for the column expressions that parse raw text. The malformed values are synthetic."""

from pyspark.sql import functions as F

from reviewloom.functions import parsing, text
from tests.samples import make_df


def evaluate_column_function(spark, column_fn, cases, data_type="string") -> dict:
    df = make_df(spark, [(case,) for case in cases], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_parse_number_keeps_only_ascii_digits_and_dots(spark):
    cases = {
        "$1,299.50": 1299.5,
        "4.0 stars": 4.0,
        "-3": 3.0,
        "4/5": 45.0,
        "1e3": 13.0,
        "5d": 5.0,
        " 7 ": 7.0,
        "5.": 5.0,
        ".5": 0.5,
        "0.00": 0.0,
        **dict.fromkeys(
            [None, "", "unknown", "NaN", "Infinity", ".", "1.2.3", "٣", "9" * 400]
        ),
    }
    assert evaluate_column_function(spark, parsing.parse_number, cases) == cases


def test_parse_number_returns_null_on_float_overflow(spark):
    cases = {"9" * 40: None, "2.5": 2.5}
    assert (
        evaluate_column_function(
            spark, lambda value: parsing.parse_number(value, "float"), cases
        )
        == cases
    )


def test_parse_integer_is_strict(spark):
    cases = {"+7": 7, "-1": -1, "007": 7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), " 7", "7\n", "7.0", "1e3", "٣", "-"])
    assert evaluate_column_function(spark, parsing.parse_integer, cases) == cases


def test_coerce_number_returns_null_for_nan_and_text(spark):
    cases = {"-0.5": -0.5, "NaN": None, "high": None}
    assert evaluate_column_function(spark, parsing.coerce_number, cases) == cases


def test_parse_votes_returns_zeros_for_invalid_input(spark):
    cases = {
        "2/3": [2, 3],
        "0/9": [0, 9],
        **{invalid: [0, 0] for invalid in (None, "5/2", "1 of 2")},
    }
    assert (
        evaluate_column_function(
            spark, lambda value: F.array(*parsing.parse_votes(value)), cases
        )
        == cases
    )


def test_is_missing_key_matches_only_exact_null_tokens(spark):
    cases = dict.fromkeys([None, "", "NA", "null", "#N/A N/A"], True)
    cases |= dict.fromkeys(["unknown", "na", " NA", " ", "0"], False)
    assert evaluate_column_function(spark, parsing.is_missing_key, cases) == cases


def test_normalize_title_trims_only_surrounding_whitespace(spark):
    cases = {None: "", "\t a  b\xa0\n": "a  b", "\u3000": "", "\u200bmug": "\u200bmug"}
    assert evaluate_column_function(spark, parsing.normalize_title, cases) == cases


def test_tokenizer_extracts_runs_of_letters_numbers_and_underscores(spark):
    cases = {
        "The T-Shirt, XL shirt": ["the", "shirt", "xl", "shirt"],
        "CAFÉ cafe\u0301s Набор": ["café", "cafe", "набор"],
        "men's tea_pot 2 12½": ["men", "tea_pot", "12½"],
        "": [],
    }
    assert evaluate_column_function(spark, text.words, cases) == cases


def test_tokenizer_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    cases = {"IRON CAFÉ": ["iron", "café"]}
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert evaluate_column_function(spark, text.words, cases) == cases
    finally:
        locale_class.setDefault(original_locale)
