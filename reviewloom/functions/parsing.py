"""Parse the raw text fields of a review into keys, titles and numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewloom.functions.text import lower_case

# Null markers that spreadsheets and dataframe tools write to key columns.
MISSING_KEY_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a number using only ASCII digits and dots; return null if invalid or infinite.

    ``$1,299.50`` becomes 1299.5 and ``4.0 stars`` becomes 4. Signs and separators are also
    stripped, so ``-3`` becomes 3 and ``4/5`` becomes 45.
    """
    digits = F.nullif(F.regexp_replace(text, "[^0-9.]+", ""), F.lit(""))
    return F.nullif(digits.try_cast(data_type), F.lit(float("inf")).cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null for anything else."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_votes(helpfulness: Column) -> tuple[Column, Column]:
    """Parse text such as ``2/3`` into helpful and total votes; both are 0 for invalid input."""
    helpful, total = (
        F.nullif(
            F.regexp_extract(helpfulness, r"\A([0-9]{1,9})/([0-9]{1,9})\z", group),
            F.lit(""),
        )
        for group in (1, 2)
    )
    is_valid = helpful.cast("int") <= total.cast("int")
    return tuple(
        F.when(is_valid, votes.cast("int")).otherwise(0) for votes in (helpful, total)
    )


def coerce_number(value: Column) -> Column:
    """Cast a column of any type to double, returning null for NaN and unparseable text."""
    return F.nanvl(value.try_cast("double"), F.lit(None))


def is_missing_key(key: Column, tokens: Sequence[str] = MISSING_KEY_TOKENS) -> Column:
    """Check whether a key is null or in ``tokens``. Matching is case- and whitespace-sensitive."""
    return key.isNull() | key.isin(*tokens)


def normalize_title(title: Column) -> Column:
    """Trim Unicode whitespace and replace a null title with the empty string."""
    return F.btrim(F.coalesce(title, F.lit("")), F.lit(WHITE_SPACE))


def normalize_key(key: Column) -> Column:
    """Trim and lowercase a key to tolerate common data entry errors."""
    return lower_case(F.btrim(key, F.lit(WHITE_SPACE)))


def pushdown_barrier(*columns: Column) -> Column:
    """Project named ``columns`` so that downstream filters reuse their computed values.

    Spark pushes a filter below a projection by inlining the projected expression into every
    comparison, which repeats a regular expression or a CSV parse several times per row. A
    one-row generator blocks this predicate pushdown; filters on other columns still reach the scan.
    """
    return F.inline(F.array(F.struct(*columns)))
