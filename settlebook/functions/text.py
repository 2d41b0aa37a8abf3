"""Text cleaning and normalization helpers."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    collate,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    trim,
    upper,
    when,
)

from settlebook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Unicode whitespace and the four ASCII separators, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent missing values in spreadsheets and exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode's default rules, regardless of executor locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def normalize_key(text: Column) -> Column:
    """Trim spaces from a key and uppercase it, regardless of locale. Tabs are preserved."""
    return collate(upper(collate(trim(text), "UNICODE")), "UTF8_BINARY").cast("string")


def normalize_text(text: Column) -> Column:
    """Trim whitespace and lowercase the text. Nulls are preserved."""
    return lower_case(btrim(text.cast("string"), lit(WHITE_SPACE)))


def null_if_missing(cell: Column) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def whole_number(cell: Column) -> Column:
    """Parse a cell such as `-7` or `7.0` as a 64-bit integer, returning null if it is invalid."""
    return regexp_extract(cell, r"\A([+-]?\d++)(?:\.0*+)?\z", 1).try_cast("bigint")


def normalize_for_comparison(text: str) -> str:
    """Lowercase a string and strip accents and trailing spaces."""
    nfd_text = unicodedata.normalize("NFD", text)
    return (
        "".join(c for c in nfd_text if unicodedata.category(c)[0] != "M")
        .lower()
        .rstrip(" ")
    )


def loose_form(text: Column | str) -> Column:
    """Apply `normalize_for_comparison` to a column.

    Spark has no Unicode decomposition, so this runs in Python, once per distinct value in each
    Arrow batch. Apply it after aggregation where possible.
    """

    def normalize_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalized = [
            normalize_for_comparison(value) for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    return arrow_udf(normalize_batch, "string")(text)


def words(text: Column) -> Column:
    """Extract lowercase words (sequences of letters). Null input returns an empty array."""
    word_pattern = lit(r"[\p{L}\p{M}]+")
    return regexp_extract_all(lower_case(coalesce(text, lit(""))), word_pattern, 0)
