"""Parsing and normalisation of numbers, teams and player names in scraped text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

# In Spark's regular expressions, \s and \d match ASCII characters only.
_INTEGER_PATTERN = r"\A\s*([+-]?\d+)\s*\z"
_WHITESPACE_PATTERN = r"[ \t\n\r\u00A0]+"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and padding as a 32-bit integer, or return null."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")


def extract_id(text: Column, pattern: str) -> Column:
    """Extract the pattern's first capture group as a 64-bit id, or null if there is no match."""
    return regexp_extract(text, pattern, 1).try_cast("bigint")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def clean_team_members(team: Column) -> Column:
    """Deduplicate team members and drop nulls and empty strings. A null team becomes empty."""
    members = array_except(team, array(lit(""), lit(None)))
    return coalesce(members, array().cast("array<string>"))


def normalise_whitespace(name: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(name, _WHITESPACE_PATTERN, " "))


def normalise_name(name: Column) -> Column:
    """Normalise a name to lowercase, single-spaced Unicode NFC, preserving accents.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names only.
    """

    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return normalise_whitespace(to_lowercase_nfc(name))
