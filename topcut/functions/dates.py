"""Date parsing for the formats used by the results site."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    lit,
    substring,
    when,
)

_MONTH_ABBREVIATIONS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_SHORT_DATE_PATTERN = rf"\A\d\d ({'|'.join(_MONTH_ABBREVIATIONS)}) \d\d\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_date(text: Column) -> Column:
    """Parse a valid date formatted exactly like '07 Mar 19' or '2019-03-07', or return null.

    The format is checked first because Spark's parsers also accept other casing and padding.
    """
    month = array_position(lit(_MONTH_ABBREVIATIONS), substring(text, 4, 3))
    year = concat(lit("20"), substring(text, 8, 2))
    reformatted = concat_ws("-", year, month.cast("string"), substring(text, 1, 2))
    iso = when(text.rlike(_SHORT_DATE_PATTERN), reformatted).when(
        text.rlike(_ISO_DATE_PATTERN), text
    )
    return iso.try_cast("date")
