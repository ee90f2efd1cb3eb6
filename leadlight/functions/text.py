"""String cleaning and parsing expressions. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    initcap,
    length,
    lit,
    lower,
    nanvl,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

from leadlight.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent a missing value in a CSV field.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "<NA>")

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def normalize_category(text: ColumnOrName, common_values: Sequence[str] = ()) -> Column:
    """Normalize a categorical value by trimming whitespace and lowercasing it.

    ``common_values`` lists frequent, already normalized values as a fast path: comparing is cheaper than trimming.
    """
    text = as_column(text)
    normalized = lower(btrim(text, lit(WHITESPACE_CHARS)))
    return (
        when(text.isin(*common_values), text).otherwise(normalized)
        if common_values
        else normalized
    )


def title_case(text: ColumnOrName) -> Column:
    """Capitalize the first letter of each run of letters and lowercase the rest, as in ``Credit_Card``."""

    def capitalize(token: Column) -> Column:
        return concat(
            initcap(upper(substring(token, 1, 1))), lower(substr(token, lit(2)))
        )

    tokens = regexp_extract_all(as_column(text), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace values that exactly match one of ``NULL_MARKERS`` with null."""
    text = as_column(text)
    return when(~text.isin(*NULL_MARKERS), text)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. Date values pass through."""
    text = as_column(text).cast("string")
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces.

    A plain cast would also accept ``inf``, ``7d`` and hexadecimal numbers.
    """
    text = as_column(text)
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    # x % inf is x, or NaN if x overflowed to infinity. An explicit check would parse the text twice.
    return nanvl(number % float("inf"), lit(None))


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving their quotes. Lines without quotes skip the regex."""
    line = as_column(line)
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: ColumnOrName) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape its doubled quotes."""
    field = as_column(field)
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
