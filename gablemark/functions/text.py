"""Parse numbers, dates and CSV fields from scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_CSV_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace, including full-width and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some programs write at the start of a file."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def extract_first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first match of ``pattern``; null if there is no match.

    ``regexp_extract`` alone returns '' in that case, and every failed cast of '' incurs the cost
    of an exception.
    """
    return nullif(regexp_extract(text, pattern, group), lit(""))


def to_double(text: Column) -> Column:
    """Parse a finite decimal number. A cast alone would also accept 'NaN', '1d' and 'inf'."""
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    return when(
        trimmed.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def to_long(text: Column) -> Column:
    """Parse a decimal number and truncate it to a long, without losing precision above 2**53."""
    return (
        extract_first_match(trim(text), _DECIMAL_PATTERN)
        .try_cast("decimal(38,18)")
        .try_cast("long")
    )


def parse_filename_date(file_name: Column) -> Column:
    """Parse a file name's first eight consecutive digits as a date; null if missing or invalid."""
    digits = extract_first_match(file_name, "[0-9]{8}")
    return regexp_replace(digits, "(?!0000)(....)(..)(..)", "$1-$2-$3").try_cast("date")


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into any number of fields, preserving their quotes.

    ``from_csv`` needs one schema for all rows, and hides whether a record had too few or too many
    fields. Crawl files have varying schemas, and both kinds of malformed record must be counted.
    """
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_csv_record`` field and unescape doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
