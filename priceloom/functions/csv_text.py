"""Parse CSV text into records and fields without knowing the column count in advance.

Spark's CSV reader needs one schema for all files, but delivered files vary in schema.
A field that starts with a double quote may contain commas, line breaks and doubled quotes; any
other quote, and the backslash, is treated as a literal. The patterns never backtrack, so
matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from priceloom.functions.text import SPACE

_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_CONTENT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_FIELD_START = rf'(?:"{_QUOTED_CONTENT}"|(?!"))'
_FIELD = rf"{_FIELD_START}[^,]*"
_FIELDS = (
    rf'{_FIELD_START}(?:(?>[^"\r\n]+)|\r(?!\n)|(?<=,)"{_QUOTED_CONTENT}"|(?<!,)")*+'
)
_RECORD = rf"\G(?:\A{_BYTE_ORDER_MARK})?+({_FIELDS})(?:\r?\n|\z)"


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping blanks and a final record with an unclosed quote."""
    records = regexp_extract_all(text, lit(_RECORD), 1)
    return F.filter(records, lambda record: ~is_blank_record(record))


def first_record(text: Column) -> Column:
    """Return the first record of :func:`split_records` without scanning the rest of the file."""
    blank_lines = rf'(?:(?:"{SPACE}*+")?[{SPACE}&&[^\n]]*+(?:\n|\z))*+'
    pattern = rf"\A{_BYTE_ORDER_MARK}?+{blank_lines}({_FIELDS})(?:\r?\n|\z)"
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def is_blank_record(record: Column) -> Column:
    """Return whether the record is a single blank field."""
    return record.rlike(rf'\A(?:"{SPACE}*+")?{SPACE}*+\z')


def is_lone_quote(line: Column) -> Column:
    """Match a line of only one quote and whitespace, as at each end of a multiline blank record."""
    return line.rlike(rf'\A{SPACE}*+"{SPACE}*+\z')


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    stripped = regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1")
    unescaped = replace(stripped, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a quoted field is still open at the end of a physical line."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return ~text.rlike(rf"\A{_FIELDS}\z")
