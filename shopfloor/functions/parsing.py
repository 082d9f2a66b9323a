"""Strict text-to-type parsers for reading fields.

They are plain column expressions, so parsing stays inside whole-stage codegen
and runs wherever the lines are; no Python runs per row.

Accepted forms:

* integer: optional sign and digits, within 32 bits;
* number: optional sign, digits with an optional fraction (or a bare fraction),
  optional exponent;
* timestamp: ``yyyy-MM-dd HH:mm:ss`` or with ``T`` between date and time, an
  optional fraction of up to six digits, no zone; read as UTC.

The text ``NaN`` and the empty string are null in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Stands for a comma that splits while a line is taken apart at its quotes.
_CUT = "\x00,\x00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(s: str | Column) -> Column:
    """True for the empty string and the text ``NaN`` (both read as null)."""
    col = _col(s)
    return (col == F.lit("")) | (col == F.lit("NaN"))


def parse_int(s: str | Column) -> Column:
    col = _col(s)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def parse_double(s: str | Column) -> Column:
    col = _col(s)
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))


def parse_utc_timestamp(s: str | Column) -> Column:
    """Parse a zone-less timestamp text as UTC, independent of the session zone."""
    col = _col(s)
    return F.when(col.rlike(TIMESTAMP_PATTERN), F.concat(col, F.lit("+00:00")).try_cast("timestamp"))


def strip_cr(line: str | Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_csv(line: str | Column) -> Column:
    """Split a CSV line into raw fields; commas inside double quotes do not split.

    A quote without a partner encloses nothing. Lines with a quote are split at
    the quotes first: every second piece is inside, but for one that is never closed.
    """
    col = _col(line)

    def cut(pieces: Column) -> Column:
        marked = F.transform(
            pieces,
            lambda piece, i: F.when(
                (i % 2 == 0) | (i == F.size(pieces) - 1), F.replace(piece, F.lit(","), F.lit(_CUT))
            ).otherwise(piece),
        )
        return F.split(F.array_join(marked, '"'), _CUT, -1)

    # The array of one binds the pieces, so that they are made once per line.
    quoted = F.get(F.transform(F.array(F.split(col, '"', -1)), cut), F.lit(0))
    return F.when(col.contains('"'), quoted).otherwise(F.split(col, ",", -1))


def unquote(field: str | Column) -> Column:
    """Remove one pair of surrounding double quotes."""
    return F.regexp_replace(_col(field), r'(?s)^"(.*)"\z', "$1")


def field_at(fields: str | Column, position: str | Column | int) -> Column:
    """1-based field of a split line, unquoted; null when the line is shorter or
    the position is not positive (e.g. a name missing from the header)."""
    pos = F.lit(position) if isinstance(position, int) else _col(position)
    return F.when(pos > 0, unquote(F.try_element_at(_col(fields), pos)))
