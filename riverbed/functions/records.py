"""Splitting quoted, comma-separated message lines into fields.

An order line looks like ``"f1","f2",...,"f10"``: every field in double
quotes, fields joined by ``","``.  A field may itself contain commas, so the
line is split on the three-character separator, never on a bare comma.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Field names of an order line, in message order.
ORDER_FIELDS = ("id", "commodity_id", "order_num", "usercode", "status",
                "amount", "phone_num", "create_time", "addr", "order_flag")

# Separator between quoted fields: quote, comma, quote.
FIELD_SEPARATOR = '","'

# Characters that count as blank in a message value.
BLANK_PATTERN = r"^[ \t\r\n]*\z"
NON_BLANK_PATTERN = r"[^ \t\r\n]"


def split_quoted_fields(value: Column) -> Column:
    """The fields of a quoted line as an array, outer quotes removed."""
    inner = F.substring(value, F.lit(2), F.length(value) - 2)
    return F.split(inner, FIELD_SEPARATOR, -1)


def quoted_record_ok(value: Column, fields: Column, n_fields: int) -> Column:
    """True when ``value`` is a quoted line of exactly ``n_fields`` fields."""
    return (F.coalesce(
        (F.length(value) >= 2) & value.startswith('"') & value.endswith('"')
        & (F.size(fields) == n_fields), F.lit(False)))


def is_blank(value: Column) -> Column:
    """Null, empty, or only spaces, tabs, carriage returns and line feeds."""
    return value.isNull() | value.rlike(BLANK_PATTERN)


def is_non_blank(value: Column) -> Column:
    return F.coalesce(value.rlike(NON_BLANK_PATTERN), F.lit(False))
