"""Building display text from columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def format_text(fmt: str, *cols: Column | str) -> Column:
    """``printf``-style text; a null argument is written as ``null``.

    ``concat`` would turn the whole text null when one part is null.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in cols]
    return F.format_string(fmt, *parts)


def zero_padded_label(prefix: str, number: Column | str, width: int) -> Column:
    """``prefix`` followed by ``number`` padded with zeros to ``width`` digits, e.g. Stu00001."""
    value = F.col(number) if isinstance(number, str) else number
    return F.concat(F.lit(prefix), F.lpad(value.cast("string"), width, "0"))
