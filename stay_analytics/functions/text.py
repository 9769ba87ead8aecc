"""Comment text tests shared by the review jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(comments: Column | str) -> Column:
    """True for NULL text and text that is empty after trimming U+0020 spaces.

    Spark's ``trim`` removes only the ASCII space, so a lone newline, tab,
    non-breaking space or ``<br/>`` is not blank.
    """
    c = _col(comments)
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_not_blank(comments: Column | str) -> Column:
    """Negation of :func:`is_blank` that is never NULL."""
    c = _col(comments)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def text_length(comments: Column | str) -> Column:
    """Unicode code points of the untrimmed text; CR LF counts 2."""
    return F.length(_col(comments))
