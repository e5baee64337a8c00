"""Topic regular expressions, matched the way the report job always has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_anchored(regex: str | None) -> str:
    """Anchor a regex at the start of the text only; the end stays open.

    The whole expression, alternatives included, is wrapped so that ``a|b``
    means "starts with a or starts with b".  A missing regex means ``.*``.
    """
    return "^(?:" + (".*" if regex is None else regex) + ")"


def starts_with_regex(regex: str | None, column="topic") -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(start_anchored(regex))
