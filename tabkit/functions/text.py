"""Text expressions: keyword search and placeholder handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """The first keyword, in binary text order, that occurs as a substring of ``text``.

    NULL when none occurs or ``text`` is NULL. Substrings, not words: ``gaston``
    contains ``aston``.
    """
    ordered = sorted(set(keywords), key=lambda k: k.encode("utf-8"))
    if not ordered:
        return F.lit(None).cast("string")
    expr = None
    for kw in ordered:
        cond = text.contains(F.lit(kw))
        expr = F.when(cond, F.lit(kw)) if expr is None else expr.when(cond, F.lit(kw))
    return expr


def keyword_label(matched: Column, labels: dict[str, str]) -> Column:
    """Map a matched keyword to its label."""
    expr = None
    for kw, label in sorted(labels.items()):
        cond = matched == F.lit(kw)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def null_if_token(col: Column, token: str) -> Column:
    """NULL where the whole cell equals ``token``; other cells unchanged."""
    return F.when(col == F.lit(token), F.lit(None).cast("string")).otherwise(col)
