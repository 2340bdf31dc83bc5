"""Evaluating an expensive expression exactly once per row.

Catalyst substitutes a derived column's expression wherever the column is
used: a filter on it is pushed below the projection that defined it, with
the expression copied in. For a JSON parse or a regular expression that
means parsing a row several times. Columns produced by a generator are
attributes of the generator's output; a filter on them stays above it, so
the generator's expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each evaluated once per row however often it is
    used later (one-element ``inline``, one output row per input row)."""
    keep = [F.col(c) for c in df.columns if c not in columns]
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
