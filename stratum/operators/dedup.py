"""Choosing one row per key.

``pick_max`` keeps, for every key, the row whose ordering tuple is greatest.
It is an aggregate (``max_by`` over structs), not a window: each task first
reduces its own rows per key (partial aggregation) before the shuffle, so a
key carrying a large share of the rows never lands whole in one task.

Where few keys occur more than once, ``repeated_keys`` and ``keys_found_in`` tell which
these are by moving keys only. All other rows can then stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_max(df: DataFrame, keys: Sequence[str | Column], ordering: Sequence[Column],
             value_cols: Sequence[str] | None = None, tiebreak: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``ordering`` tuple.

    Structs compare field by field with nulls lowest. With ``tiebreak`` the
    value columns are appended to the ordering so that rows tied on it resolve
    the same way on every run; leave it off when tied rows are known copies.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    values = [c for c in (value_cols or df.columns) if c not in key_names]
    row = F.struct(*[F.col(f"`{c}`") for c in values])
    order = F.struct(*ordering, *([F.col(f"`{c}`") for c in values] if tiebreak else []))
    picked = (df.groupBy(*[c.alias(n) for c, n in zip(key_cols, key_names)])
              .agg(F.max_by(row, order).alias("_row")))
    return picked.select(*key_names, *[F.col("_row")[c].alias(c) for c in values])


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that more than one row has."""
    return df.groupBy(*keys).count().where("count > 1").select(*keys)


def keys_found_in(stored: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of ``stored`` that rows of ``df`` have too."""
    return stored.select(*keys).join(df.select(*keys), list(keys), "left_semi")


def with_keys(df: DataFrame, found: DataFrame, keys: Sequence[str], *, among: bool = True) -> DataFrame:
    """Rows whose key is among those of ``found``, or is not. A null equals a null."""
    other = found.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return df.join(other, same, "left_semi" if among else "left_anti")


def count_distinct_rows(df: DataFrame, cols: Sequence[str]) -> Column:
    """Aggregate: number of distinct tuples of ``cols`` (null equals null)."""
    return F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in cols]))
