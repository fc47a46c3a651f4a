"""Join operators with explicit, size-checked broadcast decisions.

A side is broadcast only after counting it against a row bound; beyond the
bound the join falls back to a shuffle join, so a dimension that grows with
the data never lands whole on every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so checking a large side costs
    one bounded scan rather than a full count.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it fits the row bound, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_dimension(fact: DataFrame, dim: DataFrame, key: str | Sequence[str],
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join of a fact table to a dimension keyed uniquely by ``key``.

    Unmatched and NULL-key fact rows keep NULL dimension columns; no fact row
    is dropped or repeated as long as the dimension key is unique.
    """
    return fact.join(sized_broadcast(dim, max_broadcast_rows), key, "left")



def join_natural_null_safe(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every shared column, with NULL matching NULL."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("no shared columns to join on")
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in shared else F.col(c)
                       for c in right.columns])
    cond = None
    for c in shared:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("right", "outer", "full", "rightouter", "right_outer", "fullouter", "full_outer"):
        joined = joined.withColumns({c: F.coalesce(c, f"__r_{c}") for c in shared})
    return joined.drop(*[f"__r_{c}" for c in shared])


def join_keyed_suffix(left: DataFrame, right: DataFrame, key: str | Sequence[str],
                      how: str = "left", suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Keyed join; non-key columns present on both sides get suffixes."""
    keys = [key] if isinstance(key, str) else list(key)
    clash = [c for c in left.columns if c in right.columns and c not in keys]
    lx = left.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c)
                       for c in left.columns])
    ry = right.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c)
                        for c in right.columns])
    return lx.join(ry, keys, how)


def exclude_keys(df: DataFrame, excluded: DataFrame, key: str,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Remove rows whose ``key`` is listed in ``excluded`` (NULL keys stay)."""
    keys = excluded.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(sized_broadcast(keys, max_broadcast_rows), key, "left_anti")
