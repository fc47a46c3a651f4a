"""Standardisation of features.

Fitting a standardiser is one global aggregate whose single result row (a
mean and a deviation per column) is the only thing brought to the driver; it
is applied back as literal column expressions, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Standardizer:
    """Fitted means and deviations per column."""

    means: dict[str, float | None]
    stds: dict[str, float | None]

    def column(self, name: str, source: Column | None = None) -> Column:
        """``(x - mean) / sd``; NULL stays NULL, a zero or undefined sd gives NULL."""
        x = F.col(name) if source is None else source
        mean, sd = self.means.get(name), self.stds.get(name)
        if mean is None or sd is None or sd == 0 or sd != sd:
            return F.lit(None).cast("double")
        return (x - F.lit(float(mean))) / F.lit(float(sd))


def fit_standardizer(df: DataFrame, columns: Sequence[str], sample: bool = True) -> Standardizer:
    """Means and standard deviations (sample by default) over non-NULL values."""
    sd = F.stddev_samp if sample else F.stddev_pop
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), sd(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return Standardizer(means={c: row[f"m_{c}"] for c in columns},
                        stds={c: row[f"s_{c}"] for c in columns})


def standardize(df: DataFrame, columns: Sequence[str], sample: bool = True,
                prefix: str = "") -> DataFrame:
    """Z-score ``columns`` over all rows of ``df`` (NULLs skipped).

    With an empty ``prefix`` the columns are replaced in place; otherwise the
    z-scores are added as ``<prefix><column>``.
    """
    scaler = fit_standardizer(df, columns, sample)
    return df.withColumns({f"{prefix}{c}": scaler.column(c) for c in columns})
