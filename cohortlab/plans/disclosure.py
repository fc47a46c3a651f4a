"""Counts for publication: small groups are hidden, and so is what would give them away.

The counts form a table of schools by ethnic group with its totals. Each row
and each column adds up to its total, so a hidden count can be worked out
exactly when no closed chain of hidden counts, alternating between rows and
columns, runs through it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import reliable_checkpoint


def _linked(rows: Iterable[int]) -> list[int]:
    """Join columns (bits) that hidden counts of the same row link, directly or in steps."""
    groups: list[int] = []
    for row in rows:
        for group in [g for g in groups if g & row]:
            groups.remove(group)
            row |= group
        groups.append(row)
    return groups


def _is_safe(table: Counter[tuple[int, int]]) -> bool:
    """Say whether no small count follows from the shown ones; counts rows by (hidden, small) columns."""
    rows = Counter()
    for (hidden, _), n in table.items():
        rows[hidden] += n
    links = {hidden: _linked(other for other, n in rows.items() if n > (other == hidden)) for hidden in rows}
    return all(any(group & bit and group & hidden & ~bit for group in links[hidden])
               for (hidden, small), n in table.items() if n
               for bit in (1 << k for k in range(small.bit_length())) if small & bit)


def choose_hidden(rows: list[tuple[int, int, int]]) -> list[int]:
    """Choose the columns to hide in each kind of row, given as (columns that occur, small ones, number of rows).

    Starts with everything hidden and shows one count after another, in the
    order given, wherever no small count follows. What then stays hidden is
    needed, since showing more never makes another count safer to show. Equal
    rows may share an entry if two more of their kind come later.
    """
    table = Counter()
    for occur, small, n in rows:
        table[occur, small] += n
    chosen = []
    for occur, small, n in rows:
        hidden = occur
        for bit in (1 << k for k in range(occur.bit_length())):
            if occur & bit and not small & bit:
                trial = table.copy()
                trial[hidden, small] -= 1
                trial[hidden & ~bit, small] += 1
                if _is_safe(+trial):
                    table, hidden = trial, hidden & ~bit
        table[hidden, small] += n - 1
        table[occur, small] -= n - 1
        chosen.append(hidden)
    return chosen


def releasable_outcomes(features: DataFrame, largest_small: int = 30) -> DataFrame:
    """Students and graduates by school and ethnic group, with all totals, fit for publication.

    Counts of at most ``largest_small`` students are NULL, and so are as many
    others as it takes to keep anyone from working those out. Students without
    a school form one of their own; ``eth`` is never NULL in the features.

    Schools in which the same groups occur and are small are treated alike, but
    for the two smallest of them. So the choice depends on the kinds of schools,
    of which there are few, and only those reach the driver.
    """
    cells = features.groupBy("mod_sch", "eth").agg(F.count(F.lit(1)).alias("students"),
                                                   F.count_if(F.col("graduate") == 1).alias("graduates"))
    table = reliable_checkpoint(cells.cube("mod_sch", "eth").agg(
        F.grouping("mod_sch").alias("all_schools"), F.grouping("eth").alias("all_groups"),
        F.sum("students").alias("students"), F.sum("graduates").alias("graduates")))
    column = F.when(F.col("all_groups") == 1, 1)
    for k, row in enumerate(table.where("all_groups = 0").select("eth").distinct().orderBy("eth").collect()):
        column = column.when(F.col("eth") == row.eth, 2 << k)
    table = table.withColumn("column", column.cast("long"))
    small = F.when(F.col("students") <= largest_small, F.col("column"))
    kind = ["all_schools", "occur", "small"]
    schools = table.groupBy("all_schools", "mod_sch").agg(
        F.bit_or("column").alias("occur"), F.coalesce(F.bit_or(small), F.lit(0)).alias("small"),
        F.max("students").alias("size"), F.collect_list(F.struct("column", "eth", "students", "graduates")).alias("counts"))

    # The row of all schools comes first, so that its counts are shown if possible; then schools without small counts.
    smallest = F.row_number().over(Window.partitionBy(*kind).orderBy("size", "mod_sch"))
    single = schools.select(*kind, "mod_sch", smallest.alias("nth")).where("nth <= 2").collect()
    alike = schools.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).where("n > 2").collect()
    rows = sorted([(*r[:3], r.n - 2, 3, None) for r in alike] + [(*r[:3], 1, r.nth, r.mod_sch) for r in single],
                  key=lambda r: (-r[0], r[2] > 0, r[1], r[2], -r[4]))
    chosen = [(*r, hidden) for r, hidden in zip(rows, choose_hidden([r[1:4] for r in rows]))]
    spark = features.sparkSession
    usual = spark.createDataFrame([(*r[:3], r[6]) for r in chosen if r[4] == 3],
                                  "all_schools tinyint, occur long, small long, usual long")
    own = spark.createDataFrame([(r[0], r[5], r[6]) for r in chosen if r[4] < 3],
                                "every tinyint, school string, own long")
    shown = (F.coalesce("own", "usual").bitwiseAND(F.col("c.column")) == 0)
    level = F.when(F.col("all_schools") == 1, F.when(F.col("c.column") == 1, "total").otherwise("group")) \
        .otherwise(F.when(F.col("c.column") == 1, "school").otherwise("cell"))
    return schools.join(F.broadcast(usual), kind, "left") \
        .join(F.broadcast(own), (F.col("all_schools") == F.col("every")) & F.col("mod_sch").eqNullSafe(F.col("school")), "left") \
        .withColumn("c", F.explode("counts")) \
        .select(level.alias("level"), "mod_sch", "c.eth", F.when(shown, F.col("c.students")).alias("students"),
                F.when(shown, F.col("c.graduates")).alias("graduates"))
