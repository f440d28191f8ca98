"""Snapshots of a keyed table compared by checksums of key ranges, so that only rows of changed ranges are joined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.replica import capture_changes
from sluice.session import stage

#: Keys in the smallest range, and ranges beneath one of the next level.
RANGE_KEYS = 16
FANOUT = 64
LEVELS = 3


def range_digests(snapshots: DataFrame, date: str, key: str, cols: Sequence[str], width: int = RANGE_KEYS) -> DataFrame:
    """``(date, range, n, xor, total)`` for each run of ``width`` integer keys in each snapshot.

    The row hashes are combined by exclusive or and by sum, which don't depend on the order of the
    rows and are aggregated before the shuffle. With the row count they tell ranges apart even where
    a row is there twice.
    """
    row = F.xxhash64(key, *[F.struct(F.col(c).isNull(), F.col(c)) for c in cols])
    rows = snapshots.filter(F.col(key).isNotNull()).select(date, F.floor(F.col(key) / width).alias("range"), row.alias("hash"))
    return rows.groupBy(date, "range").agg(F.count("*").alias("n"), F.bit_xor("hash").alias("xor"), F.sum(F.col("hash").cast("decimal(20,0)")).alias("total"))


def parent_digests(digests: DataFrame, date: str, fanout: int = FANOUT) -> DataFrame:
    """The digests one level up: each of ``fanout`` neighbouring ranges, from theirs alone."""
    up = digests.withColumn("range", F.floor(F.col("range") / fanout))
    return up.groupBy(date, "range").agg(F.sum("n").alias("n"), F.bit_xor("xor").alias("xor"), F.sum("total").cast("decimal(38,0)").alias("total"))


def differing_ranges(tree: Sequence[DataFrame], pairs: DataFrame, date: str, fanout: int = FANOUT) -> DataFrame:
    """``(old, new, range)`` of the smallest ranges in which two snapshots differ.

    ``tree`` holds the digests from the smallest ranges up and ``pairs`` the snapshots to compare.
    From the top, only the ranges beneath a differing one are looked at.
    """
    found = None
    for digests in reversed(tree):
        sides = []
        for side in ("old", "new"):
            other = "new" if side == "old" else "old"
            rows = digests.join(F.broadcast(pairs), F.col(date) == F.col(side)).select("old", "new", "range", *[F.col(c).alias(f"{side}_{c}") for c in ("n", "xor", "total")])
            if found is not None:
                above = found.withColumnRenamed("range", "_above")
                rows = rows.withColumn("_above", F.floor(F.col("range") / fanout)).join(above, ["old", "new", "_above"], "left_semi").drop("_above")
            sides.append(rows)
        same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in ("n", "xor", "total")]
        found = stage(sides[0].join(sides[1], ["old", "new", "range"], "full_outer").filter(~(same[0] & same[1] & same[2])).select("old", "new", "range"), "ranges")
    return found


def consecutive(snapshots: DataFrame, date: str) -> DataFrame:
    """``(old, new)``: each snapshot's date with the next one's; there are few dates."""
    dates = snapshots.select(date).filter(F.col(date).isNotNull()).distinct()
    return dates.select(F.col(date).alias("old"), F.lead(date).over(Window.orderBy(date)).alias("new")).filter("new is not null")


def changes_by_digests(snapshots: DataFrame, date: str, key: str, cols: Sequence[str], width: int = RANGE_KEYS) -> tuple[DataFrame, DataFrame]:
    """The changes between all consecutive snapshots, and the rows that had to be compared for them.

    The first table is what :func:`capture_changes` finds between each two snapshots, with their dates
    ``old`` and ``new``. The second counts ``rows_compared`` for each two that differ. Rows without a key are left out.
    """
    tree = [stage(range_digests(snapshots, date, key, cols, width), "digests")]
    while len(tree) < LEVELS:
        tree.append(stage(parent_digests(tree[-1], date), "digests"))
    pairs = stage(consecutive(snapshots, date), "snapshot-pairs")
    ranges = differing_ranges(tree, pairs, date)
    ranged = snapshots.withColumn("range", F.floor(F.col(key) / width))
    sides = [ranged.join(ranges.withColumn(date, F.col(side)), [date, "range"]).select("old", "new", key, *cols) for side in ("old", "new")]
    read = tree[0].join(ranges, (F.col(date).isin(F.col("old"), F.col("new"))) & (tree[0]["range"] == ranges["range"]))
    return capture_changes(*sides, ["old", "new", key], cols), read.groupBy("old", "new").agg(F.sum("n").alias("rows_compared"))
