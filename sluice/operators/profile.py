"""Profiling tables: keys and dependencies that the rows keep, and how far two samples of a column lie apart."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from itertools import compress
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stage
from sluice.sources.files import spread

#: About so many rows are searched for keys and dependencies before the whole table is.
PART_ROWS = 50_000


def _agreements(rows: DataFrame, names: list[str], sets: Iterable[frozenset[str]]) -> set[frozenset[str]]:
    """For each group of rows that agree on one of ``sets`` and differ elsewhere: all columns on which the group agrees."""
    # two 64-bit hashes stand for the values of each set; a null hashes like no value
    keys = [F.struct(F.lit(i).alias("at"), *[
        F.xxhash64(F.lit(seed), *[F.xxhash64(F.lit(seed), c) for c in sorted(s)]).alias(f"h{seed}") for seed in (1, 2)]) for i, s in enumerate(sets)]
    values = [F.xxhash64(F.lit(3), c).alias(f"v{i}") for i, c in enumerate(names)]
    same = F.array(*[F.min(f"v{i}") == F.max(f"v{i}") for i in range(len(names))]).alias("same")
    groups = rows.select(*values, F.inline(F.array(*keys))).groupBy("at", "h1", "h2").agg(same)
    found = groups.filter(F.array_contains("same", False)).select("same").distinct().collect()
    return {frozenset(compress(names, r["same"])) for r in found}


def _least_sets(names: list[str], agreed: set[frozenset[str]], column: str | None) -> list[frozenset[str]]:
    """The minimal column sets that may determine ``column`` (None: the whole row): no rows in ``agreed`` agree on them but not on it."""
    found = [frozenset()]
    for same in agreed:
        if column not in same:
            kept = [s for s in found if not s <= same]
            wider = [s | {c} for s in found if s <= same for c in names if c not in same and c != column]
            found = kept + [s for s in wider if not any(k <= s for k in kept)]
    return found


def keys_and_dependencies(table: DataFrame) -> DataFrame:
    """The minimal keys of ``table`` and its minimal column dependencies, as ``(rule, columns, determines)``.

    Repeated rows count once; nulls equal each other. Rows that agree on some columns and differ in others rule out
    sets of columns, and the minimal sets left over are tested until none fails. This is done on a small part
    of the rows first, which only saves work: it rules out most sets, and whatever is left is tested on all rows.
    Sets with a column of mostly different values are tested on the rows that share their value of it with
    other rows, since no others can break a rule. ``table`` is read several times.
    """
    names = table.columns
    total, *counts = table.select(F.count("*"), *[F.approx_count_distinct(c) for c in names]).first()
    distinct = dict(zip(names, counts, strict=True))
    share = max(1, total * len(names) // PART_ROWS)
    # all rows of some values of each column, so that many rows of the part agree on something
    picked = [F.xxhash64(c) % share == 0 for c in names if distinct[c] >= share]
    part = stage(spread(table.filter(reduce(or_, picked, F.xxhash64(*names) % share == 0)).limit(4 * PART_ROWS)), "profile")

    @cache
    def sharing(column: str | None) -> DataFrame:
        if column is None or 2 * distinct[column] < total:
            return table
        row = F.xxhash64(*names)
        shared = table.groupBy(F.col(column).alias("shared_value")).agg((F.min(row) != F.max(row)).alias("differ")).filter("differ")
        return stage(table.join(shared, table[column].eqNullSafe(shared["shared_value"]), "left_semi"), "profile")

    agreed: set[frozenset[str]] = set()
    for rows_with in (lambda column: part, sharing):
        tested: set[frozenset[str]] = set()
        while sets := {s for c in [*names, None] for s in _least_sets(names, agreed, c)} - tested:
            by_rows = defaultdict(list)
            for s in sets:
                by_rows[rows_with(max(s, key=distinct.get, default=None))].append(s)
            for rows, some in by_rows.items():
                agreed |= _agreements(rows, names, some)
            tested |= sets
    found = [("dependency" if c else "key", s, c) for c in [None, *names] for s in _least_sets(names, agreed, c)]
    return table.sparkSession.createDataFrame(
        [(rule, ",".join(n for n in names if n in s), c) for rule, s, c in found], "rule string, columns string, determines string")


def feature_drift(old: DataFrame, new: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature, the largest difference between the two tables' shares of values up to any value, and whether it is significant.

    The two-sample test is at the 5 percent level. Both tables are first reduced to counts per value, so the
    result is exact and the running sums are over distinct values only.
    """
    def values(table: DataFrame, is_new: int) -> DataFrame:
        pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
        return table.select(F.explode(F.array(*pairs)).alias("v"), F.lit(is_new).alias("is_new")).select("v.*", "is_new")

    both = values(old, 0).union(values(new, 1)).groupBy("feature", "value").agg(
        F.sum((F.col("value").isNotNull() & (F.col("is_new") == 0)).cast("long")).alias("a"), F.sum((F.col("value").isNotNull() & (F.col("is_new") == 1)).cast("long")).alias("b"))
    upto = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sums = both.select("feature", F.sum("a").over(upto).alias("a"), F.sum("b").over(upto).alias("b"), *[F.sum(c).over(Window.partitionBy("feature")).alias(f"all_{c}") for c in "ab"])
    apart = F.max(F.abs(F.try_divide("a", "all_a") - F.try_divide("b", "all_b")))
    found = sums.groupBy("feature").agg(F.max("all_a").alias("train_rows"), F.max("all_b").alias("new_rows"), apart.alias("distance"))
    limit = 1.36 * F.sqrt((F.col("train_rows") + F.col("new_rows")) / (F.col("train_rows") * F.col("new_rows")))
    return found.withColumn("drifted", F.when(F.col("distance").isNotNull(), F.col("distance") > limit))
