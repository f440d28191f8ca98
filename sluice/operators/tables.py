"""Keyed relational tables without enforced constraints: ids, updates, checks, deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import strip_unicode_space
from sluice.session import stage


def insert_rows(table: DataFrame, id_col: str, order_by: Sequence[Column],
                defaults: Mapping[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Give rows with a null ``id_col`` sequential ids after the current maximum.

    New rows are numbered in ``order_by`` order (ties in any order); then
    their null columns in ``defaults`` are filled.  Rows that already have an id pass
    through unchanged.

    Numbering runs in parallel: the new rows are range-partitioned on the
    ordering (a random tie-breaker spreads equal keys), each partition numbers
    its sorted rows locally, and a prefix sum over the per-partition counts
    (one row per partition, so a small broadcast) shifts every partition to
    its global start.  The numbered partitions are written once and read back:
    a second range partitioning would sample other bounds and repeat ids.
    """
    spark = table.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    existing = table.filter(F.col(id_col).isNotNull())
    new = table.filter(F.col(id_col).isNull())
    order = [*order_by, F.col("_tie").asc()]
    ranged = (new.withColumn("_tie", F.rand(17))
              .repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumns({"_part": F.shiftright("_mid", 33),
                                 "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    ranged = stage(ranged, "insert-rows")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = (ranged.join(F.broadcast(starts), "_part")
                .withColumn(id_col, (base + F.col("_start") + F.col("_pos") + 1)
                            .cast(table.schema[id_col].dataType)))
    if defaults:
        numbered = numbered.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})
    return existing.unionByName(numbered.select(*table.columns))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows matching ``condition``; other rows and columns stay as they are."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()})


def check_constraints(df: DataFrame, key: str, max_len: Mapping[str, int],
                      not_null: Sequence[str] = ()) -> DataFrame:
    """One row per input row and broken rule, with the rule name in ``rule``.

    Rules: ``null_key``; ``duplicate_key`` (a non-null key held by more than
    one row); ``<column>_null`` for columns in ``not_null``; ``<column>_too_long`` for text longer than its limit in code points.
    Duplicate keys are found by a partial count per key and a join back, which
    adaptive execution splits when one key is hot.
    """
    dups = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select(key, F.lit(True).alias("_dup")))
    checked = df.join(dups, key, "left")
    rules = [F.when(F.col(key).isNull(), F.lit("null_key")),
             F.when(F.col("_dup"), F.lit("duplicate_key"))]
    rules += [F.when(F.col(col).isNull(), F.lit(f"{col.split('.')[-1]}_null")) for col in not_null]
    for col, limit in max_len.items():
        name = col.split(".")[-1]
        rules.append(F.when(F.char_length(col) > limit, F.lit(f"{name}_too_long")))
    return (checked.withColumn("rule", F.explode(F.array_compact(F.array(*rules))))
            .select(*df.columns, "rule"))


def _nulls_last_key(col: str) -> list[Column]:
    return [F.col(col).isNull(), F.coalesce(F.col(col), F.lit(""))]


def dedup_latest(df: DataFrame, key: str, time_col: str, tie_cols: Sequence[str]) -> DataFrame:
    """One row per non-null key: the latest ``time_col`` (null counts as oldest), ties by
    ``tie_cols`` ascending with nulls last.

    Aggregated with ``min_by`` over a sort key, which is combined in every task
    before the shuffle, so a key held by many rows stays cheap.
    """
    micros = F.unix_micros(F.col(time_col))
    order = F.struct(F.col(time_col).isNull().alias("t0"), F.coalesce(-micros, F.lit(0)).alias("t1"),
                     *[x.alias(f"k{i}_{j}") for i, c in enumerate(tie_cols)
                       for j, x in enumerate(_nulls_last_key(c))])
    rest = [c for c in df.columns if c != key]
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min_by(F.struct(*rest), order).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def shared_emails(df: DataFrame, id_col: str = "id", email_col: str = "email") -> DataFrame:
    """Emails held by two or more distinct ids, compared trimmed and lower-cased."""
    norm = F.lower(strip_unicode_space(F.col(email_col)))
    return (df.filter(F.col(id_col).isNotNull() & F.col(email_col).isNotNull())
            .groupBy(norm.alias("email"))
            .agg(F.array_sort(F.collect_set(id_col)).alias("ids"), F.count(F.lit(1)).alias("rows"))
            .filter(F.size("ids") > 1))
