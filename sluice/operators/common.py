"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_columns(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Select, rename or keep columns (``"*"`` keeps all)."""
    return df.select(*cols)


def flatten_struct(df: DataFrame, col: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Lift the fields of struct ``col`` to the top level, next to the other columns."""
    names = fields or df.schema[col].dataType.fieldNames()
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, *[F.col(f"{col}.{n}").alias(n) for n in names])


def derive_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns, or replace existing ones in place."""
    return df.withColumns(exprs)


def filter_threshold(df: DataFrame, col: str, threshold) -> DataFrame:
    """Rows whose ``col`` is at or above ``threshold``; nulls drop out."""
    return df.filter(F.col(col) >= F.lit(threshold))


def limit_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows in no defined order."""
    return df.limit(n)


def count_rows(df: DataFrame) -> DataFrame:
    """Global row count as a one-row table (partial counts per task, then one merge)."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def group_count(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per group; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    Spark plans a per-task group limit before the shuffle for this
    ``row_number() <= n`` shape, so each task ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))


def neighbour_by_key(df: DataFrame, key: str, order: str, value: Column, out: str,
                     direction: str = "previous", chunk_size: int = 1_000_000) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row with the same ``key`` by ``order``.

    ``value`` must never be null (use a struct), so a null ``out`` means no
    such row.  The plain way, a window per key, puts all rows of a key in one
    task.  Here windows run per key and chunk of ``chunk_size`` order units,
    so no task holds more than a chunk of one key.  The row at each chunk's
    edge takes its neighbour from a table of one row per (key, chunk): the
    last (or first) value of each chunk, shifted to the neighbouring non-empty
    chunk by a window over that much smaller table.  It is joined on the key
    and chunk by which the windows have already dealt out the rows.
    """
    previous = direction == "previous"
    df = df.withColumns({"_chunk": F.floor(F.col(order) / F.lit(chunk_size)), "_value": value})
    by_chunk = Window.partitionBy(key, "_chunk").orderBy(order)
    near = F.lag("_value").over(by_chunk) if previous else F.lead("_value").over(by_chunk)
    df = df.withColumn(out, near)
    edge = (F.max_by("_value", F.col(order)) if previous else F.min_by("_value", F.col(order)))
    edges = df.groupBy(key, "_chunk").agg(edge.alias("_edge"))
    by_key = Window.partitionBy(key).orderBy("_chunk")
    shifted = F.lag("_edge").over(by_key) if previous else F.lead("_edge").over(by_key)
    edges = edges.select(key, "_chunk", shifted.alias("_across"))
    joined = df.join(edges, [key, "_chunk"], "left").withColumn(out, F.coalesce(out, "_across"))
    return joined.drop("_chunk", "_value", "_across")
