"""Laying rows out in files so that filters on either of two columns skip most of them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values from which the cuts between cells are taken. They steer how even files are, not what they hold.
SAMPLE_ROWS = 20_000
LEAST_FILES = 128


def _cell(value: Column, sample: list, bits: int) -> Column:
    """Which of ``2 ** bits`` stretches of about equal numbers of rows ``value`` lies in; nulls are in the first."""
    known = sorted(v for v in sample if v is not None)
    cuts = sorted({known[len(known) * i // 2**bits] for i in range(1, 2**bits)}) if known else []
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value)), F.lit(0)) if cuts else F.lit(0)


def along_curve(rows: DataFrame, first: str, second: str, key: list[str], file_rows: int = 5_000_000) -> DataFrame:
    """``rows`` in one partition for each stretch of a Z-order curve over two columns.

    Written as it is, each file then covers a small range of both. The bits of the cells that the two values
    lie in are interleaved, which gives the place on the curve. Cuts come from a sample by the hash of
    ``key``, so that the same rows always give the same files.
    """
    count = rows.count()
    stretches = max(LEAST_FILES, 2 ** math.ceil(math.log2(max(1, count / file_rows))))
    bits = math.ceil(math.log2(stretches) / 2)
    sample = rows.select(first, second, F.xxhash64(*key).alias("h")).orderBy("h").limit(SAMPLE_ROWS).collect()
    cells = rows.withColumns({"_first": _cell(F.col(first), [r[0] for r in sample], bits), "_second": _cell(F.col(second), [r[1] for r in sample], bits)})
    place = F.lit(0)
    for i in range(bits):
        for at, column in ((2 * i + 1, "_first"), (2 * i, "_second")):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(F.col(column), i).bitwiseAND(F.lit(1)), at))
    along = cells.withColumn("_stretch", F.shiftright(place, 2 * bits - int(math.log2(stretches))))
    return along.repartitionById(stretches, F.col("_stretch")).drop("_first", "_second", "_stretch")
