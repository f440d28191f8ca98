"""Row changes from a database's write-ahead log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_ACTIONS = ("insert", "update", "delete")
ROW_COLUMNS = ["table_name", "id", "name", "price", "updated_at", "commit_lsn", "lsn", "action"]


def committed_changes(log: DataFrame, tables: Sequence[str], until: dt.datetime,
                      applied: tuple[int, dt.datetime] | None = None) -> DataFrame:
    """Changes to ``tables`` by transactions that committed at or before ``until``, each with its ``commit_lsn``.

    A transaction is in or out as a whole, whatever tables it changed. ``applied`` (log position, moment)
    leaves out the transactions that a run up to that position and moment has had. Changes without an id
    are left out.
    """
    commits = (log.filter("action = 'commit'").groupBy("xid")
               .agg(F.min("lsn").alias("commit_lsn"), F.min_by("logged_at", "lsn").alias("committed_at"))
               .filter(F.col("committed_at") <= F.lit(until)))
    if applied is not None:
        commits = commits.filter((F.col("commit_lsn") > applied[0]) | (F.col("committed_at") > F.lit(applied[1])))
    changed = log.filter(F.col("table_name").isin(*tables) & F.col("action").isin(*CHANGE_ACTIONS) & F.col("id").isNotNull())
    return changed.join(commits, "xid").select(*ROW_COLUMNS)


def last_rows(changes: DataFrame) -> DataFrame:
    """The last change of each row by commit, then log position; deletes are kept, so that nothing older revives a row."""
    order = F.struct("commit_lsn", "lsn")
    row = F.struct(*ROW_COLUMNS[2:])
    return changes.groupBy("table_name", "id").agg(F.max_by(row, order).alias("row")).select("table_name", "id", "row.*")
