"""CSV files that were delivered with differing headers, read into one table."""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows in one outgoing batch.
_BATCH_ROWS = 10_000


def csv_records(text: str) -> Iterator[tuple[str, list[str]]]:
    """Each record of a CSV text as it stands there, without its line break, and its fields."""
    lines = text.split("\n")
    if lines[-1] == "":
        lines.pop()
    read: list[str] = []
    # the reader would take a bare carriage return for a line break
    stand_in = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text)

    def feed() -> Iterator[str]:
        for line in lines:
            read.append(line)
            yield line.replace("\r", stand_in) + "\n"

    for fields in csv.reader(feed()):
        yield "\n".join(read), [f.replace(stand_in, "\r") for f in fields]
        read.clear()


def read_by_own_headers(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for every line after the header of each file in ``files`` (``source_file``, ``text``).

    A field goes to the one of ``columns`` that its file's header names, whatever the order; columns that the header
    lacks and empty fields are null, and other headers are left out. A line with more or fewer fields than its header
    is kept whole in ``bad_line`` instead. A file is parsed by one task. Null and empty texts have no lines.
    """
    csv_fields = [*columns, "bad_line"]
    types = pa.schema([(c, pa.string()) for c in ["source_file", *csv_fields]])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        out: list[dict[str, str | None]] = []
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                records = csv_records(text.as_py() or "")
                header = next(records, ("", []))[1]
                for line, fields in records:
                    if len(fields) == len(header):
                        row = {c: f or None for c, f in zip(header, fields, strict=True) if c in columns}
                    else:
                        row = {"bad_line": line}
                    out.append({"source_file": name, **row})
                    if len(out) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(out, types)
                        out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, types)

    return files.select("source_file", "text").mapInArrow(parse, ", ".join(f"`{c}` string" for c in types.names))
