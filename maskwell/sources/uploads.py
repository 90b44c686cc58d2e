"""Uploaded CSV files: each row of an uploads table holds one whole file in
``body``.  Parsing turns every file into rows of fields, and these into long-form
cells ``(upload_id, row_no, ordinal, column_name, value)``, so that Spark can
group, sample and mask them per file with ordinary DataFrame operations.

File rules: a leading byte-order mark is dropped; lines end in LF or CRLF;
fields are split on commas; a field in double quotes may hold commas, line
breaks and doubled quotes; blank lines are skipped; the first line names the
columns, and a repeated name becomes ``name.1``, ``name.2`` in order of
appearance; a short row is padded with missing cells; fields beyond the header
have no column name; an empty cell or a missing-value token is null.

Parsing one file is a small per-row helper (Python's ``csv`` module inside
``mapInArrow``); everything after it - sampling, profiling,
policy joins, masking and writing - is plain Spark.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskwell.functions import rules
from maskwell.session import spread

ROWS_SCHEMA = "upload_id long, row_no long, names array<string>, fields array<string>, n_rows long"
_ROWS = pa.schema([("upload_id", pa.int64()), ("row_no", pa.int64()), ("names", pa.list_(pa.string())),
                   ("fields", pa.list_(pa.string())), ("n_rows", pa.int64())])

# Cells per output batch handed back to Spark.
_BATCH_CELLS = 100_000
# Python's reader refuses fields over 128 KiB by default; a text in Spark ends at 2 GiB.
LONGEST_FIELD = 2**31 - 1


def header_names(raw: list[str]) -> list[str]:
    """Rename repeated header names ``x`` to ``x.1``, ``x.2`` in order."""
    seen: dict[str, int] = {}
    out = []
    for name in raw:
        if name in seen:
            seen[name] += 1
            out.append(f"{name}.{seen[name]}")
        else:
            seen[name] = 0
            out.append(name)
    return out


def parse_body(body: str, missing=frozenset(rules.MISSING_TOKENS)):
    """Parse one file; returns ``(names, rows)`` with missing cells as None.

    A row is as long as the header at least, and longer where it has more fields."""
    csv.field_size_limit(LONGEST_FIELD)
    if body.startswith("﻿"):
        body = body[1:]
    reader = csv.reader(io.StringIO(body, newline=""))
    names: list[str] | None = None
    rows: list[list[str | None]] = []
    for fields in reader:
        if not fields:
            continue
        if names is None:
            names = header_names(fields)
            continue
        width = len(names)
        cells = [f if f != "" and f not in missing else None for f in fields]
        cells += [None] * (width - len(cells))
        rows.append(cells)
    return (names or []), rows


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n_cells = [], 0

    def flush() -> pa.RecordBatch:
        columns = zip(*held)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROWS)], schema=_ROWS)

    for batch in batches:
        for upload_id, body in zip(batch["upload_id"].to_pylist(), batch["body"]):
            names, rows = parse_body(body.as_py() or "")
            if names:
                held.append((upload_id, 0, names, [None] * len(names), len(rows)))
            for i, cells in enumerate(rows, start=1):
                held.append((upload_id, i, names, cells, None))
                n_cells += len(cells)
                if n_cells >= _BATCH_CELLS:
                    yield flush()
                    held, n_cells = [], 0
        if held:
            yield flush()
            held, n_cells = [], 0


def parse_rows(uploads: DataFrame) -> DataFrame:
    """All files as rows of ``fields`` under the header's ``names``; the header itself is row 0, with
    null fields and the file's number of data rows in ``n_rows``."""
    return spread(uploads.select("upload_id", "body")).mapInArrow(_parse_batches, ROWS_SCHEMA)


def cells_of(rows: DataFrame) -> DataFrame:
    """The cells of parsed rows: ``upload_id, row_no, ordinal, column_name, value, n_rows``."""
    return (rows.select("upload_id", "row_no", "names", "n_rows", F.posexplode("fields").alias("place", "value"))
            .select("upload_id", "row_no", (F.col("place") + 1).alias("ordinal"),
                    F.get("names", F.col("place")).alias("column_name"), "value", "n_rows"))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """All files as cells; header cells carry ``row_no = 0``, a null value and
    the file's number of data rows in ``n_rows``."""
    return cells_of(parse_rows(uploads))


def csv_cells(parsed: DataFrame) -> DataFrame:
    """Data cells under a header: ``upload_id, row_no, ordinal, column_name, value``."""
    return parsed.where("row_no > 0 and column_name is not null").select("upload_id", "row_no", "ordinal", "column_name",
                                                    "value")
