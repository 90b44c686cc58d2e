"""Pattern counts of upload feeds.  Files are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from maskwell.operators.file_counts import count_new_files, current_totals
from maskwell.plans.uploads import upload_pattern_totals

SCHEMA = "upload_id long, file_name string, uploaded_at timestamp, body string"
DAY = lambda n: dt.datetime(2024, 1, n)
FILES = [
    (1, "a/in_1.csv", DAY(1), "ssn,zip\n123-45-6789,02134\nNA, 02135 \n"),
    (2, "a/in_2.csv", DAY(2), "ssn,ssn\n123-45-6789,x\n"),
    (3, "a/in_3.csv", DAY(2), "zip,ssn,extra\n02134\n,,,more\n"),  # replaces both, by its number
    (4, "b", DAY(3), "zip\n02134\nx\n"),
    (5, "_x", DAY(1), "zip\n02139\n"),
    (6, "_y", DAY(4), "zip\n"),  # replaces the one before, without data
    (7, "c_1", DAY(1), None),
    (8, "A/in_9", DAY(1), "ZIP\n02134\n"),
]


def test_reads_only_new_files(spark, tmp_path):
    store = f"{tmp_path}/counts"
    ids = lambda files: sorted(r["upload_id"] for r in count_new_files(spark.createDataFrame(files, SCHEMA), store).collect())
    assert ids(FILES[:2]) == [2]
    assert ids(FILES[:2]) == []
    assert ids(FILES) == [3, 4, 6, 7, 8]
    assert ids([]) == []
