"""Parsing uploaded CSV bodies into cells.  Bodies are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from maskwell.plans import uploads
from maskwell.sources.uploads import header_names, parse_body


def test_quotes_bom_crlf_and_blank_lines():
    body = ('﻿name,notes,zip\r\n"Lee, Ann","said ""hi""\nthen left",02134\r\n\r\n'
            'Bo,NA,\r\nCy\r\n\r\n')
    names, rows = parse_body(body)
    assert names == ["name", "notes", "zip"]
    assert rows == [["Lee, Ann", 'said "hi"\nthen left', "02134"],
                    ["Bo", None, None],
                    ["Cy", None, None]]


def test_repeated_headers_and_no_data():
    assert header_names(["a", "b", "a", "a"]) == ["a", "b", "a.1", "a.2"]
    assert parse_body("x,y\n") == (["x", "y"], [])
    assert parse_body("") == ([], [])


def test_quoted_missing_token_is_missing():
    _, rows = parse_body('a,b\n"N/A"," "\n')
    assert rows == [[None, " "]]


def test_cells_cover_every_file(spark, odd):
    cells = uploads.csv_cells(spark, odd)
    raw = spark.read.parquet(f"{odd}/uploads.parquet").collect()
    want = 0
    for r in raw:
        names, rows = parse_body(r["body"])
        want += len(names) * len(rows)
    assert cells.count() == want


def test_upload_scores_follow_profiles(spark, odd):
    prof = uploads.column_profile_uploads(spark, odd).collect()
    scores = {r["upload_id"]: r for r in uploads.upload_risk_scores(spark, odd).collect()}
    n_files = spark.read.parquet(f"{odd}/uploads.parquet").count()
    assert len(scores) == n_files
    for uid, s in scores.items():
        cols = [p for p in prof if p["upload_id"] == uid]
        high = sum(p["confidence"] == "High" for p in cols)
        medium = sum(p["confidence"] == "Medium" for p in cols)
        assert (s["high_count"], s["medium_count"]) == (high, medium)
        assert s["deductions"] == 10 * high + 5 * medium
        assert s["score"] == max(0, 100 - s["deductions"])
        assert s["n_columns"] == len(cols)


def test_masked_files_round_trip(spark, tmp_path):
    # Made-up files: one large enough to span several tasks, one with quotes.
    import csv
    import io
    import os

    big = "patient_id,Phone Number,notes\n" + "".join(
        f"{i},(555) 123-{1000 + i % 9000},\"line {i}, ok\"\n" for i in range(3000))
    small = 'name,zip\n"Lee, Ann",02134\nBo,NA\n'
    df = spark.createDataFrame([(1, "a/big.csv", big), (2, "b/small.csv", small)],
                               "upload_id long, file_name string, body string")
    df = df.withColumn("uploaded_at", F.current_timestamp())
    out = str(tmp_path / "run")
    masked = uploads.deidentify_uploads(df, "full", out=out)
    for uid, body in ((1, big), (2, small)):
        folder = f"{out}/files/upload_id={uid}"
        parts = sorted(p for p in os.listdir(folder) if p.endswith(".txt"))
        text = "".join(open(f"{folder}/{p}").read() for p in parts)
        rows = list(csv.reader(io.StringIO(text)))
        names, raw_rows = parse_body(body)
        assert rows[0] == names
        assert len(rows) == len(raw_rows) + 1
        cells = {(r["row_no"], r["ordinal"]): r["value"]
                 for r in masked.where(F.col("upload_id") == uid).collect()}
        for row_no, row in enumerate(rows[1:], start=1):
            assert row == [cells[(row_no, i + 1)] or "" for i in range(len(names))]


def test_long_fields_extra_fields_and_single_columns_stay(spark, tmp_path):
    # Made-up files.
    files = [(1, f"name,zip\nBo,02134,{'x' * 200_000},555-123-4567\nAl,02135\n"), (2, "notes\nfirst\nNA\nlast\n")]
    df = spark.createDataFrame([(i, f"{i}.csv", b) for i, b in files], "upload_id long, file_name string, body string")
    out = f"{tmp_path}/run"
    uploads.deidentify_uploads(df.withColumn("uploaded_at", F.current_timestamp()), "full", out=out)
    lines = lambda i: [r[0] for r in spark.read.text(f"{out}/files/upload_id={i}").collect()]
    assert sorted(x.count("REDACTED") for x in lines(1))[-1] >= 2 and len(lines(1)) == 3
    assert len(lines(2)) == 4 and '""' in lines(2)
    reports = {r["upload_id"]: r["n_extra_fields"] for r in spark.read.json(f"{out}/reports").collect()}
    assert reports == {1: 2, 2: 0}
    everything = spark.read.text(out, recursiveFileLookup=True, pathGlobFilter="*.txt").collect()
    assert not any("555-123-4567" in r[0] or "xxx" in r[0] for r in everything)
    assert not (tmp_path / "run" / "parsed").exists()


def test_uploads_in_every_mode(spark, tmp_path):
    df = spark.createDataFrame([(1, "a.csv", "name,zip,size\nAda,02139,3\n")], "upload_id long, file_name string, body string")
    values = lambda mode: [r.value for r in uploads.deidentify_uploads(df, mode, str(tmp_path / mode)).orderBy("ordinal").collect()]
    assert values("mask") == ["X***", "XXX##", "3"]
    assert values("generalize") == ["A***", "021", "3"]
    assert [len(v) for v in values("hash")] == [64, 64, 1]


def test_every_upload_becomes_one_file(spark, tmp_path):
    files = [(i, f"{i}.csv", "a,b\n" + "1,2\n" * 3000) for i in range(6)]  # made up for the test
    df = spark.createDataFrame(files, "upload_id long, file_name string, body string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        uploads.deidentify_uploads(df, "full", str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for i in range(6):
        file, = (tmp_path / f"out/files/upload_id={i}").glob("*.txt")
        assert file.read_text().splitlines() == ["a,b"] + ["1,2"] * 3000


def _writers(folder) -> set[str]:
    """Numbers of the tasks that wrote the files of a folder with one subfolder for each upload."""
    return {p.name.split("-")[1] for p in folder.glob("upload_id=*/part-*")}


def test_reports_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    files = [(i, f"{i}.csv", "name,zip\nAda,02139\n") for i in range(40)]  # made up for the test
    df = spark.createDataFrame(files, "upload_id long, file_name string, body string")
    df.write.parquet(f"{tmp_path}/uploads.parquet")
    monkeypatch.setattr(uploads, "run_folder", lambda spark, job: f"{tmp_path}/{job}")
    assert uploads.upload_risk_scores(spark, str(tmp_path)).count() == 40
    assert len([*(tmp_path / "upload_reports").glob("upload_id=*/part-*")]) == 40
    assert len(_writers(tmp_path / "upload_reports")) > 1


def test_masked_files_and_reports_are_written_by_several_tasks(spark, tmp_path):
    files = [(i, f"{i}.csv", "name,zip\nAda,02139\n") for i in range(40)]  # made up for the test
    df = spark.createDataFrame(files, "upload_id long, file_name string, body string")
    uploads.deidentify_uploads(df, "full", str(tmp_path / "out"))
    for kind in ("files", "reports"):
        assert len([*(tmp_path / "out" / kind).glob("upload_id=*/part-*")]) == 40
        assert len(_writers(tmp_path / "out" / kind)) > 1


def test_masking_profiles_all_files_once(spark, tmp_path, monkeypatch):
    files = [(1, "a.csv", "name,zip\nAda,02139\n"), (2, "b.csv", "notes\n"), (3, "c.csv", "")]  # made up for the test
    df = spark.createDataFrame(files, "upload_id long, file_name string, body string")
    profiled, profile = [], uploads.upload_profile
    monkeypatch.setattr(uploads, "upload_profile", lambda parsed: profiled.append(1) or profile(parsed))
    masked = uploads.deidentify_uploads(df, "full", str(tmp_path / "out"))
    assert [(r.upload_id, r.row_no, r.ordinal, r.value) for r in masked.orderBy("ordinal").collect()] == [
        (1, 1, 1, "REDACTED"), (1, 1, 2, "021")]
    reports = {r["upload_id"]: (r["n_columns"], r["n_flagged"]) for r in spark.read.json(f"{tmp_path}/out/reports").collect()}
    assert reports == {1: (2, 2), 2: (1, 0), 3: (0, 0)}
    assert len(profiled) == 1
