"""Streaming jobs survive a stop and restart: a second run over the same
checkpoint picks up only new files, and the final result equals the batch job
over all rows."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from maskwell.operators import detect, policy
from maskwell.plans import uploads
from maskwell.plans.deid import resolve_policy
from maskwell.plans.detection import local_profile
from maskwell.sources.tables import raw_table, read_table
from maskwell.streaming import jobs

from helpers import rows_of


def _split(folder: str, name: str, src, parts: int = 2) -> list[str]:
    """Write the table as ``parts`` files to arrive one after another."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = src / f"{name}_{i}.parquet"
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return paths


def test_deidentify_restart(spark, small, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    table = raw_table(spark, small, "intake_forms")
    rules_ = resolve_policy(local_profile(detect.profile([table])), "full")
    jobs.save_policy(spark, rules_, "full", str(tmp_path / "policy"))
    whole = pq.read_table(f"{small}/intake_forms.parquet")
    half = -(-whole.num_rows // 2)
    pq.write_table(whole.slice(0, half), src / "forms_0.parquet")
    args = (spark, str(src), "forms_*.parquet", table.df.schema, str(tmp_path / "policy"),
            str(tmp_path / "out"), str(tmp_path / "ckpt"))
    jobs.stream_deidentify(*args).awaitTermination()
    first = spark.read.parquet(str(tmp_path / "out")).count()
    assert first == half
    pq.write_table(whole.slice(half), src / "forms_1.parquet")
    jobs.stream_deidentify(*args).awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "out"))
    batch = policy.deidentify(table.df, rules_, "full")
    assert rows_of(streamed) == rows_of(batch)


def test_pattern_counts_restart(spark, small, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    schema = read_table(spark, small, "intake_forms").schema
    whole = pq.read_table(f"{small}/intake_forms.parquet")
    half = -(-whole.num_rows // 2)
    pq.write_table(whole.slice(0, half), src / "forms_0.parquet")
    args = (spark, str(src), "forms_*.parquet", schema, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    jobs.stream_pattern_counts(*args).awaitTermination()
    pq.write_table(whole.slice(half), src / "forms_1.parquet")
    jobs.stream_pattern_counts(*args).awaitTermination()
    got = rows_of(spark.read.parquet(str(tmp_path / "out/rates")))
    exact = detect.pattern_rates([raw_table(spark, small, "intake_forms")], sample_size=None)
    assert got == rows_of(exact.select("column_name", "category", "n_values", "n_matches", "hit"))


def test_published_visits_match_batch_view(spark, odd):
    # The stream tokens the line number itself; the batch view tokens the
    # serial record id.  Map one to the other, then the rows must agree.
    from pyspark.sql import functions as F

    from maskwell.plans import streams, warehouse

    streamed = streams.stream_publish_medical_records(spark, odd)
    batch = warehouse.analytics_medical_records(spark, odd)
    ids = warehouse.surrogate_record_ids(spark, odd).select(
        F.sha2(F.col("record_id").cast("string"), 256).alias("record_token"),
        F.sha2(F.col("line_no").cast("string"), 256).alias("line_token"))
    expected = batch.join(ids, "record_token").select(
        F.col("line_token").alias("record_token"), *[c for c in batch.columns if c != "record_token"])
    assert rows_of(streamed) == rows_of(expected)


def test_streams_read_tables_of_several_part_files(spark, small, tmp_path):
    from maskwell.plans import streams

    for table in ("intake_forms", "medical_records", "patients"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (streams.stream_deid_intake_forms, streams.stream_publish_medical_records,
                streams.stream_pattern_rates_intake):
        assert sorted(map(repr, job(spark, str(tmp_path)).collect())) == sorted(map(repr, job(spark, small).collect()))


def test_uploads_as_a_stream_with_a_stop(spark, small, tmp_path):
    files = read_table(spark, small, "uploads").limit(6).cache()
    for i in range(2):
        files.where(f"upload_id % 2 = {i}").coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
    source = tmp_path / "in" / "uploads.parquet"
    source.mkdir(parents=True)
    for i in range(2):
        for part in (tmp_path / f"part{i}").glob("*.parquet"):
            part.rename(source / f"{i}.parquet")
        jobs.stream_mask_uploads(spark, str(tmp_path / "in"), "uploads.parque[t]", files.schema, str(tmp_path / "out"),
                                 str(tmp_path / "checkpoint")).awaitTermination()
    batch = uploads.deidentify_uploads(files, "full", str(tmp_path / "batch"))
    assert rows_of(spark.read.parquet(str(tmp_path / "out/batch=*/cells"))) == rows_of(batch)


def test_forms_are_stored_once(spark, odd, tmp_path):
    """The feed comes in files, in order of arrival, with a stop and a copy of old forms after it."""
    forms = spark.read.parquet(f"{odd}/intake_forms.parquet")
    arrivals = sorted(r[0] for r in forms.select("received_at").collect())
    cuts = [arrivals[0], arrivals[len(arrivals) // 3], arrivals[2 * len(arrivals) // 3], arrivals[-1] + timedelta(1)]
    feed, out, checkpoint = (str(tmp_path / d) for d in ("feed", "out", "checkpoint"))
    for a, b in [*zip(cuts, cuts[1:]), cuts[:2]]:  # the last file repeats the first forms
        part = forms.where((F.col("received_at") >= F.lit(a)) & (F.col("received_at") < F.lit(b)))
        part.coalesce(1).write.mode("append").parquet(feed)
        jobs.stream_forms_once(spark, feed, "*.parquet", forms.schema, out, checkpoint, max_files=1).awaitTermination()
    got = spark.read.parquet(out)
    assert sorted(map(repr, got.select(forms.columns).collect())) == sorted(map(repr, forms.distinct().collect()))


def test_a_batch_of_uploads_is_written_by_several_tasks(spark, tmp_path):
    files = [(i, f"{i}.csv", "name,zip\nAda,02139\n") for i in range(40)]  # made up for the test
    df = spark.createDataFrame(files, "upload_id long, file_name string, body string")
    df.coalesce(1).write.parquet(f"{tmp_path}/in/uploads.parquet")
    jobs.stream_mask_uploads(spark, str(tmp_path / "in"), "uploads.parque[t]", df.schema, str(tmp_path / "out"),
                             str(tmp_path / "checkpoint")).awaitTermination()
    for kind in ("files", "reports"):
        written = [*(tmp_path / "out/batch=0" / kind).glob("upload_id=*/part-*")]
        assert len(written) == 40 and len({p.name.split("-")[1] for p in written}) > 1
