"""Structured Streaming jobs: masking, publishing and monitoring as rows arrive.

All of them read a Parquet folder as a file stream (``pathGlobFilter`` picks
one table's files), so new files are picked up batch by batch, and each keeps
its progress in a checkpoint folder so a stopped job restarts where it left
off:

* :func:`stream_deidentify` - a policy resolved once, saved, then applied as a
  stateless projection; the file sink's commit log gives exactly-once output.
* :func:`stream_publish_visits` - checks each visit line against fixed patient
  lookups, appends accepted lines to the published table and the others to a
  quarantine; batch outputs are written per batch id, so a replayed batch
  overwrites its own output instead of repeating it.
* :func:`stream_mask_uploads` - masks each uploaded CSV file under a policy of its own, with the
  same output per batch id;
* :func:`stream_pattern_counts` - running value-pattern counters per column,
  kept in the streaming state store (one row of counters, no per-key state).
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskwell.functions import rules
from maskwell.functions.dates import parse_date
from maskwell.functions.text import as_text, named, present, strip
from maskwell.functions import masks
from maskwell.operators import detect, policy
from maskwell.operators.integrity import lookup_join, too_long
from maskwell.plans.uploads import deidentify_uploads


def file_stream(spark: SparkSession, source: str, glob: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Parquet files, and folders of them, of ``source`` matching ``glob`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source}/{glob}")


def save_policy(spark: SparkSession, rules_: Mapping[str, str], mode: str, path: str) -> None:
    """Write a resolved policy as one JSON document before a stream starts."""
    doc = json.dumps({"mode": mode, "rules": dict(rules_)}, sort_keys=True)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.text(path)


def load_policy(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Read a saved policy back."""
    doc = json.loads(spark.read.text(path).first()["value"])
    return doc["mode"], doc["rules"]


def stream_deidentify(spark: SparkSession, source: str, glob: str, schema: T.StructType,
                      policy_path: str, out: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True):
    """Mask a file stream with a saved policy into a Parquet sink; returns the query."""
    mode, rules_ = load_policy(spark, policy_path)
    stream = file_stream(spark, source, glob, schema, max_files)
    masked = policy.deidentify(stream, rules_, mode, columns=[f.name for f in schema.fields])
    writer = (masked.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def stream_forms_once(spark: SparkSession, source: str, glob: str, schema: T.StructType, out: str, checkpoint: str,
                      delay: str = "1 day", max_files: int | None = None, available_now: bool = True):
    """Append each form to ``out`` once, although the feed repeats some.

    Copies of a form are equal, ``received_at`` included, and the feed comes in that order, give or
    take ``delay``.  An id is remembered until the feed is that much further.  What comes later still
    is a copy of a form that is stored, so leaving it out loses nothing."""
    at = F.col("received_at").cast("timestamp")
    forms = (file_stream(spark, source, glob, schema, max_files).withColumn("arrived", at)
             .withWatermark("arrived", delay).dropDuplicates(["form_id", "arrived"]).drop("arrived"))
    writer = (forms.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def visit_lines(batch: DataFrame, known: DataFrame, accepted: DataFrame) -> DataFrame:
    """Check visit lines against the patient lookups and build their published
    columns; ``reasons`` is empty for an accepted line."""
    j = lookup_join(lookup_join(batch, known, "patient_id"), accepted, "patient_id")
    orphan = F.col("patient_id").isNotNull() & F.col("__known").isNull()
    date = parse_date(F.col("admissions_date"))
    checks = [("patient_id_orphan", orphan),
              ("medication_too_long", F.coalesce(too_long(F.col("medication"), 100), F.lit(False))),
              ("pcp_name_too_long", F.coalesce(too_long(F.col("pcp"), 100), F.lit(False))),
              ("admissions_date_not_a_date", F.col("admissions_date").isNotNull() & date.isNull())]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return j.select(
        "*", reasons.alias("reasons"),
        masks.key_token(F.col("line_no")).alias("record_token"),
        F.when(F.col("__accepted"), masks.key_token(F.col("patient_id"))).alias("patient_token"),
        masks.year_month(date).alias("admissions_period"),
        masks.prefix_mask(F.col("pcp"), 5).alias("pcp_masked"))


PUBLISHED_VISIT_COLUMNS = ("record_token", "patient_token", "admissions_period", "diagnosis",
                           "medication", "pcp_masked")


def stream_publish_visits(spark: SparkSession, source: str, glob: str, schema: T.StructType,
                          known_ids: DataFrame, accepted_ids: DataFrame, out: str, quarantine: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True):
    """Publish masked visit lines to ``out`` as they arrive; bad lines, which are raw, go to
    ``quarantine``, a folder apart.

    Each micro-batch writes the folders ``batch=<id>`` of its own id; a batch
    replayed after a failure rewrites only those folders, which this stream
    made, so the output holds every line exactly once."""
    known = known_ids.select("patient_id", F.lit(True).alias("__known"))
    accepted = accepted_ids.select("patient_id", F.lit(True).alias("__accepted"))
    raw_cols = [f.name for f in schema.fields]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = visit_lines(batch, known, accepted).persist()
        try:
            (checked.where(F.size("reasons") == 0).select(*PUBLISHED_VISIT_COLUMNS)
             .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))
            (checked.where(F.size("reasons") > 0).select(*raw_cols, "reasons")
             .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        finally:
            checked.unpersist()

    stream = file_stream(spark, source, glob, schema, max_files)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_mask_uploads(spark: SparkSession, source: str, glob: str, schema: T.StructType, out: str,
                        checkpoint: str, mode: str = "full", max_files: int | None = None,
                        available_now: bool = True):
    """Mask uploaded CSV files as they arrive.

    A file's policy follows from its own cells alone, so it does not matter which files share a
    batch.  Each batch writes masked cells, files and reports to ``batch=<id>``; one replayed
    after a failure rewrites only that folder."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        deidentify_uploads(batch, mode, f"{out}/batch={batch_id}", "overwrite")

    writer = (file_stream(spark, source, glob, schema, max_files).writeStream
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_pattern_counts(spark: SparkSession, source: str, glob: str, schema: T.StructType,
                          out: str, checkpoint: str, max_files: int | None = None,
                          available_now: bool = True, patterns=rules.VALUE_PATTERNS):
    """Running counts of non-missing values and pattern matches per column."""
    stream = file_stream(spark, source, glob, schema, max_files)
    texts, aggs, items = [], [], []
    for i, f in enumerate(schema.fields):
        v = present(as_text(named(f.name), f.dataType))
        texts += [v.alias(f"v{i}"), strip(v).alias(f"s{i}")]
        aggs.append(F.count(f"v{i}").alias(f"c{i}_n"))
        for j, flag in enumerate(detect.stripped_flags(F.col(f"s{i}"), patterns)):
            aggs.append(F.count_if(flag).alias(f"c{i}_m{j}"))
        items.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}_n").alias("n_values"),
                              *[F.col(f"c{i}_m{j}").cast("long").alias(f"m{j}")
                                for j in range(len(patterns))]))
    counters = stream.select(*texts).agg(*aggs)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        wide = batch.select(F.inline(F.array(*items)))
        (detect.rates_long(wide, ["column_name"], patterns)
         .select("column_name", "category", "n_values", "n_matches", "hit")
         .write.mode("overwrite").parquet(f"{out}/rates"))

    writer = (counters.writeStream.outputMode("complete").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
