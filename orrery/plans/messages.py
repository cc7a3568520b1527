"""Decoding, screening and publishing of planet messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators import drift
from ..schema import STREAM_COLUMNS, STREAM_SCHEMA
from ..session import run_dir
from ..sources.catalog import read_catalog, read_messages

OUTCOMES = ["null_value", "empty", "not_json", "complete", "partial"]


def decode(records: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Typed rows of the 53 stream fields, one per record, keyed by ``keep``."""
    parsed = records.select(*keep, J.parse_fields(F.col("value")).alias("d"))
    return parsed.select(*keep, *[F.col("d")[c].alias(c) for c in STREAM_COLUMNS])


def decode_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode(read_messages(spark, sf_dir))


def repair(records: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Typed rows of all JSON objects, with fields that strict decoding loses, and the names of those.

    What strict decoding finds stays as it is. ``repaired`` is empty where nothing was lost.
    """
    found = records.select(*keep, J.repair_fields(F.col("value")).alias("m")).where(F.col("m").isNotNull())
    typed = found.select(*keep, F.from_json("m.json", STREAM_SCHEMA).alias("d"), F.col("m.repaired").alias("repaired"))
    # The reader turns a date that isn't in the calendar into NULL.
    repaired = F.when(F.col("d.P_UPDATE").isNull(), F.array_remove("repaired", "P_UPDATE")).otherwise(F.col("repaired"))
    return typed.select(*keep, *[F.col("d")[c].alias(c) for c in STREAM_COLUMNS], repaired.alias("repaired"))


def repair_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover fields that the producer writes in another form, such as 2023.0 for a year."""
    return repair(read_messages(spark, sf_dir))


def message_decode_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    counted = read_messages(spark, sf_dir).groupBy(J.outcome(F.col("value")).alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return names.join(F.broadcast(counted), "outcome", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).alias("n"))


def unknown_fields(records: DataFrame, known: list[str] = STREAM_COLUMNS) -> DataFrame:
    """(field, n): top-level keys outside the schema, exact case, per carrying record."""
    keys = records.select(F.explode(J.object_keys(F.col("value"))).alias("field"))
    return keys.where(~F.col("field").isin(known)).groupBy("field") \
        .agg(F.count(F.lit(1)).alias("n"))


def unknown_message_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unknown_fields(read_messages(spark, sf_dir))


def bad_reason(fields: Column | None = None) -> Column:
    """Reason a record is unusable, or NULL for a usable one. ``fields`` are those parsed from its value, if at hand."""
    value = F.col("value")
    fields = J.parse_fields(value) if fields is None else fields
    return (F.when(value.isNull(), "null_value")
            .when(F.octet_length(value) == 0, "empty")
            .when(fields.isNull(), "not_json")
            .when(fields["P_NAME"].isNull(), "no_name"))


def quarantine(records: DataFrame, good_path: str, bad_path: str):
    """Write usable records decoded to ``good_path`` and the rest with a reason to ``bad_path``.

    Returns (good, bad) read back from the written tables. Every record lands
    in exactly one of them.
    """
    spark = records.sparkSession
    tagged = records.withColumn("d", J.parse_fields(F.col("value"))).withColumn("reason", bad_reason(F.col("d")))
    good = tagged.where(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp", *[F.col("d")[c].alias(c) for c in STREAM_COLUMNS])
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", "reason",
        J.decode_payload(F.col("value")).alias("value_text"))
    good.write.parquet(good_path)
    bad.write.parquet(bad_path)
    return spark.read.parquet(good_path), spark.read.parquet(bad_path)


def quarantine_bad_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = run_dir(spark, "quarantine_bad_messages")
    _, bad = quarantine(read_messages(spark, sf_dir), f"{base}/landing", f"{base}/quarantine")
    return bad


def feed_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each field of the feed has moved from the catalog that the model learned from."""
    feed = decode(read_messages(spark, sf_dir)).where(F.col("P_NAME").isNotNull())
    return drift.drift(read_catalog(spark, sf_dir), feed, STREAM_COLUMNS).withColumnsRenamed(
        {"known_missing": "catalog_missing", "new_missing": "feed_missing"})


def publish_rows(df: DataFrame, path: str | None = None, topic: str | None = None,
                 transport: str = "files", options: dict | None = None) -> DataFrame:
    """Publish one UTF-8 JSON message per row of the 53 stream columns.

    ``files`` writes JSON lines under ``path``; ``kafka`` writes key/value
    records to ``topic`` (needs the Kafka connector). Executors write in
    parallel; nothing passes through the driver.
    """
    messages = df.select(F.lit(None).cast("binary").alias("key"),
                         J.encode_json(df, STREAM_COLUMNS).cast("binary").alias("value"))
    if transport == "kafka":
        writer = messages.write.format("kafka").option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return messages
    messages.select(F.col("value").cast("string").alias("value")).write.text(path)
    return df.sparkSession.read.text(path).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish_catalog_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    catalog = read_catalog(spark, sf_dir)
    return publish_rows(catalog, run_dir(spark, "publish_catalog_messages"))


def parse_published(messages: DataFrame) -> DataFrame:
    """Parse published values back into typed rows with the stream schema."""
    return messages.select(F.from_json(F.col("value").cast("string"), STREAM_SCHEMA).alias("d")) \
        .select("d.*")


def late_records(records: DataFrame) -> DataFrame:
    """Per topic partition, the records older than one delivered before them, and by how much.

    The records are sorted in ranges of offsets. The latest time before a record is that
    of its own range or of the earlier ones, which come from a table of one row for each range.
    """
    spark = records.sparkSession
    path = run_dir(spark, "late_records")
    (records.select("topic", "partition", "offset", "timestamp").repartitionByRange("topic", "partition", "offset")
     .withColumn("range", F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    source = [F.col("topic"), F.col("partition")]
    earlier = Window.partitionBy(*source).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("topic", "partition", "range").agg(F.max("timestamp").alias("latest")).select(
        "topic", "partition", "range", F.max("latest").over(earlier).alias("latest"))
    before = Window.partitionBy(*source, "range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("timestamp").over(before), F.col("latest"))  # NULLs don't count
    late = rows.join(ranges, ["topic", "partition", "range"]).select(
        "topic", "partition", ((F.unix_micros(latest) - F.unix_micros("timestamp")) / 1e6).alias("lateness"))
    seconds = F.when(F.col("lateness") > 0, F.col("lateness"))
    return late.groupBy("topic", "partition").agg(
        F.count("*").alias("records"), F.count(seconds).alias("late_records"),
        F.avg(seconds).alias("mean_lateness_seconds"), F.max(seconds).alias("max_lateness_seconds"))


def late_message_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return late_records(read_messages(spark, sf_dir))
