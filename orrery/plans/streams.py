"""Streaming jobs over the message topic.

The topic folder holds record files with the Kafka record schema; every job
reads it with Structured Streaming, records its progress in a checkpoint
under the shared work folder and runs until the topic is drained
(``availableNow``). A job has one table (or running result) and one checkpoint
for each topic, so every run continues where the last one stopped, whenever
that was, and adds only what has arrived since.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import history
from ..operators.models import refit_preparation, scored
from ..schema import LABEL, NAME, PREDICTION_FIELDS, RECORD_SCHEMA, STREAM_COLUMNS, STREAM_SCHEMA
from ..session import keyed_dir, run_dir, table_path
from ..sources.catalog import MESSAGES, read_catalog
from ..streaming import state, topic
from .messages import decode
from .models import load_adopted_model, load_habitability_model

DATABASE = "planets"
CATALOG_TABLE = "planets_data"
KEYS = ["partition", "offset"]
NEWEST_LAST = ["timestamp", "offset", "partition", "topic"]


def messages_topic(sf_dir: str) -> str:
    """The folder (or file) of landed topic records."""
    return table_path(sf_dir, MESSAGES)


def catalog_table_schema(spark: SparkSession, sf_dir: str) -> T.StructType:
    """The 53 stream columns as the catalog types them, then prediction and probability."""
    catalog = read_catalog(spark, sf_dir)
    stream = T.StructType([catalog.schema[c] for c in STREAM_COLUMNS])
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in stream.fields]
                        + list(PREDICTION_FIELDS.fields))


def planets_table(spark: SparkSession, sf_dir: str) -> state.WholeTable:
    """The catalog table, created if missing."""
    return state.WholeTable(spark, DATABASE, CATALOG_TABLE, catalog_table_schema(spark, sf_dir))


def create_catalog_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    schema = planets_table(spark, sf_dir).rows().schema
    return spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)],
        "position int, column_name string, data_type string")


def lasting_table(spark: SparkSession, purpose: str, location: str, schema: T.StructType) -> tuple[str, str]:
    """(table, checkpoint) that all runs of a job over one topic share."""
    home = keyed_dir(spark, purpose, location)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    table = topic.ensure_table(spark, DATABASE, f"{purpose}_{home.rsplit('/', 1)[1]}", full, ["batch_id"])
    return table, f"{home}/checkpoint"


def land_stream(spark: SparkSession, location: str, table: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Append decoded, unscored records to ``table`` until the topic is drained."""
    records = topic.read_topic(spark, location, max_files_per_trigger=max_files_per_trigger)
    decoded = decode(records, keep=("partition", "offset", "timestamp"))
    topic.run_to_end(topic.append_batches(decoded, table, checkpoint))


def land_message_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()),
                           T.StructField("timestamp", T.TimestampType())]
                          + list(STREAM_SCHEMA.fields))
    location = messages_topic(sf_dir)
    table, checkpoint = lasting_table(spark, "landed", location, schema)
    land_stream(spark, location, table, checkpoint)
    return spark.table(table).drop("batch_id")


def scored_schema() -> T.StructType:
    return T.StructType([T.StructField("partition", T.IntegerType()),
                         T.StructField("offset", T.LongType())]
                        + list(STREAM_SCHEMA.fields) + list(PREDICTION_FIELDS.fields))


def score_stream(spark: SparkSession, location: str, model, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Decode, score with an already loaded model and append to ``table``."""
    records = topic.read_topic(spark, location, max_files_per_trigger=max_files_per_trigger)
    decoded = decode(records)

    def score(batch: DataFrame, _batch_id: int) -> DataFrame:
        return scored(model, batch, [*KEYS, *STREAM_COLUMNS])

    topic.run_to_end(topic.append_batches(decoded, table, checkpoint, score))


def score_message_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table of all scored records of the topic, continued with what has arrived since the last run."""
    model = load_habitability_model(spark, sf_dir)
    location = messages_topic(sf_dir)
    table, checkpoint = lasting_table(spark, "scored", location, scored_schema())
    score_stream(spark, location, model, table, checkpoint)
    return spark.table(table).drop("batch_id")


def resume_scoring_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continue the scoring stream after a stop, also one in the middle of a write.

    A micro-batch that was not recorded as done is written again in place of what there is of it.
    """
    return score_message_stream(spark, sf_dir)


def _running(spark: SparkSession, sf_dir: str, purpose: str, aggregate) -> DataFrame:
    """A job's aggregate over all records of the topic, continued from its last run."""
    location = messages_topic(sf_dir)
    return state.running_result(aggregate(topic.read_topic(spark, location)), keyed_dir(spark, purpose, location))


def stream_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the stream has read in each topic partition, and where it resumes."""
    read = _running(spark, sf_dir, "stream_offsets", lambda records: records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.max("timestamp").alias("latest_timestamp")))
    return read.select("topic", "partition", "records", "first_offset", "last_offset",
                       (F.col("last_offset") + 1).alias("next_offset"), "latest_timestamp")


def stream_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each field of the decoded stream has been NULL."""
    result = _running(spark, sf_dir, "stream_null_counts", lambda records: decode(records).agg(
        F.count(F.lit(1)).alias("_records"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in STREAM_COLUMNS]))
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                      for c in STREAM_COLUMNS])
    return result.select(F.explode(parts).alias("p"), F.col("_records").alias("records")) \
        .select("p.column_name", "p.null_count", "records")


def stream_prediction_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many messages have been given each class."""
    model = load_habitability_model(spark, sf_dir)
    return _running(spark, sf_dir, "stream_prediction_counts", lambda records: model.transform(decode(records))
                    .groupBy(F.col("prediction").cast("double").alias("prediction")).agg(F.count(F.lit(1)).alias("n")))


def daily_accuracy(scored: DataFrame) -> DataFrame:
    """Per UTC day of ``timestamp``: records, those with a label, and how many of them were predicted."""
    label, predicted = F.col(LABEL), F.col("prediction")
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    return scored.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count(label).alias("labelled"), F.count(F.when(label == predicted, 1)).alias("correct"),
        F.count(F.when(label.isin(1, 2), 1)).alias("habitable"),
        F.count(F.when(label.isin(1, 2) & predicted.isin(1.0, 2.0), 1)).alias("habitable_found"))


def daily_feed_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the saved model predicts the labels that arrive with the feed, day by day.

    A record counts on the day of its own timestamp, however late it arrives.
    """
    model = load_habitability_model(spark, sf_dir)
    days = _running(spark, sf_dir, "daily_feed_accuracy", lambda records: daily_accuracy(
        model.transform(decode(records, keep=("timestamp",)))))
    return days.select("day", "records", "labelled", "correct", F.try_divide("correct", "labelled").alias("accuracy"),
                       "habitable", "habitable_found")


def refresh_current(spark: SparkSession, location: str, home: str, model, max_files_per_trigger: int | None = None) -> DataFrame:
    """The newest record of each planet in the topic so far, scored: stream columns, prediction and probability.

    Only the newest records are scored, not every message.
    """
    records = decode(topic.read_topic(spark, location, max_files_per_trigger=max_files_per_trigger), keep=NEWEST_LAST)
    return scored(model, state.keep_newest(records, home, NAME, NEWEST_LAST), STREAM_COLUMNS)


def refresh_planets_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the catalog table up to date with the topic: one scored row for each planet.

    The table is replaced as a whole once all new records are merged, so readers never see a planet twice.
    """
    model = load_habitability_model(spark, sf_dir)
    location = messages_topic(sf_dir)
    current = refresh_current(spark, location, keyed_dir(spark, "current_planets", location), model)
    return planets_table(spark, sf_dir).replace(current)


def rescore(table: state.WholeTable, model) -> DataFrame:
    """Score every stored planet again, replace all predictions at once and return old and new ones."""
    path = run_dir(table.spark, "rescored")
    stored = table.rows().withColumnsRenamed({"prediction": "old_prediction", "probability": "old_probability"})
    scored(model, stored, [*STREAM_COLUMNS, "old_prediction", "old_probability"]).write.parquet(path)
    both = table.spark.read.parquet(path)
    table.replace(both.drop("old_prediction", "old_probability"))
    return both.select(NAME, "old_prediction", "old_probability", "prediction", "probability")


def rescore_planets_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the predictions of the catalog table up to date with the model that retraining adopted."""
    refresh_planets_data(spark, sf_dir)
    return rescore(planets_table(spark, sf_dir), load_adopted_model(spark, sf_dir))


def follow_history(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every version of each planet in the topic so far, with the time it was valid.

    New records are added to a lasting table, and the versions are found in all of it: a late
    record can split a version of any age.
    """
    stored = T.StructType([f for name in NEWEST_LAST for f in RECORD_SCHEMA if f.name == name] + list(STREAM_SCHEMA.fields))
    records, checkpoint = lasting_table(spark, "recorded", location, stored)
    decoded = decode(topic.read_topic(spark, location, max_files_per_trigger=max_files_per_trigger), keep=NEWEST_LAST)
    topic.run_to_end(topic.append_batches(decoded.where(F.col(NAME).isNotNull()), records, checkpoint))
    found = history.versions(spark.table(records), NAME, NEWEST_LAST, STREAM_COLUMNS)
    home = keyed_dir(spark, "planet_history", location)
    return state.WholeTable(spark, DATABASE, f"planet_history_{home.rsplit('/', 1)[1]}", found.schema).replace(found)


def planet_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return follow_history(spark, messages_topic(sf_dir))


def micro_batch_preparation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per micro-batch: refit means and codes on the batch itself, prepare it and predict.

    Refitting makes a record's codes, and with them its prediction, depend on the
    records that arrive with it; the scoring jobs avoid that by applying state fitted once.
    """
    return predict_refitted(spark, messages_topic(sf_dir), load_habitability_model(spark, sf_dir),
                            run_dir(spark, "micro_batch_preparation"))


def predict_refitted(spark: SparkSession, location: str, model, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each record's features, prediction and probability by a model whose preparation is refitted on its batch."""
    def predict(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            out = refit_preparation(model, batch).transform(batch)
            out.select(*KEYS, vector_to_array("features").alias("features"), F.col("prediction").cast("double").alias("prediction"),
                       vector_to_array("probability").alias("probability")).write.mode("overwrite").parquet(f"{base}/batches/batch_id={batch_id}")
        batch.unpersist()

    records = topic.read_topic(spark, location, max_files_per_trigger=max_files_per_trigger)
    topic.run_to_end(decode(records).writeStream.foreachBatch(predict)
                     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    return spark.read.schema("partition int, offset long, features array<double>, prediction double, probability array<double>, batch_id long") \
        .parquet(f"{base}/batches")
