"""Topic sources, catalog tables and exactly-once appends for streams.

A topic is read from Kafka, or from a folder of record files with the Kafka
record schema (the transport used where no broker runs). Micro-batches are
appended to a catalog table partitioned by ``batch_id`` with dynamic
partition overwrite: a batch replayed after a failure replaces its own
partition, so restarts from the checkpoint never store a record twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RECORD_SCHEMA, table_ddl
from ..session import is_file, path_exists, shared_root


def read_topic(spark: SparkSession, location: str, transport: str = "files",
               starting: str = "earliest", max_files_per_trigger: int | None = None,
               options: dict | None = None, progress: str | None = None) -> DataFrame:
    """Stream of topic records: key, value, topic, partition, offset, timestamp, timestampType.

    For Kafka, ``location`` is the topic name and ``starting`` maps to
    ``startingOffsets`` (``latest`` is Spark's default for a new query). For
    files, ``location`` is the topic folder (or one record file in a folder);
    a new query reads the files it has not yet recorded in its checkpoint. With
    ``latest``, it leaves out what each partition held when the query was first
    started; these ends are kept in ``progress``, a folder beside the checkpoint,
    for all its restarts.
    """
    if transport == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", location)
                  .option("startingOffsets", starting))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if is_file(spark, location):
        folder, _, name = location.rstrip("/").rpartition("/")
        location = folder
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(location)
    if starting == "earliest":
        return records
    if starting != "latest" or not progress:
        raise ValueError("start a topic of files at 'earliest', or at 'latest' with a progress folder")
    ends = f"{progress}/ends"
    if not path_exists(spark, f"{ends}/_SUCCESS"):
        held = spark.read.schema(RECORD_SCHEMA).parquet(location)
        held.groupBy("topic", "partition").agg(F.max("offset").alias("end")).write.mode("overwrite").parquet(ends)
    known = spark.read.schema("topic string, partition int, end long").parquet(ends)
    return (records.join(known, ["topic", "partition"], "left")
            .where(F.col("end").isNull() | (F.col("offset") > F.col("end"))).select(*RECORD_SCHEMA.names))


def warehouse(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/orrery/warehouse"


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the database when missing, located in the shared work folder."""
    existing = {r[0] for r in spark.sql("SHOW DATABASES").collect()}
    if name not in existing:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` "
                  f"LOCATION '{warehouse(spark)}/{name}.db'")


def ensure_table(spark: SparkSession, database: str, table: str, schema: T.StructType,
                 partition_by: list[str] | None = None, provider: str = "parquet") -> str:
    """Create a typed table when missing; an existing table and its rows stay as they are."""
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    location = f"{warehouse(spark)}/{database}.db/{table}"
    found = path_exists(spark, location) and not spark.catalog.tableExists(f"{database}.{table}")
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({table_ddl(schema)}) USING {provider}"
              f"{partitioned} LOCATION '{location}'")
    if partition_by and found:  # an earlier session has written partitions there
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return f"{database}.{table}"


def append_batches(stream: DataFrame, table: str, checkpoint: str,
                   transform: Callable[[DataFrame, int], DataFrame] | None = None,
                   available_now: bool = True):
    """Start a query that appends each micro-batch to ``table`` exactly once.

    ``transform`` maps a batch frame and its id to the rows to store. The
    table must be partitioned by ``batch_id``, the last column; each batch
    overwrites exactly its own partition, so a replay replaces, never adds.
    """
    view = f"_batch_{uuid.uuid4().hex}"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.createOrReplaceTempView(view)
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {batch_id}) "
                              f"SELECT {columns} FROM {view}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query) -> None:
    """Block until a bounded query has drained its input, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
