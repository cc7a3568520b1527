"""What a stream keeps beside its checkpoint: running results, and the newest record of each key.

Both survive a stop at any moment. A result is written to a folder of its own and
counts once it is complete. Newest records are collected batch by batch; a batch
that is written again after a failure adds records that are there already, which
doesn't change what is newest.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import delete_own, folders_in, path_exists
from .topic import ensure_table, run_to_end, warehouse


class Results:
    """Numbered results in a folder, of which the last complete one counts."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder, self.written = spark, folder, None

    def write(self, rows: DataFrame, number: int) -> None:
        path = f"{self.folder}/{number:012d}-{uuid4().hex}"
        rows.write.parquet(path)
        if self.written:  # only what this run has written itself
            delete_own(self.spark, self.written)
        self.written = path

    def last(self) -> tuple[int, str] | None:
        """Number and path of the last complete result."""
        for name in sorted(folders_in(self.spark, self.folder), reverse=True):
            if path_exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                return int(name.split("-")[0]), f"{self.folder}/{name}"
        return None


class WholeTable:
    """A table whose rows are always replaced together.

    Each set of rows is written to a folder of its own. The table moves there once it is
    complete, so a failed write leaves the old rows, and no reader finds some of each.
    Earlier folders stay, for readers that still use them.
    """

    def __init__(self, spark: SparkSession, database: str, table: str, schema: T.StructType) -> None:
        known = spark.catalog.tableExists(f"{database}.{table}")
        self.spark, self.name = spark, ensure_table(spark, database, table, schema)
        self.sets = Results(spark, f"{warehouse(spark)}/{database}.db/{table}_sets")
        if not known and self.sets.last():  # written by an earlier session
            self._move()

    def _move(self) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{self.sets.last()[1]}'")
        self.spark.catalog.refreshTable(self.name)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame) -> DataFrame:
        last = self.sets.last()
        schema = self.rows().schema
        self.sets.written = None
        self.sets.write(rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]), last[0] + 1 if last else 0)
        self._move()
        return self.rows()


def running_result(aggregate: DataFrame, home: str) -> DataFrame:
    """The result of a streaming aggregate over all records so far.

    Continues from the state that earlier runs left in ``home``, reads what has
    arrived since, and counts no record twice.
    """
    spark = aggregate.sparkSession
    results = Results(spark, f"{home}/results")
    run_to_end(aggregate.writeStream.outputMode("complete").foreachBatch(results.write)
               .option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start())
    last = results.last()
    return spark.read.schema(aggregate.schema).parquet(last[1]) if last else spark.createDataFrame([], aggregate.schema)


def newest(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The whole row with the greatest ``order`` for each key; rows without a key are left out."""
    row = F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("row")
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(row).select("row.*")


def keep_newest(stream: DataFrame, home: str, key: str, order: list[str]) -> DataFrame:
    """One row for each key: the newest record of the stream so far, whenever it arrived.

    ``order`` must tell any two records apart. Each micro-batch is reduced to its newest
    records before it is stored. At the end of a run, all that has come since the last
    complete table is merged with it into the next one, so the next run doesn't read it again.
    """
    spark = stream.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        newest(batch, key, order).write.mode("append").parquet(f"{home}/batches/batch_id={batch_id}")

    run_to_end(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{home}/checkpoint")
               .trigger(availableNow=True).start())
    tables = Results(spark, f"{home}/newest")
    last = tables.last()
    if path_exists(spark, f"{home}/batches"):
        rows = spark.read.schema(T.StructType([*stream.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{home}/batches")
        later = rows.where(F.col("batch_id") > (last[0] if last else -1))
        number = later.agg(F.max("batch_id")).first()[0]
        if number is not None:
            known = later.drop("batch_id")
            if last:
                known = known.union(spark.read.schema(stream.schema).parquet(last[1]).select(known.columns))
            tables.write(newest(known, key, order), number)
            last = tables.last()
    return spark.read.schema(stream.schema).parquet(last[1]) if last else spark.createDataFrame([], stream.schema)
