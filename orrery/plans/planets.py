"""Jobs about single planets: their latest revisions, candidates for observation, doubtful labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ..operators import models
from ..schema import LABEL, NAME, STREAM_COLUMNS
from ..session import run_dir
from ..sources.catalog import read_catalog, read_messages
from .csv import read_catalog_csv
from .messages import repair
from .models import fit_habitability_model, load_habitability_model

FOLDS = 3


def latest_revisions(rows: DataFrame, columns: list[str] = STREAM_COLUMNS) -> DataFrame:
    """The record with the latest ``P_UPDATE`` of each planet.

    Of several, the one with the greatest values in column order counts, so neither the order
    of the records nor copies of them matter. Records without a name are left out.
    """
    others = [c for c in columns if c not in (NAME, "P_UPDATE")]
    latest = rows.where(F.col(NAME).isNotNull()).groupBy(NAME).agg(F.max(F.struct("P_UPDATE", *others)).alias("r"))
    return latest.select(*[F.col(c) if c == NAME else F.col("r")[c].alias(c) for c in columns])


def with_rank(rows: DataFrame, value: str, descending: bool = False) -> DataFrame:
    """Add ``rank``: 1 + the number of rows with a smaller (or greater) value.

    Meant for probabilities of decision trees, of which there is at most one for each leaf and
    class: the table of distinct values is small, whatever the number of rows.
    """
    order = F.desc(value) if descending else F.asc(value)
    before = F.sum("n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranks = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n")).select(value, (F.coalesce(before, F.lit(0)) + 1).alias("rank"))
    return rows.join(F.broadcast(ranks), value)


def habitable_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Planets that the saved model calls habitable, over catalog, exports and feed, the likeliest first."""
    model = load_habitability_model(spark, sf_dir)
    sources = [read_catalog(spark, sf_dir), read_catalog_csv(spark, sf_dir), repair(read_messages(spark, sf_dir))]
    known, exported, fed = (s.select(*STREAM_COLUMNS) for s in sources)
    scored = models.scored(model, latest_revisions(known.union(exported).union(fed)), [NAME, "S_NAME", "S_DISTANCE", "P_ESI"])
    path = run_dir(spark, "habitable_candidates")
    scored.where(F.col("prediction").isin(1.0, 2.0)).select(
        NAME, "S_NAME", "S_DISTANCE", "P_ESI", "prediction",
        F.aggregate(F.slice("probability", 2, 2), F.lit(0.0), lambda a, b: a + b).alias("habitable_probability")).write.parquet(path)
    found = spark.read.parquet(path)
    return with_rank(found, "habitable_probability", descending=True).select(*found.columns, "rank").orderBy("rank", NAME)


def doubtful_labels(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Each row with the prediction of a model that never saw its planet, and the probability of its own label.

    Rows of one name share a fold, so a planet's labels never influence its own predictions. A
    label that the model never saw, or none, has probability 0.
    """
    path = run_dir(rows.sparkSession, "doubtful_labels")
    rows = models.fold_column(rows, folds).withColumn("fold", F.coalesce("fold", F.lit(0)))
    for fold in range(folds):
        others = rows.where(F.col("fold") != fold).drop("fold").persist()
        try:
            model, _ = fit_habitability_model(others)
        finally:
            others.unpersist()
        own = F.get(vector_to_array("probability"), F.col(LABEL))
        model.transform(rows.where(F.col("fold") == fold)).select(
            NAME, "P_UPDATE", LABEL, F.col("prediction").cast("double").alias("prediction"),
            F.coalesce(own, F.lit(0.0)).alias("label_probability")).write.parquet(f"{path}/fold={fold}")
    return rows.sparkSession.read.parquet(path).drop("fold")


def suspect_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog rows, those first whose habitability label a model finds hardest to believe."""
    found = doubtful_labels(read_catalog(spark, sf_dir))
    return with_rank(found, "label_probability").select(*found.columns, "rank").orderBy("rank", NAME)


def catalog_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest revision of each catalog planet, with the numbers of its earlier revisions and exact copies."""
    catalog = read_catalog(spark, sf_dir)
    columns = [c for c in catalog.columns if c != NAME]
    # Copies are counted first, so a planet's many equal rows shrink before the shuffle.
    distinct = catalog.groupBy(NAME, F.struct("P_UPDATE", *[c for c in columns if c != "P_UPDATE"]).alias("r")).agg(F.count(F.lit(1)).alias("n"))
    latest = distinct.where(F.col(NAME).isNotNull()).groupBy(NAME).agg(
        F.max("r").alias("r"), (F.count(F.lit(1)) - 1).alias("earlier_revisions"), F.sum(F.col("n") - 1).alias("exact_copies"))
    return latest.select(*[F.col(c) if c == NAME else F.col("r")[c].alias(c) for c in catalog.columns], "earlier_revisions", "exact_copies")
