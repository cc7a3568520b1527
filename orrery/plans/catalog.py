"""Profiling and preparation jobs over the planet catalog.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs that produce a cleaned table write it as Parquet into a fresh
folder under the shared work folder and report from the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import chisquare, columns, correlation, prepare, profile, quantiles
from ..schema import LABEL, MAX_BINS, UNUSED_COLUMNS, numeric_columns, string_columns
from ..session import run_dir
from ..sources.catalog import read_catalog

# Discrete stream features scored by chi-square: the integer flags and year,
# and the low-cardinality categories.
CHI_SQUARE_FEATURES = [
    "P_YEAR", "P_MASS_LIMIT", "P_RADIUS_LIMIT", "P_PERIOD_LIMIT", "P_SEMI_MAJOR_AXIS_LIMIT",
    "P_INCLINATION_LIMIT", "P_HABZONE_OPT", "P_HABZONE_CON", "P_DETECTION",
    "P_DISCOVERY_FACILITY", "P_MASS_ORIGIN", "S_TYPE", "P_TYPE_TEMP", "S_CONSTELLATION",
    "S_CONSTELLATION_ABR", "S_CONSTELLATION_ENG",
]

# Columns screened by the outlier filter: distance, magnitude, period and radius.
OUTLIER_COLUMNS = ["S_DISTANCE", "S_MAG", "P_PERIOD", "P_RADIUS"]


def _write(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _numeric_features(df: DataFrame) -> list[str]:
    return numeric_columns(df.schema, exclude=(LABEL,))


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.row_count(read_catalog(spark, sf_dir))


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.null_counts(read_catalog(spark, sf_dir))


def column_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    return profile.column_means(df, numeric_columns(df.schema))


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.class_distribution(read_catalog(spark, sf_dir), LABEL)


def column_kinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return columns.column_kinds(spark, read_catalog(spark, sf_dir).schema, LABEL)


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    order = ["P_NAME", "P_UPDATE", "P_MASS", "P_RADIUS", "P_PERIOD", "S_DISTANCE",
             "P_DETECTION", "P_YEAR", "P_HABITABLE"]
    shown = ["P_NAME", "P_UPDATE", "P_DETECTION", "P_YEAR", "P_MASS", "P_RADIUS", "P_PERIOD",
             "S_DISTANCE", "P_HABITABLE"]
    return columns.preview(read_catalog(spark, sf_dir), order, shown, 20)


def catalog_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.profile(read_catalog(spark, sf_dir))


def high_cardinality_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    return profile.high_cardinality(df, string_columns(df.schema), MAX_BINS)


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    return profile.approx_distinct_counts(df, string_columns(df.schema), rsd=0.01)


def drop_listed_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    kept = columns.drop_columns(read_catalog(spark, sf_dir), UNUSED_COLUMNS)
    written = _write(kept, spark, "drop_listed_columns")
    return columns.column_listing(spark, written.schema)


def drop_error_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    kept = columns.drop_matching(read_catalog(spark, sf_dir), "ERROR")
    written = _write(kept, spark, "drop_error_columns")
    return columns.column_listing(spark, written.schema)


def _per_column_values(df: DataFrame, ids: list[str], cols: list[str], value: str) -> DataFrame:
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot(ids, cols, "column_name", value)


def fill_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    cols = _numeric_features(df)
    filled, _ = prepare.fill_mean(df, cols)
    written = _write(filled, spark, "fill_mean")
    return _per_column_values(written, ["P_NAME", "P_UPDATE"], cols, "value")


def fill_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    cols = numeric_columns(df.schema)
    written = _write(prepare.fill_zero(df, cols), spark, "fill_zero")
    return _per_column_values(written, ["P_NAME", "P_UPDATE"], cols, "value")


def _catalog_dictionary(spark: SparkSession, sf_dir: str):
    df = read_catalog(spark, sf_dir)
    cols = string_columns(df.schema)
    return df, cols, prepare.category_dictionary(df, cols)


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    df, cols, dictionary = _catalog_dictionary(spark, sf_dir)
    keyed = df.withColumn("_name", F.col("P_NAME"))
    indexed = [c + "_indexed" for c in cols]
    body = [f.name for f in df.schema.fields if f.name not in cols]
    encoded = _write(prepare.encode_categories(keyed, dictionary, cols)
                     .select("_name", *body, *indexed), spark, "index_categories_rows")
    _write(encoded.select(*body, *indexed), spark, "index_categories")
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c + "_indexed").cast("double").alias("code")) for c in cols])
    return encoded.select(F.col("_name").alias("P_NAME"), "P_UPDATE",
                          F.explode(parts).alias("p")).select("P_NAME", "P_UPDATE", "p.*")


def category_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, _, dictionary = _catalog_dictionary(spark, sf_dir)
    return dictionary.select("column_name", "value", "n", "code")


def _impute(spark: SparkSession, sf_dir: str, strategy: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    cols = _numeric_features(df)
    imputed, _ = prepare.impute(df, cols, strategy)
    imputed = _write(imputed.select("P_NAME", *cols, *[c + "_imputed" for c in cols]), spark,
                     f"impute_{strategy}_rows")
    _write(imputed.select("P_NAME", *[c + "_imputed" for c in cols]), spark,
           f"impute_{strategy}")
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("original"),
                               F.col(c + "_imputed").cast("double").alias("imputed"))
                      for c in cols])
    return imputed.select("P_NAME", F.explode(parts).alias("p")).select("P_NAME", "p.*")


def impute_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _impute(spark, sf_dir, "mean")


def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _impute(spark, sf_dir, "median")


def approx_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    return quantiles.approx_quartiles(df, numeric_columns(df.schema), rel_error=0.05)


def exact_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    return quantiles.exact_quartiles(df, numeric_columns(df.schema))


def outlier_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    return quantiles.outlier_counts(df, _numeric_features(df))


def filter_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    kept = quantiles.filter_outliers(df, OUTLIER_COLUMNS, k=1.5, rel_error=0.05)
    return kept.select("P_NAME", "P_UPDATE", *OUTLIER_COLUMNS, "P_HABITABLE")


def _filled_numeric(spark: SparkSession, sf_dir: str):
    df = read_catalog(spark, sf_dir)
    cols = _numeric_features(df)
    filled, fills = prepare.fill_mean(df, cols)
    usable = [c for c in cols if fills[c] is not None]
    return filled, usable


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    filled, usable = _filled_numeric(spark, sf_dir)
    return correlation.correlation_matrix(filled, usable)


def correlated_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    filled, usable = _filled_numeric(spark, sf_dir)
    matrix = correlation.correlation_matrix(filled, usable)
    return correlation.correlated_pairs(matrix, usable, 0.9).select("col_a", "col_b", "r")


def prune_correlated(spark: SparkSession, sf_dir: str) -> DataFrame:
    filled, usable = _filled_numeric(spark, sf_dir)
    matrix = correlation.correlation_matrix(filled, usable)
    return correlation.prune_correlated(matrix, usable, 0.9)


def _chi_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_catalog(spark, sf_dir)
    ints = [c for c in CHI_SQUARE_FEATURES if c in numeric_columns(df.schema)]
    filled, _ = prepare.fill_mean(df, ints)
    return chisquare.chi_square_scores(filled, CHI_SQUARE_FEATURES, LABEL)


def chi_square_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _chi_square(spark, sf_dir).select("feature", "statistic", "degrees_of_freedom",
                                             "p_value")


def select_chi_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    return chisquare.select_k_best(_chi_square(spark, sf_dir), 15)



# Reference SQL of the jobs whose results SQL states exactly, over a view
# named planet_catalog; tests compare the jobs with them.
ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM planet_catalog"

NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM planet_catalog)
ON COLUMNS(*) INTO NAME column_name VALUE null_count"""

CLASS_DISTRIBUTION_SQL = """
SELECT P_HABITABLE, count(*)::BIGINT AS n FROM planet_catalog GROUP BY P_HABITABLE"""

PREVIEW_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY P_NAME NULLS FIRST, P_UPDATE NULLS FIRST,
          P_MASS NULLS FIRST, P_RADIUS NULLS FIRST, P_PERIOD NULLS FIRST,
          S_DISTANCE NULLS FIRST, P_DETECTION NULLS FIRST, P_YEAR NULLS FIRST,
          P_HABITABLE NULLS FIRST))::INT AS rank,
       P_NAME, P_UPDATE, P_DETECTION, P_YEAR, P_MASS, P_RADIUS, P_PERIOD, S_DISTANCE,
       P_HABITABLE
FROM planet_catalog
ORDER BY rank LIMIT 20"""
