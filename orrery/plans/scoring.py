"""Scoring-time preparation of decoded messages.

Two variants: per-batch statistics (each batch fitted on itself, as a
micro-batch consumer that refits would do) and statistics fitted once on the
catalog, which makes every record's output independent of its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare
from ..operators.profile import mean_values
from ..schema import LABEL, STREAM_COLUMNS, feature_layout, scoring_columns
from ..sources.catalog import read_catalog, read_messages
from .messages import decode

KEYS = ["partition", "offset"]


def _kinds(df: DataFrame):
    kept = [c for c in scoring_columns() if c in df.columns]
    strings = [c for c in kept if df.schema[c].dataType.simpleString() == "string"]
    numeric = [c for c in kept if c not in strings]
    return numeric, strings


def apply_preparation(df: DataFrame, fills: dict, dictionary: DataFrame,
                      keys=KEYS) -> DataFrame:
    """Fill numbers with given values, code strings with a given dictionary."""
    numeric, strings = _kinds(df)
    trimmed = df.select(*keys, *numeric, *strings)
    filled = prepare.fill_with(trimmed, {c: fills.get(c) for c in numeric if c != LABEL})
    coded = prepare.encode_categories(filled, dictionary, strings)
    return coded.select(*keys, *numeric, *[c + "_indexed" for c in strings])


def fit_scoring_state(fitted_on: DataFrame):
    """Means (0 for a column without values) and category codes from ``fitted_on``."""
    numeric, strings = _kinds(fitted_on)
    means = mean_values(fitted_on, [c for c in numeric if c != LABEL])
    fills = {c: (m if m is not None else 0.0) for c, m in means.items()}
    return fills, prepare.category_dictionary(fitted_on, strings)


def prepare_batch(batch: DataFrame, keys=KEYS) -> DataFrame:
    """Clean one batch with its own statistics."""
    fills, dictionary = fit_scoring_state(batch)
    return apply_preparation(batch, fills, dictionary, keys)


def prepare_scoring_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare_batch(decode(read_messages(spark, sf_dir)))


def apply_fitted_preparation(spark: SparkSession, sf_dir: str) -> DataFrame:
    catalog = read_catalog(spark, sf_dir).select(*STREAM_COLUMNS)
    fills, dictionary = fit_scoring_state(catalog)
    return apply_preparation(decode(read_messages(spark, sf_dir)), fills, dictionary)


def assemble(prepared: DataFrame, layout: list[str] | None = None, keys=KEYS) -> DataFrame:
    """keys and one array of doubles per row in layout order; a NULL entry is an error."""
    layout = layout or feature_layout()
    values = F.array(*[F.col(c).cast("double") for c in layout])
    checked = F.when(F.exists(values, lambda x: x.isNull()),
                     F.raise_error(F.lit("missing value in the feature array"))).otherwise(values)
    return prepared.select(*keys, checked.alias("features"))


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return assemble(apply_fitted_preparation(spark, sf_dir))


def feature_layout_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    decoded = decode(read_messages(spark, sf_dir))
    numeric, strings = _kinds(decoded)
    layout = [c for c in numeric if c != LABEL] + [c + "_indexed" for c in strings]
    return spark.createDataFrame(list(enumerate(layout)), "slot int, column_name string")
