"""Schemas shared by the batch, publishing and streaming jobs.

The stream schema is declared once, as a ``StructType``; the catalog table DDL,
the JSON decoder and the CSV reader are all derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 53 fields of a planet message, in payload order, with their types.
STREAM_FIELDS: list[tuple[str, str]] = [
    ("P_NAME", "string"), ("P_DETECTION", "string"), ("P_DISCOVERY_FACILITY", "string"),
    ("P_YEAR", "int"), ("P_UPDATE", "date"), ("P_MASS", "double"),
    ("P_MASS_ERROR_MIN", "double"), ("P_MASS_ERROR_MAX", "double"), ("P_MASS_LIMIT", "int"),
    ("P_MASS_ORIGIN", "string"), ("P_RADIUS", "double"), ("P_RADIUS_ERROR_MIN", "double"),
    ("P_RADIUS_ERROR_MAX", "double"), ("P_RADIUS_LIMIT", "int"), ("P_PERIOD", "double"),
    ("P_PERIOD_ERROR_MIN", "double"), ("P_PERIOD_ERROR_MAX", "double"), ("P_PERIOD_LIMIT", "int"),
    ("P_SEMI_MAJOR_AXIS", "double"), ("P_SEMI_MAJOR_AXIS_ERROR_MIN", "double"),
    ("P_SEMI_MAJOR_AXIS_ERROR_MAX", "double"), ("P_SEMI_MAJOR_AXIS_LIMIT", "int"),
    ("P_ECCENTRICITY", "double"), ("P_INCLINATION", "double"),
    ("P_INCLINATION_ERROR_MIN", "double"), ("P_INCLINATION_ERROR_MAX", "double"),
    ("P_INCLINATION_LIMIT", "int"), ("S_NAME", "string"), ("S_TYPE", "string"),
    ("S_RA", "double"), ("S_DEC", "double"), ("S_MAG", "double"), ("S_DISTANCE", "double"),
    ("S_TEMPERATURE", "double"), ("S_MASS", "double"), ("S_RADIUS", "double"),
    ("S_METALLICITY", "double"), ("S_AGE", "double"), ("S_LOG_LUM", "double"),
    ("S_HZ_OPT_MAX", "double"), ("S_HZ_CON_MIN", "double"), ("S_HZ_CON_MAX", "double"),
    ("S_SNOW_LINE", "double"), ("S_ABIO_ZONE", "double"), ("S_TIDAL_LOCK", "double"),
    ("P_HABZONE_OPT", "int"), ("P_HABZONE_CON", "int"), ("P_TYPE_TEMP", "string"),
    ("P_HABITABLE", "int"), ("P_ESI", "double"), ("S_CONSTELLATION", "string"),
    ("S_CONSTELLATION_ABR", "string"), ("S_CONSTELLATION_ENG", "string"),
]

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "date": T.DateType(), "bigint": T.LongType()}

STREAM_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for name, kind in STREAM_FIELDS])
STREAM_COLUMNS = [name for name, _ in STREAM_FIELDS]

LABEL = "P_HABITABLE"
NAME = "P_NAME"

# Columns a scored row carries after the 53 stream fields.
PREDICTION_FIELDS = T.StructType([
    T.StructField("prediction", T.DoubleType(), True),
    T.StructField("probability", T.ArrayType(T.DoubleType()), True),
])

# Record layout of a message topic (the Kafka source schema).
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Catalog columns dropped before training: unused
# measurements, free text and flags.
UNUSED_COLUMNS = [
    "P_GEO_ALBEDO", "P_DETECTION_MASS", "P_DETECTION_RADIUS", "P_ALT_NAMES", "P_ATMOSPHERE",
    "S_DISC", "S_MAGNETIC_FIELD", "P_TEMP_MEASURED", "P_TPERI", "P_DENSITY", "P_ESCAPE",
    "P_GRAVITY", "P_POTENTIAL", "P_OMEGA", "P_INCLINATION", "P_IMPACT_PARAMETER",
    "P_HILL_SPHERE", "P_MASS",
]

# Stream columns the scoring preparation removes besides the error bars: the
# update date, two measurements and the near copies of other columns.
SCORING_DROPPED = [
    "P_UPDATE", "P_MASS", "P_INCLINATION", "S_HZ_OPT_MAX", "S_HZ_CON_MIN", "S_HZ_CON_MAX",
    "S_SNOW_LINE", "S_CONSTELLATION_ABR", "S_CONSTELLATION_ENG",
]

# Columns never used as model features: identifiers, the revision date and the
# two measurements the catalog fills least.
NON_FEATURES = ["P_NAME", "P_UPDATE", "P_MASS", "P_INCLINATION"]

# Bins of the tree models; a category with more values cannot be a tree feature.
MAX_BINS = 300


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a type: string, int, bigint, double, date, ..."""
    return data_type.simpleString()


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def is_integral(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.IntegralType)


def numeric_columns(schema: T.StructType, exclude=()) -> list[str]:
    """Numeric columns in schema order, whatever their width."""
    return [f.name for f in schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(schema: T.StructType, exclude=()) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def error_columns(columns, marker: str = "ERROR") -> list[str]:
    """Columns whose name contains the error-bar marker, case-sensitively."""
    return [c for c in columns if marker in c]


def scoring_columns() -> list[str]:
    """The stream columns left after the scoring preparation drops, in order."""
    dropped = set(SCORING_DROPPED) | set(error_columns(STREAM_COLUMNS))
    return [c for c in STREAM_COLUMNS if c not in dropped]


def feature_layout() -> list[str]:
    """Slots of the scoring feature array: numeric columns, then string codes.

    The label is never a slot.
    """
    kept = scoring_columns()
    kinds = dict(STREAM_FIELDS)
    numeric = [c for c in kept if kinds[c] in ("int", "double") and c != LABEL]
    strings = [c + "_indexed" for c in kept if kinds[c] == "string"]
    return numeric + strings


def table_ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, names quoted, all columns nullable."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
