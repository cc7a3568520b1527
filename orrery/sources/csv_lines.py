"""Typed reading of raw CSV export lines with the declared stream schema.

Lines stay rows of a DataFrame: each is split on commas outside double
quotes, fields are unquoted (a doubled quote stands for one) and parsed by JVM expressions. Lines of the wrong shape go
to a quarantine instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import STREAM_FIELDS

# Stands for a separating comma while quoted ones are kept; no text holds this code point.
_MARK = "\uffff"
_INT = r"^[+-]?[0-9]+$"
_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_fields(line: Column) -> Column:
    """Raw field texts of a line, quotes still in place.

    A comma separates fields if an even number of quotes follows it, so only
    every other part between quotes holds separators.
    """
    parts = F.split(line, '"', -1)
    marked = F.transform(parts, lambda part, i: F.when(
        (F.size(parts) - i) % 2 == 1, F.translate(part, ",", _MARK)).otherwise(part))
    return F.split(F.array_join(marked, '"'), _MARK, -1)


def _unquoted(field: Column) -> Column:
    """The field text without its surrounding quotes, doubled quotes undone."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def typed_field(field: Column, kind: str) -> Column:
    """One field in its column's type; empty is NULL, unparsable is NULL."""
    text = _unquoted(field)
    if kind == "string":
        return F.when(text != "", text)
    trimmed = F.trim(text)
    if kind == "int":
        return F.when(trimmed.rlike(_INT), trimmed.try_cast("int"))
    if kind == "double":
        return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))
    if kind == "date":
        return F.when(trimmed.rlike(_DATE), F.try_to_date(trimmed, "yyyy-MM-dd"))
    raise ValueError(kind)


def tokenize(lines: DataFrame) -> DataFrame:
    """Data lines with their fields: header lines (line 1) and empty lines are skipped."""
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    return data.withColumn("_fields", split_fields(F.col("line"))) \
        .withColumn("field_count", F.size("_fields").cast("int"))


def typed_rows(tokens: DataFrame, fields=STREAM_FIELDS) -> DataFrame:
    """file_name, line_no and one typed column per declared field."""
    return tokens.select("file_name", "line_no", *[
        typed_field(F.get("_fields", F.lit(i)), kind).alias(name)
        for i, (name, kind) in enumerate(fields)])


def read_lines(lines: DataFrame, fields=STREAM_FIELDS):
    """(typed rows of well-formed lines, malformed lines with their field count)."""
    tokens = tokenize(lines)
    good = typed_rows(tokens.where(F.col("field_count") == len(fields)), fields)
    bad = tokens.where(F.col("field_count") != len(fields)).select(
        "file_name", "line_no", "field_count", "line")
    return good, bad


def infer_types(lines: DataFrame) -> DataFrame:
    """(position, column_name, data_type) judged over every data line.

    Names come from the first file's header. A column is int if all its
    non-empty trimmed fields are 32-bit integers, else bigint, else double
    (decimal, exponent or NaN), else date (yyyy-MM-dd), else string; a column
    with no non-empty field is string. Missing trailing fields count as empty
    and extra ones are ignored. One aggregate over (position, field) pairs.
    """
    spark = lines.sparkSession
    first = lines.where(F.col("line_no") == 1).orderBy("file_name").select("line").first()
    if first is None:
        return spark.createDataFrame([], "position int, column_name string, data_type string")
    header = _split_header(first.line)
    tokens = tokenize(lines).select(F.posexplode("_fields").alias("position", "field"))
    tokens = tokens.where(F.col("position") < len(header))
    text = F.trim(_unquoted(F.col("field")))
    judged = tokens.select("position", text.alias("t")).where(F.col("t") != "")
    flags = judged.groupBy("position").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(F.col("t").rlike(_INT) & F.col("t").try_cast("int").isNotNull()).alias("is_int"),
        F.bool_and(F.col("t").rlike(_INT) & F.col("t").try_cast("bigint").isNotNull())
        .alias("is_long"),
        F.bool_and(F.col("t").rlike(_NUMBER)).alias("is_double"),
        F.bool_and(F.col("t").rlike(_DATE) & F.try_to_date("t", "yyyy-MM-dd").isNotNull())
        .alias("is_date"))
    names = spark.createDataFrame(list(enumerate(header)), "position int, column_name string")
    kind = (F.when(F.col("n").isNull(), "string").when(F.col("is_int"), "int")
            .when(F.col("is_long"), "bigint").when(F.col("is_double"), "double")
            .when(F.col("is_date"), "date").otherwise("string"))
    return names.join(F.broadcast(flags), "position", "left").select(
        "position", "column_name", kind.alias("data_type"))


def _split_header(line: str) -> list[str]:
    """Field names of one header line, quotes undone."""
    out, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if quoted and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return out

