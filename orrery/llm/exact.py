"""Exact deduplication by content hash, with bytes compared inside each hash group.

Texts are grouped by their 128-bit MD5 hash and the text itself, so two texts
that merely share a hash stay apart, and a text with millions of copies shrinks
to one row per task before anything is shuffled. Documents then find their group
by short digests alone. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _hash() -> Column:
    return F.unhex(F.md5(_text()))


def copy_groups(docs: DataFrame, keep: str = "min") -> DataFrame:
    """For every document the copy group it is in and the document that stays.

    ``keep`` is ``min`` or ``max``: which ``doc_id`` of a group stays. A NULL text
    counts as empty. Rows that repeat an id and its text share one decision; in a
    group where no row has an id, all are kept. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.
    """
    digests = docs.select("doc_id", _hash().alias("hash"), F.unhex(F.sha2(_text(), 256)).alias("sha"))
    texts = (docs.groupBy(_hash().alias("hash"), _text().alias("text"))
             .agg(getattr(F, keep)("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    # A group is found again by both of its digests. The texts behind them were
    # compared byte by byte above, so two texts that share both are noticed.
    groups = (texts.groupBy("hash", F.unhex(F.sha2("text", 256)).alias("sha"))
              .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
                   F.count("*").alias("texts"))
              .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
                  F.raise_error(F.lit("two texts share their MD5 and SHA-256 digests")).cast("long"))))
    return digests.join(groups, ["hash", "sha"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame, keep: str = "min") -> DataFrame:
    """One whole row for each distinct text, all columns as they were.

    Of equal texts the row with the smallest (or largest) ``doc_id`` stays, ties
    broken by the other columns; rows without an id go first. A NULL text counts
    as empty. Columns are taken by position, so repeated names don't matter.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names)
    text, key = names[docs.columns.index("text")], names[docs.columns.index("doc_id")]
    others = [c for c in names if c not in (text, key)]
    best = getattr(F, keep)(F.struct(F.col(key).isNotNull().alias("has_id") if keep == "max" else F.col(key).isNull().alias("no_id"),
                                     key, F.col(text).isNull().alias("no_text"), *others)).alias("row")
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = rows.groupBy(F.unhex(F.md5(whole)).alias("hash"), whole.alias("text")).agg(best)
    return kept.select(*(F.when(~F.col("row.no_text"), F.col("text")).alias(c) if c == text else F.col(f"row.{c}").alias(c)
                         for c in names)).toDF(*docs.columns)
