"""Corpus jobs: each takes a session and the folder holding the tables.

A job reads whole tables, calls one operator with its production settings and
returns one row per document (or piece), with digests where the operator's own
result is text, token ids or files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir, table_path
from . import bpe, exact, language, lexical, mixing, packing, private, repeats, simhash, tokens, toxicity, whitening


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def _fold(folds: int) -> F.Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def fit_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.np.ndarray:
    """Weights learned from the labelled documents outside fold 0 of 5."""
    labels = toxicity.about(spark.read.parquet(table_path(sf_dir, "labels"))
                            .where((_fold(5) != 0) & F.col("toxic").isNotNull()), "doc_id", 4000)
    texts = _documents(spark, sf_dir).select("doc_id", "text")
    return toxicity.fit(texts.join(F.broadcast(labels.select("doc_id", F.col("toxic").alias("label"))), "doc_id"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's whole text for toxicity; fold 0 of 5 is held out from learning."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    return (toxicity.score(docs, fit_toxicity(spark, sf_dir)).drop("text")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document; fold 2 of 4 is held out from learning."""
    docs = _documents(spark, sf_dir)
    model = language.fit(docs.where(_fold(4) != 2))
    return language.identify(docs.select("doc_id", "text", (_fold(4) == 2).alias("held_out")), model).drop("text")


def find_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with equal texts; the one with the largest id stays."""
    return exact.copy_groups(_documents(spark, sf_dir), keep="max")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are linked by 3 bits or fewer."""
    return simhash.near_duplicates(_documents(spark, sf_dir), words_per_shingle=3, max_bits=3)


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in every document: counts by kind, a digest of the pattern matches and all spans."""
    def listed(items: F.Column) -> F.Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    rows = _documents(spark, sf_dir).select("doc_id", private.spans(F.col("text")).alias("found"))
    def count(kind: str) -> F.Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["by_pattern"])
    return rows.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                       F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; the ids of each piece are returned as a checksum."""
    pieces = packing.cut(_documents(spark, sf_dir), _tokenizer("byte_bpe_50k.json"), size=1024, end_id=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size=1024)


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode the ids again; both are returned as digests."""
    coded = bpe.round_trip(_documents(spark, sf_dir).select("doc_id", "text"), _tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def write_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every document to ORC files and return what the files hold, ids as a checksum."""
    path = run_dir(spark, "tokens")
    tokens.write_tokens(_documents(spark, sf_dir), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", tokens.ids_crc32(F.col("ids")).alias("ids_crc32"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every byte covered by a 200-byte string that occurs twice; the remaining bytes are returned as a digest."""
    kept = repeats.remove_repeats(_documents(spark, sf_dir), length=200)
    removed = F.aggregate("removed", F.lit(0), lambda total, span: total + span["stop"] - span["start"])
    return kept.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embeddings on their 8 leading components: one row for each embedding and component.

    Entries count in steps of 1/1024. Embeddings that are NULL or hold a NULL, NaN or infinite
    entry are left out. ``deviation`` is NULL where it exceeds a long, which takes millions of rows.
    """
    rows = spark.read.parquet(table_path(sf_dir, "embeddings"))
    finite = ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    white = whitening.whiten(rows.where(finite).select("vec_id", steps.alias("x")), "x", wanted=8)
    return (white.select("*", F.posexplode("whitened").alias("place", "coordinate"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
                    F.col("coordinate").alias("whitened"), F.get("explained", F.col("place")).alias("explained"), "identity_error"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents, sources weighing 1, 2, 3, 1, ... in order of name; returns what the mix takes of each document."""
    docs = _documents(spark, sf_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = _documents(spark, sf_dir).select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)
    return mixing.mix(docs, weights, most=3).documents.select("doc_id", "size", "source_size", "target", "taken")


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match the terms of each benchmark item best."""
    return lexical.search(_documents(spark, sf_dir), spark.read.parquet(table_path(sf_dir, "benchmark")), limit=50)
