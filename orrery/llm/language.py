"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, one binary naive Bayes
classifier over byte n-grams of words says which of two groups of languages a
text belongs to. The predicted language is the one whose codeword loses least
against all answers, each answer weighted by how well its classifier did on the
texts it learned from; a single wrong bit doesn't change the outcome. A text
whose two best codewords are close is flagged as ambiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import hashed_below, slices, sum_by_text, word_grams, word_table

SIZES, BITS = (1, 2, 3, 4), 16
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x bits, -1 or 1
    evidence: np.ndarray  # n-gram buckets x bits, log odds of bit 1
    trust: np.ndarray  # weight of each bit's answer


def codewords(n: int) -> np.ndarray:
    """A codeword for each of n languages: every split into two groups, or 64 balanced ones beyond 7 languages."""
    if n < 2:
        return np.ones((n, 1))
    if n <= 7:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    draw = np.random.default_rng(n)
    return np.stack([np.where(draw.permutation(n) < n // 2, 1.0, -1.0) for _ in range(64)], axis=1)


def fit(labelled: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """Learn from columns ``doc_id``, ``text`` and ``lang``.

    About ``rows_per_language`` rows of each language are drawn by the hash of
    ``doc_id``; Spark counts their words and the driver fits the classifiers on
    the counts. Rows without text or language are left out.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().toLocalIterator()}
    languages = sorted(sizes)
    code = codewords(len(languages))
    if not languages:
        return LanguageModel([], code, np.zeros((1 << BITS, 1)), np.ones(1))
    drawn = F.lit(False)
    for language, size in sizes.items():
        drawn |= (F.col("lang") == language) & hashed_below(F.col("doc_id"), min(1.0, rows_per_language / size))
    counts = (rows.where(drawn).select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
              .groupBy("lang", "word").count().toArrow())
    owner, bucket = word_grams(counts["word"].to_pylist(), SIZES, BITS)
    language_of = np.searchsorted(languages, counts["lang"].to_numpy(zero_copy_only=False).astype(str))
    seen = np.bincount(language_of[owner] * (1 << BITS) + bucket, counts["count"].to_numpy()[owner],
                       len(languages) << BITS).reshape(len(languages), -1)
    share = (seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True)
    one, other = (code > 0).T / 1.0, (code < 0).T / 1.0
    evidence = np.log(one @ share / np.maximum(1, one.sum(1, keepdims=True)) + 1e-12) \
        - np.log(other @ share / np.maximum(1, other.sum(1, keepdims=True)) + 1e-12)
    right = np.einsum("lg,bg,lb->b", share, np.tanh(evidence), code) / len(languages)
    return LanguageModel(languages, code, evidence.T.copy(), np.maximum(right, 0.05))


def identify(docs: DataFrame, model: LanguageModel, margin: float = 0.6) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to documents with a ``text``.

    Texts that are NULL or hold no letter are ``und`` with score 0, and so is
    every text if the model knows no language. A text whose score is below
    ``margin`` is ambiguous. Other columns stay; those of these names are replaced.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def decoded(texts: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, share = [np.zeros(0, int)], [np.zeros(0)]
        for part in slices([(t or "").lower() for t in texts.to_pylist()]) if model.languages else ():
            words = word_table(part)
            owner, bucket = word_grams(words.words, SIZES, BITS)
            n = np.bincount(owner, minlength=len(words.words))
            per_word = np.stack([np.bincount(owner, column[bucket], len(words.words)) for column in model.evidence.T] + [n], 1)
            sums = sum_by_text(per_word[words.codes], words.starts)
            answers = sums[:, :-1] / np.maximum(1, sums[:, -1:])
            loss = np.einsum("tbl,b->tl", np.log1p(np.exp(-8 * answers[:, :, None] * model.codewords.T)), model.trust)
            close = np.exp(loss.min(1, keepdims=True) - loss)
            best.append(loss.argmin(1))
            share.append(1 / close.sum(1))
        best, share = np.concatenate(best), np.concatenate(share)
        if not model.languages:
            best, share, letters = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool)
        names = np.array([*model.languages, UNKNOWN], object)[np.where(letters, best, -1)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(letters, share, 0.0))], fields=list(kind))

    known = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    found = docs.select(*(F.col(f"`{c}`") for c in known), decoded("text").alias("_decoded"))
    return found.select(*(F.col(f"`{c}`") for c in known), F.col("_decoded.lang").alias("lang_pred"),
                        F.col("_decoded.score").alias("score"), (F.col("_decoded.score") < margin).alias("ambiguous"))
