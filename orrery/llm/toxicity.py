"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the byte n-grams of its distinct words. Each is
scaled by its naive Bayes log-count ratio, the log of how much more often it
occurs in toxic than in clean texts, before a logistic regression weighs it.
N-grams that say nothing about the label so start near zero, and a few hundred
toxic examples suffice. Scores of whole texts are sums over their distinct
words, so a long clean text around one insult doesn't hide it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import about, slices, sum_by_text, word_grams, word_table

SIZES, BITS = (3, 4, 5, 6, 7, 8, 9), 18
FEATURES = 2048  # n-gram buckets that tell the labels apart best; the others weigh nothing


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(labelled: DataFrame, max_rows: int = 4000) -> np.ndarray:
    """Learn n-gram weights from columns ``doc_id``, ``text`` and ``label`` (1 toxic, 0 clean).

    The classifier is fitted on the driver, on about ``max_rows`` rows drawn by
    the hash of ``doc_id``; only their distinct words are fetched. Rows without
    a label are left out and a NULL text is empty. The last weight is the bias.
    Without examples of both labels, the score is the same for every text.
    """
    rows = about(labelled.where("label is not null"), "doc_id", max_rows).select(
        F.col("label").cast("double"),
        F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+")).alias("words"))
    table = rows.toArrow()
    label = table["label"].to_numpy()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    if not 0 < label.sum() < len(label):
        weights[-1] = -5.0 if not label.sum() else 5.0
        return weights
    words = word_table([" ".join(x) for x in table["words"].to_pylist()])
    text_of = np.repeat(np.arange(len(label)), np.diff(words.starts))

    def by_word(per_text: np.ndarray) -> np.ndarray:
        return np.bincount(words.codes, per_text[text_of], len(words.words))

    def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first in range(0, len(words.words), 20_000):  # the n-grams of all words at once would fill the driver
            owner, bucket = word_grams(words.words[first:first + 20_000], SIZES, BITS)
            yield owner + first, bucket

    in_toxic, in_clean = by_word(label), by_word(1 - label)
    toxic, clean = np.ones(1 << BITS), np.ones(1 << BITS)
    for owner, bucket in grams():
        toxic += np.bincount(bucket, in_toxic[owner], 1 << BITS)
        clean += np.bincount(bucket, in_clean[owner], 1 << BITS)
    ratio = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    telling = np.zeros(1 << BITS, bool)
    telling[np.argpartition(ratio**2 * (toxic + clean - 2), -FEATURES)[-FEATURES:]] = True
    owner, bucket = (np.concatenate(x) for x in zip(*((o[telling[b]], b[telling[b]]) for o, b in grams()), strict=True))
    ratio *= telling
    weight, bias = np.zeros(1 << BITS), -2.0
    mean, square = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for step in range(1, 121):  # Adam on the mean log loss
        per_word = np.bincount(owner, (ratio * weight)[bucket], len(words.words))
        error = _probability(bias + sum_by_text(per_word[words.codes], words.starts)) - label
        slope = np.append(ratio * np.bincount(bucket, by_word(error)[owner], 1 << BITS) / len(label) + 1e-4 * weight, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.02 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return np.append(ratio * weight, bias).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", to: str = "score") -> DataFrame:
    """Add the probability that a text is toxic, over the whole text.

    A NULL or empty text gets the score of no words at all. All other columns
    stay; one already named ``to`` is replaced.
    """
    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices([(t or "").lower() for t in texts.to_pylist()]):
            words = word_table(part)
            owner, bucket = word_grams(words.words, SIZES, BITS)
            per_word = np.bincount(owner, weights[:-1][bucket], len(words.words))
            text_of = np.repeat(np.arange(len(part)), np.diff(words.starts))
            n = max(1, len(words.words))
            once = np.unique(text_of * n + words.codes)  # a word counts once in each text
            sums = np.bincount(once // n, per_word[once % n] if len(once) else None, len(part))
            out.append(_probability(weights[-1] + sums))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return docs.withColumn(to, toxic(F.col(text)))
