"""Token ids of whole texts, and files that hold them.

Tokenizers with a pre-tokenization pattern never join characters across some gaps:
before the white space that precedes a word, and between an ASCII letter and the
punctuation after it. Texts are cut there, each new piece is encoded once in the life
of a worker, and the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BEFORE_WORD = r"\s[!-~\p{L}]"
AFTER_LETTER = r"([A-Za-z])([!-&(-/:-@\[-`{-~])"  # an apostrophe can belong to the letters
SLICE_BYTES = 4_000_000


def pieces(texts: pa.Array) -> pa.ListArray:
    """The pieces of each text, which make it up in order."""
    # A character that no text holds marks the cuts.
    held = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")[0].as_buffer().to_pybytes()
    mark = next(m for m in map(chr, (1, *range(0xE000, 0x110000))) if m.encode() not in held)
    marked = pc.replace_substring_regex(texts, pattern=BEFORE_WORD, replacement=mark + r"\0")
    return pc.split_pattern(pc.replace_substring_regex(marked, pattern=AFTER_LETTER, replacement=r"\1" + mark + r"\2"), pattern=mark)


class PieceEncoder:
    """Token ids of texts by an encoder of pieces, whose results are remembered up to ``limit`` bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 150_000_000) -> None:
        self.encode, self.limit, self.known, self.size = encode, limit, {}, 0

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = pieces(texts)
        coded = found.flatten().dictionary_encode()
        distinct, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if self.size > self.limit:
            self.known.clear()
            self.size = 0
        if new := [piece for piece in distinct if piece not in self.known]:
            self.known.update(zip(new, ids := self.encode(new), strict=True))
            self.size += sum(map(len, ids)) + 2 * sum(map(len, new)) + 200 * len(new)  # 200: the objects' own bytes
        ids = [self.known[piece] for piece in distinct]
        length = np.array([len(i) // 4 for i in ids], np.int64)
        first = np.cumsum(length) - length
        ends = np.append(0, np.cumsum(length[codes]))
        place = np.repeat(first[codes] - ends[:-1], length[codes]) + np.arange(ends[-1])
        return np.frombuffer(b"".join(ids), "<u4")[place], ends[found.offsets.to_numpy() - found.offsets[0].as_py()]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the place where each text begins, then the end. NULL is empty."""
        texts = texts.fill_null("")
        total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        ids, bounds, first = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)], 0
        while first < len(texts):
            before = total[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            part, ends = self._slice(texts.slice(first, stop - first))
            ids.append(part)
            bounds.append(ends[1:] + bounds[-1][-1])
            first = stop
        return np.concatenate(ids), np.concatenate(bounds)


@cache
def library_encoder(path: str) -> PieceEncoder:
    """An encoder for a file of the tokenizers library; special tokens' strings are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def singly(new: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]

    if tokenizer.normalizer is not None or not isinstance(tokenizer.decoder, ByteLevel):
        return PieceEncoder(singly)
    # Each character of a byte-level token is a byte of text.
    n_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        n_bytes[i] = len(token)

    def together(new: list[str]) -> list[bytes]:
        """Ids of pieces that can follow any other, encoded as one text and told apart by their bytes."""
        ids = np.array(tokenizer.encode_batch_fast(["".join(new)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(0, np.cumsum(n_bytes[ids]))
        wanted = np.cumsum([0] + [len(piece.encode()) for piece in new])
        places = np.searchsorted(ends, wanted)
        if ends[-1] != wanted[-1] or (ends[places] != wanted).any():
            return singly(new)
        raw, places = ids.tobytes(), (4 * places).tolist()
        return [raw[a:b] for a, b in pairwise(places)]

    def encode(new: list[str]) -> list[bytes]:
        apart = pc.match_substring_regex(pa.array(new, pa.string()), pattern=r"\A" + BEFORE_WORD).to_numpy(zero_copy_only=False)
        words = list(compress(new, apart))
        found = chain.from_iterable(together(words[i:i + 500]) for i in range(0, len(words), 500))
        others = iter(singly(list(compress(new, ~apart))))
        return [next(found if word else others) for word in apart.tolist()]
    return PieceEncoder(encode)


def ended(texts: pa.Array, tokenizer: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As an encoder's result, with ``end_id`` after the ids of each text."""
    ids, bounds = library_encoder(tokenizer)(texts)
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def token_bytes(text: Column, tokenizer: str, end_id: int) -> Column:
    """A text's token ids and then ``end_id``, as little-endian unsigned 32-bit numbers; NULL is an empty text."""
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        ids, bounds = ended(texts, tokenizer, end_id)
        return pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())
    return encoded(text)


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of an array of ids as little-endian unsigned 32-bit numbers."""
    @F.arrow_udf("long")
    def checked(arrays: pa.Array) -> pa.Array:
        values, bounds = np.asarray(arrays.values, "<i4"), arrays.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds, bounds[1:], strict=False)], pa.int64())
    return checked(ids)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write each document's ids to ORC files in ascending ``doc_id`` order.

    Columns are ``doc_id``, ``before`` (ids of earlier documents in the same file),
    ``n_tokens`` and ``ids``, which end in ``end_id``. ORC run-length encodes the
    integers, keeps minima and maxima of every 1,000 rows, and a Bloom filter of
    ``doc_id``, so a reader of some documents skips most stripes. NULL is an empty text.
    Rows without an id come first; repeated ids stay together.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids, bounds = ended(part["text"], tokenizer, end_id)
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "before": bounds[:-1] + before, "n_tokens": np.diff(bounds).astype(np.int32),
                    "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.view(np.int32)))})
                before += int(bounds[-1])

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (rows.mapInArrow(encoded, "doc_id long, before long, n_tokens int, ids array<int>")
     .write.option("maxRecordsPerFile", 0)  # a partition is one file, which `before` relies on
     .option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 1000).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids in all documents before each.

    Only the totals of files, one row for each, are sorted and broadcast; ids aren't shuffled.
    """
    rows = (spark.read.schema("doc_id long, before long, n_tokens int, ids array<int>").orc(path)
            .withColumn("file", F.col("_metadata.file_path")))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy(F.col("first").asc_nulls_first(), "file")) - F.col("total")
    return (rows.join(F.broadcast(files.select("file", earlier.alias("earlier"))), "file")
            .select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids"))
