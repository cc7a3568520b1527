"""Corpus operators against brute force, round trips and held-out rows, on small made-up texts."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orrery.llm import bpe, exact, language, packing, phrases, private, repeats, simhash, tokens, toxicity
from orrery.llm.linking import components
from orrery.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, fingerprint int, score string"
WORDS = "river stone cloud winter garden letter candle bridge forest window silver market".split()


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = _prose(1, 3000)
    passage = _prose(2, 60)
    return [(1, "a short text"), (2, "a short text"), (3, None), (4, ""), (5, long), (6, long + " end"), (7, _prose(3, 40) + passage),
            (8, passage + _prose(4, 40)), (8, passage + _prose(4, 40)), (9, "\n\t  "), (10, "é́ ß 漢字 🙂 it's  3.5%  \x1c x"), (None, "no id"),
            (11, "word " * 400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns named like results, repeated rows, an absent id, and empty, NULL and long texts."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty, texts):
    rows = {(r.doc_id, r.text_sha256): r for r in exact.copy_groups(docs, "max").collect()}
    for i, t in texts:
        same = [j for j, u in texts if (u or "") == (t or "")]
        r = rows[i, hashlib.sha256((t or "").encode()).hexdigest()]
        assert (r.keep_id, r.group_size) == (max((j for j in same if j is not None), default=None), len(same))
    kept = exact.drop_copies(docs).collect()
    assert len(kept) == len({t or "" for _, t in texts})
    assert {r.doc_id for r in kept} >= {1, 3, 5} and all(r.score == "x" for r in kept)
    assert exact.copy_groups(empty).count() == exact.drop_copies(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (102, 101)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {
        *((i, 1) for i in range(2, 61)), (101, 100), (102, 100)}


def test_linked_fingerprints(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(40)]
    for v in list(values):
        for bits in (1, 2, 3, 4, 5):
            values.append(v ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 3}
    got = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3)
    assert {(r.a, r.b) for r in got.collect()} == want


def test_near_duplicates(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == docs.count() and groups[6] == 5 and groups[2] == 1 and groups[4] == groups[9] == 3
    assert simhash.near_duplicates(empty).count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    """An id that stands on two texts, and rows without an id."""
    long, other = _prose(1, 3000), _prose(2, 3000)
    rows = [(1, long), (2, long + " end"), (2, "a text of its own"), (None, long + " fin"), (None, other), (None, other + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 3 and {(1, long), (2, "a text of its own")} < set(kept)
    assert any(i is None and t.startswith(other) for i, t in kept)


def test_phrase_fingerprints(docs):
    pair = docs.select("doc_id", "text", phrases.fingerprints(F.col("text"), F.concat("text", F.lit(" and more"))).alias("p"))
    rows = pair.select("*", phrases.likeness("p.text", "p.revised").alias("near")).collect()
    assert all(r.near > 0.9 for r in rows if r.doc_id in (5, 6)) and {r.p.text for r in rows if r.doc_id in (3, 4)} == {""}
    text = _prose(8, 300)
    ends = phrases.phrase_ends(text)
    seen = set()
    for a, b in zip([0, *ends], ends, strict=False):  # each phrase is new, and without its last character is not
        assert (text[a:b] not in seen or b == len(text)) and (b == a + 1 or text[a:b - 1] in seen)
        seen.add(text[a:b])
    assert phrases.phrase_ends(text + "xyz", ends[:100]) == phrases.phrase_ends(text + "xyz")


def test_fingerprints_of_revisions(spark):
    """A revised text has the fingerprint that it has on its own, also where it only goes on."""
    pairs = [("aa", "aab"), (_prose(5, 200), _prose(5, 200) + "s"), (_prose(5, 200), _prose(5, 150)), ("", "ab"), ("ab", ""), ("abab", "abba")]
    rows = spark.createDataFrame(pairs, "old string, new string").select(
        phrases.fingerprints(F.col("old"), F.col("new"))["revised"].alias("a"), phrases.fingerprints(F.col("new"))["text"].alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_suffix_array():
    draw = random.Random(3)
    for _ in range(300):
        text = [draw.randint(1, draw.choice((1, 2, 4))) for _ in range(draw.randrange(40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_passages_around_an_anchor():
    """Only pieces that can share a string are sorted, and their anchors count as one symbol each."""
    draw = random.Random(8)
    anchors = [draw.randbytes(8) for _ in range(3)]
    pieces = []
    for _ in range(150):
        place = draw.randrange(13)
        pieces.append((bytes(draw.choices(b"ab", (9, 1), k=place)) + draw.choice(anchors) + bytes(draw.choices(b"ab", (9, 1), k=draw.randrange(12 - place, 13))), place))
    pieces = [(p, at) for p, at in dict.fromkeys(pieces) if len(p) >= 20]
    strings = [[(p[i:i + 20], at - i) for i in range(min(at, len(p) - 20) + 1) if i + 20 >= at + 8] for p, at in pieces]
    held = Counter(string for own in strings for string in own)
    want = [[i for i in range(min(at, len(p) - 20) + 1) if i + 20 >= at + 8 and held[p[i:i + 20], at - i] > 1] for p, at in pieces]
    assert any(want) and not all(want)
    assert [found.tolist() for found in repeats.common_windows([p for p, _ in pieces], [at for _, at in pieces], 20, 8)] == want
    parts = [repeats.around(p, at, 20, 8, step=3) for p, at in pieces]
    shared = Counter(part for own in parts for part in own)
    left = [any(shared[part] > 1 for part in own) for own in parts]
    assert all(kept or not found for kept, found in zip(left, want, strict=True)) and not all(left)


def test_repeated_passages(docs, empty, texts):
    raw = [(t or "").encode() for _, t in texts]
    seen = {}
    for d, t in enumerate(raw):
        for i in range(len(t) - 199):
            seen.setdefault(t[i:i + 200], []).append((d, i))
    gone = [set() for _ in raw]
    for places in seen.values():
        for d, i in places if len(places) > 1 else ():
            gone[d].update(range(i, i + 200))
    want = sorted((str(i), bytes(b for k, b in enumerate(t) if k not in g)) for (i, _), t, g in zip(texts, raw, gone, strict=True))
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_language_and_toxicity(spark, docs, empty):
    """Two made-up languages, and one made-up insult in a third of the texts."""
    draw = random.Random(9)
    rows = []
    for i in range(300):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(draw.choice("kaeilm" if i % 2 else "toruns") for _ in range(6)) for _ in range(30)]
        rows.append((i, " ".join([*words, "grobnik"] if i % 3 == 0 else words), lang, int(i % 3 == 0)))
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    held = known.where("doc_id >= 200")
    model = language.fit(known.where("doc_id < 200"))
    assert language.identify(held, model).where("lang != lang_pred").count() == 0
    assert {r.lang_pred for r in language.identify(docs.where("doc_id in (3, 4, 9)"), model).collect()} == {"und"}
    weights = toxicity.fit(known.where("doc_id < 200"))
    assert toxicity.score(held, weights).where("(score >= 0.5) != (label = 1)").count() <= 5  # of 100
    assert toxicity.score(docs, weights).where("score is null").count() == 0
    nothing = known.limit(0)
    assert {r.score for r in language.identify(held, language.fit(nothing)).collect()} == {0.0}
    assert toxicity.score(empty, toxicity.fit(nothing)).count() == 0


def test_personal_data(spark):
    """All addresses and numbers here are made up."""
    text = "x a.b@c.example.org, @d.e 999.1.1.1 10.0.0.7\n4111 1111 1111 1111 and +1 (212) 555-0109\nphone (030) 555-0188 or 12 of 40"
    found = {text[a:b]: (private.KINDS[k], p) for a, k, b, p in private.find_spans([text, None, ""])[0]}
    assert found["a.b@c.example.org"] == ("email", True) and found["10.0.0.7"] == ("ip", True)
    assert found["4111 1111 1111 1111"] == ("card", True) and found["+1 (212) 555-0109"] == ("phone", True)
    assert found["(030) 555-0188"] == ("phone", False) and len(found) == 5
    masked = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(private.redact(F.col("text")).alias("t")).collect()
    assert masked[0].t.endswith("phone [phone] or 12 of 40") and masked[1].t is None and masked[2].t == ""


def test_personal_data_without_digits_and_beside_patterns():
    """All addresses, numbers and passwords here are made up."""
    def found(text):
        return [(text[a:b], private.KINDS[k]) for a, k, b, _ in private.find_spans([text])[0]]

    assert found("Please write to susan at gmail dot com today") == [("susan at gmail dot com", "email")]
    assert found("ask\nb.lee (at) example.org about it\n") == [("b.lee (at) example.org", "email")]
    assert found('then password = "swordfish" was set') == [('"swordfish"', "secret")]
    assert found("call +1 (212) 555-0109, (030) 555-0188 today") == [("+1 (212) 555-0109", "phone"), ("(030) 555-0188", "phone")]
    assert found("mail x.y@example.org jo@localhost now") == [("x.y@example.org", "email"), ("jo@localhost", "email")]
    assert found("We met at the station. Your password is wrong, and the dot at the end is missing.") == []


def test_patterns_on_long_runs():
    """Made-up runs of a million digits, dots and signs are read in linear time."""
    digits = "7" * 1_000_000
    zeros = "0" * 5000
    assert private.pattern_spans(digits) == private.pattern_spans(digits + ".1.2") == []
    assert private.pattern_spans(f"{zeros}1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8") == [(0, 1, 5007), (5018, 1, 5025), (5026, 1, 5033)]
    for text in ("+1" + "(" * 1_000_000, "@" + "a" * 1_000_000, "1." * 500_000, "1 " * 500_000):
        private.find_spans([text])


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_round_trip(docs, texts):
    import tiktoken
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    coder = tiktoken.Encoding("own", pat_str=bpe.WORD, mergeable_ranks=bpe.merges(ranks).ranks, special_tokens={})
    rows = docs.select("text", bpe.encode(F.col("text"), ranks).alias("ids")).select("*", bpe.decode(F.col("ids"), ranks).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == coder.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "")


def test_bpe_round_trip_in_one_worker(docs):
    """Both steps run in the same Python worker, so a task needs only one merge table."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    coded = bpe.round_trip(docs, ranks)
    assert coded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    rows = sorted((str(r.doc_id), bytes(r.decoded).decode(), r.ids) for r in coded.collect())
    apart = docs.select("doc_id", "text", bpe.encode(F.col("text"), ranks).alias("ids")).collect()
    assert rows == sorted((str(r.doc_id), r.text or "", r.ids) for r in apart)


def test_encoders_match_their_libraries():
    """Gaps of every kind in made-up texts, and words of 100,000 letters."""
    import tiktoken
    from tokenizers import Tokenizer
    draw = random.Random(1)
    signs = "ab Z.,'\n\t\r  é́ßİ漢  \x1c\x85\x01!?3½²’\"()-_~`🙂‍́'s't"
    made = ["".join(draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(3000)] + ["", None, " \n\n\n  x", "aaa aaaa aaaaa"]
    long = ["a" * 100_000, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)), "ACGT" * 25_000]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_file(_vocabulary(name))
        ids, bounds = tokens.library_encoder(_vocabulary(name))(pa.array(made))
        for text, a, b in zip(made, bounds, bounds[1:], strict=False):
            assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    merges = bpe.merges(_vocabulary("byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("own", pat_str=bpe.WORD, mergeable_ranks=merges.ranks, special_tokens={})
    ids, bounds = merges.encode(pa.array(made + long))
    for text, a, b in zip(made + long, bounds, bounds[1:], strict=False):
        assert ids[a:b].tolist() == coder.encode_ordinary(text or "")


def test_encoders_forget_when_full():
    encoder = tokens.PieceEncoder(lambda new: [np.array([len(p)], "<u4").tobytes() for p in new], limit=1000)
    for i in range(50):
        ids, _ = encoder(pa.array([f"{i} ab", None, f"c{i}"]))
        assert ids.sum() == len(f"{i} abc{i}") and len(encoder.known) <= 8


def test_token_files(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(_vocabulary("word_bpe_49k.json"))
    tokens.write_tokens(docs, str(tmp_path / "t"), _vocabulary("word_bpe_49k.json"), 1)
    rows = sorted(tokens.read_tokens(spark, str(tmp_path / "t")).withColumn("crc", tokens.ids_crc32(F.col("ids"))).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: -1 if i is None else i)
    at = 0
    for r in rows:
        assert r.start == at and r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert any(i == r.doc_id and [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] == r.ids for i, t in texts)
        at += r.n_tokens


def test_packing(docs, empty):
    pieces = packing.cut(docs, _vocabulary("byte_bpe_50k.json"), size=64).cache()
    rows = packing.pack(pieces, size=64).collect()
    assert len(rows) == pieces.count() and all(len(r.ids) == 4 * r.length for r in rows)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(found)])]
        assert [o for o, _ in sorted(found)] == ends[:-1] and ends[-1] <= 64
    assert len(places) <= -(-sum(r.length for r in rows) // 64) + 2
    assert packing.pack(packing.cut(empty, _vocabulary("byte_bpe_50k.json"))).count() == 0


def test_packing_needs_no_more_sequences_than_plain_best_fit(spark, monkeypatch):
    """Several cells, whose leftovers are packed together."""
    monkeypatch.setattr(packing, "CELL", 300)
    draw = random.Random(4)
    length = [min(100, 1 + int(draw.expovariate(1 / 35))) for _ in range(2000)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(length)), "doc_id long, length long"), size=100).collect()
    filled = {}
    for r in rows:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    plain = packing.best_fit(list(range(2000)), length, [], 100)
    assert len(rows) == 2000 and max(filled.values()) <= 100 and len(filled) <= len(plain)
