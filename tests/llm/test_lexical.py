"""Ranked search against scoring every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

from orrery.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _ranked(docs, queries, limit):
    """Score every document for every query with plain Python integers."""
    counted = [(i, Counter(_terms(text))) for i, text in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in sorted({(item, text or "") for item, text in queries}):
        scores = []
        for i, c, n in counted:
            m = 50 + 50 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(_terms(text)) if t in c)
            scores += [(-score, i is None, i)] if score > 0 else []
        out += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:limit])]
    return sorted(out, key=lambda r: r[:2])


def _found(spark, docs, queries, limit):
    rows = lexical.search(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(4),
                          spark.createDataFrame(queries, "item_id long, text string"), limit)
    return sorted((tuple(r) for r in rows.collect()), key=lambda r: r[:2])


def test_search_matches_scoring_everything(spark, monkeypatch):
    draw = random.Random(9)
    words = [f"Word{i}" for i in range(300)] + ["É", "漢字", "x-y", "a\x00b", "it's", "{z}", "ß9"]
    docs = [(i, " ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=draw.choice([0, 1, 5, 60, 400])))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)] + [(None, docs[5][1]), (3, docs[3][1]), (2000, None), (2001, " .,- "), (2002, "word1 " * 30000)]
    queries = [(q, " ".join(draw.sample(words, 6))) for q in range(25)] + [(100, docs[5][1]), (101, None), (102, "?!"), (103, "unheard"), (100, docs[5][1])]
    want = _ranked(docs, queries, 20)
    assert len(want) > 300 and _found(spark, docs, queries, 20) == want
    monkeypatch.setattr(lexical, "QUERIES", 5)
    assert _found(spark, docs, queries, 20) == want


def test_bounds_skip_documents(monkeypatch):
    """Documents whose bound is below the threshold aren't scored."""
    best = lexical.Best(2)
    term, impact, starts = lexical.np.zeros(1000, int), lexical.np.arange(1000), lexical.np.arange(1001)
    added = []
    monkeypatch.setattr(best, "add", lambda score, doc, add=best.add: (added.extend(doc), add(score, doc)))
    lexical._rescore(best, lexical.np.array([True]), impact * 1.0, lexical.np.arange(1000), starts, term, impact)
    assert best.score.tolist() == [999, 998] and len(added) < 10


def test_nothing_to_search(spark):
    assert _found(spark, [], [(1, "a")], 5) == _found(spark, [(1, "a")], [], 5) == _found(spark, [(1, None)], [(1, "a")], 5) == []
