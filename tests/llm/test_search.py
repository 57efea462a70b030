import math
import random
import re
from collections import Counter

import pytest

from civic_analytics.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, queries, top=10):
    """The definition, document by document."""
    held = [(doc, Counter(w.translate(LOWER) for w in TERM.findall(text or ""))) for doc, text in docs if doc is not None]
    documents, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(w.translate(LOWER) for w in TERM.findall(text or ""))
    rows = set()
    for item, terms in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in terms}
        scored = []
        for doc, c in held:
            m = 100 - 90 + 90 * c.total() * documents // max(1, words)
            scored.append((-sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c), doc))
        rows |= {(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:top]) if s}
    return rows


@pytest.fixture
def tables():
    rng = random.Random(11)
    common, rare = "the of Noise a street in".split(), [f"w{i}é" for i in range(300)]
    docs = [(i * 3 % 701, " ".join(rng.choices(common, k=rng.randint(0, 30)) + rng.choices(rare, k=rng.randint(0, 12)))) for i in range(700)]
    docs += [(2000 + i, "the same words again w1é") for i in range(15)] + [(3000, None), (3001, ""), (None, "w1é"), (3002, "noise-" * 60_000)]
    queries = [(i, " ".join(rng.choices(common, k=rng.randint(0, 5)) + rng.choices(rare, k=rng.randint(0, 6)))) for i in range(25)]
    return docs, queries + [(50, None), (51, "nowhere"), (52, "THE the of"), (53, "w1é"), (53, "w2é street")]


@pytest.mark.parametrize("tasks, together", [(1, 500_000), (7, 40)])
def test_results_equal_the_definition(spark, tables, tasks, together):
    docs, queries = tables
    docs_df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(tasks)
    found = search.search(docs_df, spark.createDataFrame(queries, "item_id int, text string"), terms_together=together).collect()
    assert {tuple(r) for r in found} == plain_search(docs, queries)
    assert len(found) == len({tuple(r) for r in found})


def test_blocks_are_skipped_without_losing_results(tables, monkeypatch):
    """Searching block after block, in small windows, equals scoring all documents at once."""
    monkeypatch.setattr(search, "WINDOW", 16)
    docs, queries = tables
    docs = [d for d in docs if d[0] is not None]
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, q in queries for t in search.plain_words((q or "").encode())}))}
    batch = search.pa.RecordBatch.from_pylist([{"id": d, "text": t} for d, t in docs])
    (whole,) = search._indexed(vocabulary)(iter([batch]))
    parts = [b for i in range(0, len(docs), 90) for b in search._indexed(vocabulary)(iter([batch.slice(i, 90)]))]
    weights = search.np.arange(len(vocabulary)) % 7
    nothing = (search.np.zeros(0, int), search.np.zeros(0, int))
    for _, text in queries:
        terms = [vocabulary[t] for t in set(search.plain_words((text or "").encode()))]
        expected = search.Block(whole.to_pylist()[0], weights, 700, 9000).search(terms, nothing, 700)
        best = nothing
        for part in parts:
            best = search.Block(part.to_pylist()[0], weights, 700, 9000).search(terms, best, 10)
        assert [x[:10].tolist() for x in expected] == [x.tolist() for x in best]


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), queries).count() == search.search(docs, queries.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search.search(docs, queries).collect()] == [(1, 1, 1)]
