import math
from collections import Counter

import pytest

from civic_analytics.llm import quality

# All texts, also the damaged ones, are made up for the test.
GOOD = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog met on the road", "the road to the mill was long"]


def plain_model(texts, order=quality.ORDER):
    """Interpolated modified Kneser-Ney by its formulas: a function of context and symbol."""
    full = Counter(("\0" * (order - 1) + t)[i : i + order] for t in texts for i in range(len(t)))
    counts = {order: full}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])

    def discounts(table):
        n = [max(1, sum(c == i for c in table.values())) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [min(i - 0.05, max(0.05, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3)]

    steps = {size: discounts(table) for size, table in counts.items()}

    def p(context, symbol, size=order):
        if size == 0:
            return 2.0**-16
        context = context[-(size - 1) :] if size > 1 else ""
        seen = {g: c for g, c in counts[size].items() if g[:-1] == context}
        shorter = p(context[1:], symbol, size - 1)
        if not seen:
            return shorter
        d = lambda c: steps[size][min(c, 3) - 1]
        own = seen.get(context + symbol, 0)
        return ((own - d(own) if own else 0) + sum(map(d, seen.values())) * shorter) / sum(seen.values())

    return lambda text: sum(math.log(p(("\0" * 3 + text)[i : i + 3], text[i])) for i in range(len(text)))


@pytest.mark.parametrize("shard_rows", [quality.SHARD_ROWS, 40])
def test_log_probabilities_follow_the_formulas(spark, shard_rows):
    model = quality.train(spark.createDataFrame([(t,) for t in GOOD] + [(None,), ("",)], "text string"))
    texts = ["the cat met the dog", "zzz 😀", "", None, GOOD[0], "the " * 3000]
    found = quality.log_probabilities(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), model, shard_rows=shard_rows)
    expected = plain_model(GOOD)
    for row in found.collect():
        text = (texts[row["id"]] or "").encode("utf-16-le", "surrogatepass")
        units = "".join(chr(int.from_bytes(text[i : i + 2], "little")) for i in range(0, len(text), 2))
        assert row["symbols"] == len(units)
        if len(units) < 100:
            assert row["log_p"] == pytest.approx(expected(units), rel=1e-5)


def test_junk_is_rejected_and_clean_text_stays(spark):
    clean = [f"{a} and {b} then {a}" for a in GOOD for b in GOOD] * 3
    rows = [(i, t, "en", "x") for i, t in enumerate(clean)]
    rows += [(1000, "THE!! CAT!! SAT!! ON!! THE!! MAT!! " * 5, "en", "x"), (1001, None, "en", "x"), (1002, "", None, "x"), (1003, GOOD[0], None, "x"), (None, GOOD[1], "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, accepted string")
    trusted = spark.createDataFrame([(i,) for i in range(40)] + [(1,), (None,), (77777,)], "doc_id long")
    verdicts = {r["doc_id"]: r["accepted"] for r in quality.classify(docs, trusted).collect()}
    assert {i for i in verdicts if not verdicts[i]} == {1000, 1001, 1002}
    kept = quality.keep_accepted(docs, trusted)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3


def test_without_trusted_documents_all_text_is_accepted(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (2, None, "en")], "doc_id long, text string, lang string")
    nobody = spark.createDataFrame([], "doc_id long")
    assert {r["doc_id"]: r["accepted"] for r in quality.classify(docs, nobody).collect()} == {1: True, 2: False}
    assert quality.classify(docs.limit(0), nobody).count() == 0


def test_clean_text_of_a_language_with_one_trusted_document_stays(spark):
    spanish = ["el gato duerme en la casa", "la casa del perro es grande", "un camino largo lleva al molino", "el perro come en el camino"]
    rows = [(i, f"{a} and {b} then {c}", "en") for i, (a, b, c) in enumerate((a, b, c) for a in GOOD for b in GOOD for c in GOOD)]
    rows += [(100 + i, f"{a} y {b}", "es") for i, (a, b) in enumerate((a, b) for a in spanish for b in spanish)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 64, 2)] + [(100,)], "doc_id long")
    assert quality.classify(docs, trusted).where("NOT accepted").count() == 0
