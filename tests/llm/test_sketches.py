import numpy as np

from civic_analytics.llm import sketches


def words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def shingles(text):
    own = text.lower().split()
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_estimates_are_near_the_exact_values(spark):
    pairs = [(words(0, 3000), words(1000, 4000)), (words(0, 5000), words(0, 500)), (words(0, 60), words(20, 70)), (words(0, 900), words(0, 900).upper()), ("", None), (None, "one"), ("a b", "a b"), (words(0, 40_000), words(0, 39_000))]
    rows = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pairs)] + [(0, *pairs[0], "x")], "doc_id long, text string, other string, shingles_ string")
    found = sketches.compare(rows, "text", ["other"]).collect()
    assert len(found) == len(pairs) + 1
    for r in found:
        a, b = (shingles(t or "") for t in pairs[r["doc_id"]])
        assert abs(r["other_resemblance"] - (len(a & b) / len(a | b) if a | b else 1)) < 0.15
        assert abs(r["other_containment"] - (len(a & b) / len(a) if a else 1)) < 0.25
        assert abs(r["shingles"] - len(a)) <= 0.3 * len(a)
        assert (r["text"] == r["other"]) == (a == b)
    assert sketches.compare(rows.limit(0), "text", ["other"]).count() == 0


def test_merged_sketches_equal_the_sketch_of_the_whole(spark):
    texts = [words(i, i + 50) for i in range(0, 2000, 40)]
    rows = [("a" if i % 2 else None, t) for i, t in enumerate(texts)] + [("a", None), ("b", "")]
    found = {r["source"]: r["fingerprint"] for r in sketches.merged(spark.createDataFrame(rows, "source string, text string").repartition(6), "source").collect()}
    for group, own in (("a", texts[1::2]), (None, texts[::2]), ("b", [])):
        whole = sketches.smallest(np.concatenate([np.zeros(0, np.uint64), *(sketches.sketch(t.encode()) for t in own)]))
        assert found[group] == sketches.printed(whole)
        assert (sketches.read(found[group]) == whole).all()
