import numpy as np
import pytest
import xxhash

from civic_analytics.llm import simhash
from civic_analytics.llm.components import connected_components

WORDS = "a river runs past the old mill and over seven stones into the quiet lake below".split()


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of at most two bits, by comparing all pairs."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and component[j] < component[i]:
                    component[i], changed = component[j], True
    return component


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(spark):
    base = " ".join(WORDS * 30)
    texts = [base, base, base + " end", base.upper(), "one", "ONE", "one two", None, "", " \t ", "é È", base.replace("mill", "hill", 1)]
    texts += [" ".join(WORDS[i:] + WORDS[:i]) for i in range(6)] + ["x" * 300_000, "word " * 50_000]
    rows = [(100 - i, t, "kept", 7) for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    groups = plain_components(prints)
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {(i, prints[i], groups[i]) for i in prints}
    assert len(found) == len(rows)


def test_grid_join_finds_every_close_pair(spark):
    rng = np.random.default_rng(1)
    prints = {0, 2**64 - 1}
    for value in rng.integers(0, 2**63, 60).tolist():
        prints.add(value)
        for _ in range(4):
            near = value
            for bit in rng.choice(64, rng.integers(1, 4), replace=False).tolist():
                near ^= 1 << bit
            prints.add(near)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    found = simhash.close_pairs(spark.createDataFrame(signed, "fingerprint long")).collect()
    expected = {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 2}
    assert {frozenset((r["a"] % 2**64, r["b"] % 2**64)) for r in found} == expected


def test_different_texts_with_one_id_both_stay(spark):
    docs = spark.createDataFrame([(4, "first text of the clashing id"), (4, "quite another text stands here too"), (4, "first text of the clashing id")], "doc_id long, text string")
    assert simhash.drop_near_duplicates(docs).count() == 2


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "same text here now", "x"), (3, "same text here now", "y"), (3, "same text here now", "y"), (None, "same text here now", "z"), (9, "another text of its own", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, [docs.collect()[i] for i in (1, 3, 4)]))
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


CHAIN = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]


@pytest.mark.parametrize("edges, expected", [([(1, 1)], {}), (CHAIN, dict.fromkeys(range(41), 0) | dict.fromkeys((90, 95, 100), 90))])
def test_components_take_the_smallest_node(spark, edges, expected):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == expected
