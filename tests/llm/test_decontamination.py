import random

import numpy as np

from civic_analytics.llm import decontamination as d

ITEM = "which seven rivers meet below the old bridge and carry boats to the northern sea each spring"
FILLER = "unrelated words stand here for a while so that nothing else can match at all today"


def test_tiles_are_the_longest_free_matches():
    item = np.arange(1, 21, dtype=np.uint64)
    text = np.concatenate([item[10:20], [np.uint64(99)], item[:9], [np.uint64(98)], item[3:8]])
    assert d.tiled(item, text) == [(10, 0, 10), (0, 11, 9)]
    assert d.tiled(item, item[:4]) == []
    repeated = np.array([5] * 12, np.uint64)
    assert sum(t[2] for t in d.tiled(repeated, repeated[:7])) == 7
    assert d.tiled(item, np.zeros(0, np.uint64)) == []


def test_running_hashes_depend_on_the_words_alone():
    words = np.array([7, 8, 9, 1, 7, 8, 9], np.uint64)
    hashes = d.running_hashes(words, 3)
    assert len(hashes) == 5 and hashes[0] == hashes[4] and len(set(hashes.tolist())) == 4


def test_whole_reordered_and_partial_passages(spark):
    words = ITEM.split()
    reordered = " ".join(words[9:] + ["then"] + words[:9])
    docs = [
        (1, f"{FILLER} {ITEM.upper()}! {FILLER}"),
        (2, f"{FILLER} {reordered} {FILLER}"),
        (3, f"{FILLER} {' '.join(words[:6])} {FILLER}"),
        (4, FILLER),
        (5, None),
        (6, ""),
        (7, (FILLER + " ") * 4000 + ITEM),
        (1, f"{FILLER} {ITEM.upper()}! {FILLER}"),
        (None, ITEM),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(10, ITEM), (11, ITEM), (12, "too short"), (13, None), (None, FILLER), (10, ITEM)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["tiles"], round(r["coverage"], 2)) for r in d.contaminated(docs, items).collect()}
    assert found == {(doc, item, tiles, 1.0) for doc, tiles in ((1, 1), (2, 2), (7, 1)) for item in (10, 11)}
    kept = d.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "4", "5", "6", "None"]
    assert d.contaminated(docs, items.limit(0)).count() == 0 and d.contaminated(docs.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "哪一条河流从旧桥下流过，并在每年春天把船只带到北方的大海？"
    items = [(1, chinese), (2, "Who wrote Hamlet ?"), (3, "แม่น้ำสายใดไหลผ่านสะพานเก่า"), (4, "too short")]
    docs = [(i, f"{FILLER} {text} {FILLER}") for i, text in items]
    docs += [(5, "他说：" + chinese[:20] + "。" + chinese[20:]), (6, "who wrote it? Hamlet did"), (7, "Who wrote Hamlet"), (8, chinese[:9])]
    found = d.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 2), (3, 3), (5, 1), (7, 2)}


def test_pairs_equal_a_scan_of_all_pairs(spark):
    """Every text is tiled against every item, without seeds."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(3, 30)))) for i in range(25)]
    docs = []
    for i in range(120):
        words = rng.choice(items)[1].split()
        cut = rng.randint(0, len(words))
        kept = words[cut:] + rng.choices(vocabulary, k=rng.randint(0, 4)) + words[: max(0, cut - rng.randint(0, 9))]
        docs.append((i, " ".join(rng.choices(vocabulary, k=20) + kept + rng.choices(vocabulary, k=20))))
    expected = set()
    for doc, text in docs:
        for item, wanted in items:
            own, other = (d.word_hashes(d.tokens(t.encode())) for t in (wanted, text))
            if sum(t[2] for t in d.tiled(own, other, min(5, len(own)))) >= 0.6 * len(own):
                expected.add((doc, item))
    found = d.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert len(expected) > 50 and {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
