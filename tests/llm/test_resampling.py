import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from civic_analytics.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_resample(docs, target):
    """The definition, document by document."""
    in_docs, in_target = [b for _, t in docs for b in plain_buckets(t)[1]], [b for t in target for b in plain_buckets(t)[1]]
    s, t = ([counts[b] for b in range(10_000)] for counts in (Counter(in_docs), Counter(in_target)))
    gain = [math.floor(1000 * math.log((b + 1) * (len(in_docs) + 10_000) / ((a + 1) * (len(in_target) + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for doc, text in docs:
        words, buckets = plain_buckets(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows.append((doc, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: 5 * len(able) // 100])}
    return {r[:4] + (ranks.get(r[0]),) for r in rows}


@pytest.mark.parametrize("last_keys", [0, 10_000])
def test_draw_equals_the_definition(spark, last_keys):
    rng = random.Random(5)
    vocabulary = "Ärger street noise heat-pump 42 the a of water; leak É north".split()
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "noise " * 50_000), (-5, "[heat]_pump x" * 30)]
    target = ["water leak north of the street", None, "Noise, noise: heat"]
    found = resampling.resample(
        spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(7),
        spark.createDataFrame([(t,) for t in target], "text string"),
        last_keys=last_keys,
    )
    assert {(r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in found.collect()} == plain_resample(docs, target)


def test_every_key_is_found_among_ties_and_uneven_partitions(spark):
    rng = random.Random(3)
    keys = [(rng.randint(0, 4), rng.randint(0, 6)) for _ in range(60)] + [(2, 3)] * 40
    table = spark.createDataFrame(keys, "score long, id long").repartition(5, "score").checkpoint()
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    assert [resampling.nth_key(table, n, last_keys=0) for n in (1, 2, 30, 55, 99, 100)] == [ordered[n - 1] for n in (1, 2, 30, 55, 99, 100)]
    with pytest.raises(ValueError):
        resampling.nth_key(table, 101)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(7, text)] * 30 + [(None, text)] * 30, "doc_id long, text string")
    found = resampling.resample(docs, docs.limit(0)).collect()
    assert len(found) == 60 and [r["rank"] for r in found if r["rank"]] == [1]
    assert all(r["score"] is None and r["rank"] is None for r in found if r["doc_id"] is None)
    assert resampling.resample(docs.limit(0), docs).count() == 0
