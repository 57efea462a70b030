import random
from collections import Counter

import pytest

from civic_analytics.llm import repeated_text


def plain_removal(docs):
    """The definition, string by string."""
    raw = [(doc, (text or "").encode()) for doc, text in docs]
    strings = Counter(t[i : i + 200] for _, t in raw for i in range(len(t) - 199))
    rows = []
    for doc, text in raw:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - 199):
            if strings[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        rows.append((doc, len(text), sum(gone), bytes(gone).count(b"\1\0"), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)

    def prose(n):
        return "".join(rng.choices("etaoin shrdlué", k=n))

    passages = [prose(n) for n in (150, 199, 200, 201, 260, 700)]
    rows = [(i, prose(rng.randint(0, 300)) + rng.choice(passages) + prose(rng.randint(0, 300)) + rng.choice(passages)) for i in range(60)]
    rows += [(100, rows[0][1]), (100, rows[1][1]), (101, rows[0][1]), (101, rows[0][1]), (None, rows[2][1]), (None, prose(500))]
    rows += [(102, None), (103, ""), (104, "a" * 199), (105, "a" * 200), (106, "ab" * 400), (107, "\0" * 230 + "a" * 201), (108, "abc" * 70)]
    # one passage between two different texts in many documents, and texts that differ in one letter
    rows += [(200 + i, prose(130) + passages[0] + prose(130)) for i in range(40)]
    long = prose(900)
    return rows + [(300 + i, long[: 97 * i] + "#" + long[97 * i :]) for i in range(9)]


@pytest.mark.parametrize("block_entries", [20_000, 7])
def test_removed_bytes_equal_the_definition(spark, docs, block_entries):
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, spans string").repartition(5)
    found = repeated_text.without_repeats(table, block_entries=block_entries).collect()
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=str) == plain_removal(docs)


def test_equal_strings_share_their_trigger(docs):
    text = docs[5][1].encode()
    for shift in (1, 57, 211):
        moved = b"x" * shift + text
        places = []
        for t in (text, moved):
            first, last, trigger = repeated_text.phrases(t)
            places.append({s: int(m) for a, b, m in zip(first, last, trigger) for s in range(a, b + 1)})
        assert sorted(places[0]) == list(range(len(text) - 199))
        assert all(places[1][s + shift] == m + shift for s, m in places[0].items())


def test_empty_table_and_long_text(spark):
    long = "abcdefghij" * 30_000
    table = spark.createDataFrame([(1, long)], "doc_id long, text string")
    assert repeated_text.without_repeats(table.limit(0)).count() == 0
    assert [tuple(r)[:4] for r in repeated_text.without_repeats(table).collect()] == [(1, 300_000, 300_000, 1)]
