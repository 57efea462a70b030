import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civic_analytics.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a  b", "a \n b", "\n x y\n", "  lead", "trail  ", "a\u00a0 b", "x\u2003\u2003y", "don't it's 12 3", "a\n\nb c", "<|endoftext|> a b<|endoftext|>", "tab\t\tb", "日本語 です", "😀 é"]


def test_token_ids_equal_the_tokenizers_library():
    with open(VOCABULARY, encoding="utf-8") as f:
        own, plain = packing.TokenIds(f.read()), Tokenizer.from_file(VOCABULARY)
    for text in ODD:
        assert list(own.of_text(text.encode())) == plain.encode(text, add_special_tokens=False).ids, text


def test_best_fit_takes_the_fullest_bin_with_room():
    assert packing.best_fit(np.array([3, 6, 7, 4]), 10).tolist() == [0, 1, 0, 1]
    assert packing.best_fit(np.array([10, 10]), 10).tolist() == [0, 1]


@pytest.mark.parametrize("capacity", [16, 1024])
def test_sequences_are_gapless_and_hold_every_token(spark, capacity):
    texts = [*ODD, None, "word " * 3000, *(f"number {i} " * (i % 9) for i in range(300))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, "", "x")], "doc_id long, text string, piece string").repartition(5)
    rows = packing.pack(docs, VOCABULARY, capacity=capacity).collect()
    plain = Tokenizer.from_file(VOCABULARY)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    assert len(by_doc.pop(0)) == 2
    for i, text in list(enumerate(texts))[1:]:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        for number, r in enumerate(sorted(by_doc[i], key=lambda r: r["piece"])):
            own = np.array(ids[start : start + r["length"]], "<u4").tobytes()
            assert (r["piece"], r["start"], r["ids_crc32"]) == (number, start, zlib.crc32(own))
            assert number == 0 or r["length"] == capacity
            start += r["length"]
        assert start == len(ids)
    total = 0
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= capacity
        total += end
    assert len(by_sequence) <= -(-total // capacity) * 1.02 + 1


@pytest.mark.parametrize("lengths, tasks, most", [([20] * 40, 40, 1), ([600] * 400 + [400] * 400, 8, 400)])
def test_pieces_of_different_tasks_meet(spark, lengths, tasks, most):
    """Each text is as many tokens as asked for, the end mark included."""
    docs = spark.createDataFrame([(i, " the" * (n - 1)) for i, n in enumerate(lengths)], "doc_id long, text string")
    rows = packing.pack(docs.repartitionByRange(tasks, "doc_id"), VOCABULARY)
    assert rows.agg(F.sum("length")).first()[0] == sum(lengths)
    assert rows.select("sequence_id").distinct().count() == most


def test_an_empty_table_has_no_sequences(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
