"""Drawing documents that resemble a target text, by importance resampling.

Every run of one to three words falls into one of a fixed number of buckets. How much more common a
bucket is in the target texts than in the corpus is its gain, and a document's weight is the sum of
its buckets' gains. With a random term added to each weight, the documents with the highest scores
are a draw without replacement that favours likely ones.

The score of the last document drawn is found without a sort: in each round every partition names
the median of the keys it has left, and the median of these, weighted by the partitions' remaining
keys, splits all keys so that at least about a quarter of them can be discarded. Only the documents
drawn are then sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_analytics.llm.words import plain_words, texts
from civic_analytics.sources.sinks import staged

LONGEST_RUN = 3
BUCKETS = 10_000
SEED = 42
PERCENT, MIN_WORDS = 5, 20
#: When no more keys than this are left, the driver sorts them instead of another round.
LAST_KEYS = 10_000


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of 1 to ``LONGEST_RUN`` words, joined by single spaces."""
    spaced = [b" " + w for w in words]
    codes = list(map(crc32, words))
    found = [codes]
    for size in range(1, LONGEST_RUN):
        # a checksum goes on from that of the run one word shorter
        codes = list(map(crc32, spaced[size:], codes))
        found.append(codes)
    return np.fromiter((c for part in found for c in part), np.int64, sum(map(len, found))) % BUCKETS


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                counts += np.bincount(feature_buckets(plain_words(text)), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share of the target to that of the corpus."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * in_corpus / ((s + 1.0) * in_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weights(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(id, n_words, n_features, weight) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((3, batch.num_rows), np.int64)
            for row, text in enumerate(texts(batch.column(1))):
                words = plain_words(text)
                buckets = feature_buckets(words)
                found[:, row] = len(words), len(buckets), gains[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], names=["id", "n_words", "n_features", "weight"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, n_words long, n_features long, weight long")


def random_term(id_column: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on nothing but the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_column.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _around(pivot: tuple[int, int]):
    """(side, n, score, id) per partition: its keys before (0), at (1) and after (2) the pivot, and each side's median."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.array([np.asarray(b.column(0)), np.asarray(b.column(1))]) for b in batches]
        scores, ids = np.concatenate([np.zeros((2, 0), np.int64), *held], axis=1)
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        before = (scores > pivot[0]) | (scores == pivot[0]) & (ids < pivot[1])
        at = (scores == pivot[0]) & (ids == pivot[1])
        start, rows = 0, []
        for side, n in enumerate((before.sum(), at.sum(), len(ids) - before.sum() - at.sum())):
            if n:
                middle = start + (n - 1) // 2
                rows.append((side, int(n), int(scores[middle]), int(ids[middle])))
            start += n
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["side", "n", "score", "id"])

    return run


def _before(key: tuple[int, int]) -> Column:
    """Whether a row comes before ``key`` in the order of falling scores, then rising ids."""
    return (F.col("score") > key[0]) | ((F.col("score") == key[0]) & (F.col("id") < key[1]))


def _at(key: tuple[int, int]) -> Column:
    return (F.col("score") == key[0]) & (F.col("id") == key[1])


def nth_key(keys: DataFrame, n: int, last_keys: int = LAST_KEYS) -> tuple[int, int]:
    """The ``n``-th (score, id) of ``keys``, from 1, by falling score and then rising id.

    ``keys`` is read once a round, so it should be a stored table. Each partition must fit a task.
    """
    pivot, left = (2**63 - 1, -(2**63)), keys
    side, total = 2, None
    while True:
        medians = left.mapInArrow(_around(pivot), "side long, n long, score long, id long").collect()
        sizes = [sum(m["n"] for m in medians if m["side"] == s) for s in range(3)]
        if total is None and not 1 <= n <= sum(sizes):
            raise ValueError(f"there is no key number {n} among {sum(sizes)}")
        if sizes[0] < n <= sizes[0] + sizes[1]:
            return pivot
        if n <= sizes[0]:
            side, left = 0, left.where(_before(pivot))
        else:
            side, n, left = 2, n - sizes[0] - sizes[1], left.where(~_before(pivot) & ~_at(pivot))
        total = sizes[side]
        if total <= last_keys:
            rest = sorted((-r["score"], r["id"]) for r in left.select("score", "id").collect())
            return -rest[n - 1][0], rest[n - 1][1]
        half = 0
        for median in sorted((m for m in medians if m["side"] == side), key=lambda m: (-m["score"], m["id"])):
            half += median["n"]
            if 2 * half >= total:
                pivot = median["score"], median["id"]
                break


def ranked(drawn: DataFrame) -> DataFrame:
    """``drawn`` with ``rank`` from 1 by falling score and rising id, numbered where the sort left the rows."""
    ordered = staged(drawn.orderBy(F.desc("score"), "id").withColumn("at", F.spark_partition_id()))
    # one row per partition
    sizes = sorted(ordered.groupBy("at").agg(F.count("*").alias("n")).collect())
    starts, start = [], 0
    for at, n in sizes:
        starts.append((at, start))
        start += n
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    starts = drawn.sparkSession.createDataFrame(starts, "at int, before long")
    return ordered.withColumn("place", place).join(F.broadcast(starts), "at").withColumn("rank", F.col("before") + F.col("place") + 1).drop("at", "before", "place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    last_keys: int = LAST_KEYS,
) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) of each row of ``docs``; ``rank`` is NULL unless the row is drawn.

    Of the N rows with an id and at least ``min_words`` words, ``percent`` in a hundred are drawn,
    rounded down. Equal scores go to the smaller id. NULL and empty texts have no features and weight
    zero. Rows that repeat an id are scored and drawn each on its own. Rows without an id are returned
    without score and are never drawn. Empty tables, of documents or of target texts, are allowed.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    scored = staged(weights(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + random_term(F.col("id"), seed)))
    eligible = F.col("id").isNotNull() & (F.col("n_words") >= min_words)
    wanted = percent * scored.where(eligible).count() // 100
    if wanted:
        last = nth_key(scored.where(eligible).select("score", "id"), wanted, last_keys)
        drawn = F.coalesce(eligible & (_before(last) | _at(last)), F.lit(False))
        # rows equal to the last one in id and score may exceed the number wanted
        places = ranked(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
        result = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).unionByName(places)
    else:
        result = scored.withColumn("rank", F.lit(None).cast("long"))
    return result.withColumnRenamed("id", id_col)
