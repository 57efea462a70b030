"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a test item when matching passages cover enough of the item's words,
in whatever order they stand. Three steps find these documents:

1. A scan of the documents keeps only runs of words whose shingles may occur in the benchmark. It
   asks a bit map of fixed size, whatever the size of the benchmark.
2. A join on the shingles' hashes gives the pairs of document and item that share a seed.
3. Greedy tiling of each pair marks the longest common passage that is still free, again and again,
   and finds each by Karp-Rabin hashes. The marked share of the item decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.llm.selection import drop_ids
from civic_analytics.llm.words import MULTIPLIER, shingle_hashes, texts, word_hashes
from civic_analytics.sources.sinks import staged

SEED_WORDS = 5
#: Shorter items are found in ordinary text by chance.
SHORTEST_ITEM = 3
MIN_COVERAGE = 0.6
#: The bit map has 2 ** MAP_BITS bits (8 MB).
MAP_BITS = 26
#: ASCII characters other than letters and digits become spaces.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


#: Scripts that put no spaces between words (Thai to Khmer, kana, Han and its extensions), and their punctuation.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WIDE_SIGNS = re.compile("[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def tokens(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text without case and punctuation; in scripts without spaces each character is one."""
    decoded = text.decode("utf-8", "replace").lower()
    if not decoded.isascii() and UNSPACED.search(decoded):
        decoded = UNSPACED.sub(r" \g<0> ", WIDE_SIGNS.sub(" ", decoded))
    return decoded.encode().translate(PLAIN).split()


def running_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``length`` words, from one running sum."""
    powers = np.full(len(words) + 1, MULTIPLIER)
    powers[0] = 1
    inverse = np.full(len(words) + 1, np.uint64(pow(int(MULTIPLIER), -1, 1 << 64)))
    inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1], dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * np.cumprod(inverse)[: len(words) - length + 1]


def tiled(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in item, start in text, length) of matches that don't overlap.

    ``item`` and ``text`` are word hashes. The longest free match is marked first; of equal ones the
    first in the item, then in the text. Matches have at least ``least`` words.
    """
    free_item, free_text, tiles = np.ones(len(item), bool), np.ones(len(text), bool), []

    def windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the windows in which no word is marked, and where these start."""
        marked = np.concatenate([[0], np.cumsum(~free)])
        starts = np.flatnonzero(marked[length:] == marked[:-length])
        return running_hashes(words, length)[starts], starts

    length = min(len(item), len(text))
    while length >= least:
        low, high = least - 1, length
        while low < high:  # whoever shares a passage shares its parts, so halving finds the longest
            middle = (low + high + 1) // 2
            if np.isin(windows(item, free_item, middle)[0], windows(text, free_text, middle)[0]).any():
                low = middle
            else:
                high = middle - 1
        length = low
        if length < least:
            break
        places: dict[int, list[int]] = {}
        for value, start in zip(*(x.tolist() for x in windows(text, free_text, length))):
            places.setdefault(value, []).append(start)
        for value, i in zip(*(x.tolist() for x in windows(item, free_item, length))):
            for j in places.get(value, ()) if free_item[i : i + length].all() else ():
                if free_text[j : j + length].all() and np.array_equal(item[i : i + length], text[j : j + length]):
                    free_item[i : i + length] = free_text[j : j + length] = False
                    tiles.append((i, j, length))
                    break
        length -= 1
    return tiles


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - MAP_BITS)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, seed, size) for each shingle of an item; items shorter than a seed are one shingle of their own size."""
    for batch in batches:
        ids, seeds, sizes = [], [], []
        for item, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            words = tokens(text)
            if len(words) >= SHORTEST_ITEM:
                found = np.unique(shingle_hashes(word_hashes(words), SEED_WORDS)).view(np.int64).tolist()
                ids += [item] * len(found)
                seeds += found
                sizes += [min(SEED_WORDS, len(words))] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(seeds, pa.int64()), pa.array(sizes, pa.int32())], names=["item_id", "seed", "size"])


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """A map of 2 ** MAP_BITS bits with the slots of all seeds set; at most that many bits reach the driver."""
    slot = F.shiftrightunsigned("seed", 64 - MAP_BITS)
    words = seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(seed, {64 - MAP_BITS}) & 63))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[np.asarray(words["word"])] = np.asarray(words["bits"])
    return bits.view(np.uint8)


def shared_runs(docs: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """(doc_id, words, seeds): the runs of words in ``docs`` (doc_id, text) whose shingles of these sizes hit the bit map."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs, seeds = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                hashes = word_hashes(tokens(text))
                for size in sizes:
                    found = shingle_hashes(hashes, size) if len(hashes) >= size else hashes[:0]
                    slots = _slots(found)
                    hits = np.flatnonzero(shared.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
                    for part in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else ():
                        ids.append(doc)
                        runs.append(hashes[part[0] : part[-1] + size].view(np.int64))
                        seeds.append(found[part].view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(runs, longs), pa.array(seeds, longs)], names=["doc_id", "words", "seeds"])

    return docs.mapInArrow(run, "doc_id long, words array<long>, seeds array<long>")


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, runs, item, text in zip(*(batch.column(i).to_pylist() for i in range(3)), texts(batch.column(3))):
            words = word_hashes(tokens(text))
            # a word of its own between two runs keeps passages from reaching over the gap
            gap = np.zeros(1, np.uint64)
            parts = [x for r in runs for x in (np.array(r, np.int64).view(np.uint64), gap)]
            tiles = tiled(words, np.concatenate(parts), min(SEED_WORDS, len(words)))
            rows.append({"doc_id": doc, "item_id": item, "tiles": len(tiles), "coverage": sum(t[2] for t in tiles) / len(words)})
        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("tiles", pa.int32()), ("coverage", pa.float64())])
        yield pa.RecordBatch.from_pylist(rows, schema)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """(doc_id, item_id, tiles, coverage) of each document and test item that it gives away.

    ``benchmark`` has the columns item_id and text. ``coverage`` is the share of the item's words in
    matching passages of ``SEED_WORDS`` words or more, and ``tiles`` is the number of passages. A
    shorter item must be there as a whole. Where a script has no spaces, characters count as words.

    Empty and NULL texts match nothing, and neither do items of fewer than ``SHORTEST_ITEM`` words,
    which ordinary text contains by chance. Rows without an id are left out. Rows that repeat an id
    count as one document or item. Equal items are reported each under its own id.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id IS NOT NULL")
    items = items.groupBy("text").agg(F.min("item_id").alias("item_id"), F.collect_set("item_id").alias("equal_items")).where("text IS NOT NULL")
    seeds = staged(items.select("item_id", "text").mapInArrow(_item_seeds, "item_id long, seed long, size int").distinct())
    sizes = sorted(r["size"] for r in seeds.select("size").distinct().collect())
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id IS NOT NULL")
    runs = staged(shared_runs(narrow, _bit_map(seeds), sizes))
    pairs = runs.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "item_id").distinct()
    passages = runs.groupBy("doc_id").agg(F.collect_list("words").alias("runs"))
    candidates = pairs.join(passages, "doc_id").join(items.select("item_id", "text"), "item_id").select("doc_id", "runs", "item_id", "text")
    # few bytes but much work: without a fixed number of tasks these pairs would be merged into one
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = candidates.repartition(tasks, "doc_id", "item_id")
    found = candidates.mapInArrow(_covered, "doc_id long, item_id long, tiles int, coverage double").where(F.col("coverage") >= min_coverage)
    equal = items.select("item_id", F.explode("equal_items").alias("each"))
    return found.join(equal, "item_id").select(F.col("doc_id").alias(id_col), F.col("each").alias("item_id"), "tiles", "coverage").distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that give no test item away, columns unchanged; rows without an id stay."""
    return drop_ids(docs, contaminated(docs, benchmark, id_col).select(id_col).distinct(), id_col)
