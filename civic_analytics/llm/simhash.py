"""Near-duplicate documents by SimHash.

Fingerprints within a few bits of each other are found without comparing all pairs. Each
fingerprint is cut into segments, and the number of set bits per segment is its place on an integer
grid. Flipping one bit moves that place by one step, so the Manhattan distance of two places never
exceeds the number of differing bits: a range join on the grid misses no pair, and the exact bit
count of the joined pairs decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_analytics.llm.components import connected_components
from civic_analytics.llm.selection import free_name, keep_ids
from civic_analytics.llm.words import texts
from civic_analytics.sources.sinks import staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: 32 segments of 2 bits: each bit count fits the 2 bits that a grid cell's key gives it. So fine a grid
#: holds few unrelated fingerprints per cell, also with billions of them.
SEGMENTS, SEGMENT_BITS, KEY_BITS = 32, 2, 2
CENTRE, UP, DOWN = 0, 1, 2


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set when over half of the shingle hashes have it.

    A-Z are lower-cased, words are separated by ASCII white space, and repeated shingles count each
    time. A text with fewer words than a shingle is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[i : i + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of each row; the fingerprint's 64 bits are held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in texts(batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, fingerprint long")


def grid_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint's own grid cell and the cells one step up or down in a single segment."""
    shifts = np.arange(SEGMENTS, dtype=np.uint64)
    for batch in batches:
        prints = np.asarray(batch.column(0)).view(np.uint64)
        segments = (prints[:, None] >> (shifts * np.uint64(SEGMENT_BITS))) & np.uint64(2**SEGMENT_BITS - 1)
        counts = np.bitwise_count(segments).astype(np.uint64)
        centre = (counts << (shifts * np.uint64(KEY_BITS))).sum(axis=1, dtype=np.uint64)
        step = np.uint64(1) << (shifts * np.uint64(KEY_BITS))
        up, up_segment = np.nonzero(counts < SEGMENT_BITS)
        down, down_segment = np.nonzero(counts > 0)
        cells = np.concatenate([centre, centre[up] + step[up_segment], centre[down] - step[down_segment]])
        rows = np.concatenate([prints, prints[up], prints[down]])
        kinds = np.repeat(np.array([CENTRE, UP, DOWN], np.int8), [len(prints), len(up), len(down)])
        arrays = [pa.array(cells.view(np.int64)), pa.array(rows.view(np.int64)), pa.array(kinds)]
        yield pa.RecordBatch.from_arrays(arrays, names=["cell", "fingerprint", "kind"])


def close_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of different fingerprints with at most ``max_distance`` (0 to 2) differing bits.

    Two grid places at Manhattan distance one meet when one side takes a step; at distance two they
    meet half way, when both take one. So the range join is an equality join on cells, in which each
    fingerprint has at most 65 rows however many documents there are.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("the grid join covers distances of up to two bits")
    cells = distinct.select("fingerprint").mapInArrow(grid_cells, "cell long, fingerprint long, kind byte")
    left = cells.where(F.col("kind") != DOWN).select("cell", F.col("fingerprint").alias("a"), F.col("kind").alias("ka"))
    right = cells.select("cell", F.col("fingerprint").alias("b"), F.col("kind").alias("kb"))
    ka, kb = F.col("ka"), F.col("kb")
    same_kind = (ka == kb) & (F.col("a") < F.col("b"))
    stepped = ((ka == CENTRE) & (kb == UP)) | ((ka == UP) & (kb == DOWN))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return left.join(right, "cell").where((same_kind | stepped) & (F.col("a") != F.col("b")) & near).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(id, fingerprint, component_id) of each row of ``docs``.

    Fingerprints link at ``max_distance`` or fewer differing bits; the component id is the smallest
    id that links reach, the row's own included. NULL and empty texts have fingerprint zero and link
    like any other. Rows that repeat an id are returned as often as they occur. Rows without an id
    are left out, since nothing could name them. An empty table gives an empty result.
    """
    printed = staged(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words))
    distinct = staged(printed.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    linked = connected_components(close_pairs(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    placed = staged(linked.join(distinct, "fingerprint"))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(first, "component").select("fingerprint", "component_id")
    named = distinct.join(placed, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    # staged, so that the last join has a shuffle on both sides and can split a fingerprint that many documents share
    return printed.join(staged(named), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Columns stay as they are. Of rows equal in id and text one stays; rows without an id all stay.
    """
    groups = near_duplicates(docs, id_col, text_col)
    kept = keep_ids(docs, groups.where(F.col(id_col) == F.col("component_id")).select(id_col), id_col)
    copy = free_name(docs, "copy")
    kept = kept.withColumn(copy, F.row_number().over(Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(id_col))).where(F.col(copy) == 1).drop(copy)
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
