"""Document fingerprints: the smallest hashes of a text's shingles.

The ``SIZE`` smallest hashes of all distinct shingles are a random sample of them that is the same
for equal texts. The sketch of a union is the smallest hashes of both sketches, so sketches of parts
merge to the sketch of the whole. They estimate how many distinct shingles texts have and share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_analytics.llm.words import shingle_hashes, texts, word_hashes

SHINGLE_WORDS = 5
SIZE = 128
#: Groups whose sketches a task merges before it passes them on.
HELD_GROUPS = 10_000


def smallest(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct hashes, in order."""
    return np.unique(hashes)[:size]


def sketch(text: bytes, size: int = SIZE) -> np.ndarray:
    """The sketch of a UTF-8 text; words are separated by ASCII white space, and case counts not for A-Z."""
    return smallest(shingle_hashes(word_hashes(text.lower().split()), SHINGLE_WORDS), size)


def distinct_count(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2**64)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of all shingles of two texts that both have; 1 for two texts without words."""
    both = smallest(np.concatenate([a, b]), size)
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True)).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    if not len(a):
        return 1.0
    union = distinct_count(smallest(np.concatenate([a, b]), size), size)
    return min(1.0, resemblance(a, b, size) * union / distinct_count(a, size))


def printed(a: np.ndarray) -> str:
    """A sketch as text: its hashes' big-endian bytes in Base64."""
    return base64.b64encode(a.astype(">u8").tobytes()).decode()


def read(text: str | None) -> np.ndarray:
    """The sketch that :func:`printed` wrote; NULL is the sketch of no text."""
    return np.frombuffer(base64.b64decode(text or ""), ">u8").astype(np.uint64)


def compare(rows: DataFrame, text_col: str, other_cols: list[str]) -> DataFrame:
    """``rows`` with each text column replaced by its fingerprint, and how alike the first and the others are.

    Adds ``shingles``, the estimated number of distinct shingles of the first text, and for each
    other column c ``c_resemblance`` and ``c_containment`` (of the first text in c). NULL is an
    empty text. Rows are taken each for itself; an empty table gives an empty result.
    """
    text_cols = [text_col, *other_cols]
    kept = [c for c in rows.columns if c not in text_cols]
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(c, T.StringType()) for c in text_cols] + [T.StructField("shingles", T.DoubleType())])
    for c in other_cols:
        schema = schema.add(f"{c}_resemblance", "double").add(f"{c}_containment", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[sketch(t) for t in texts(batch.column(len(kept) + i))] for i in range(len(text_cols))]
            columns = batch.columns[: len(kept)] + [pa.array(map(printed, f), pa.string()) for f in found]
            columns.append(pa.array(map(distinct_count, found[0]), pa.float64()))
            for other in found[1:]:
                columns += [pa.array(map(measure, found[0], other), pa.float64()) for measure in (resemblance, containment)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.select(*kept, *text_cols).mapInArrow(run, schema)


def merged(docs: DataFrame, group_col: str, text_col: str = "text") -> DataFrame:
    """(group, fingerprint, shingles): the sketch of all texts of each group, NULL being a group too.

    Tasks merge what they read first, so a large group costs one sketch for each task.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, np.ndarray] = {}

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(map(printed, held.values()), pa.string())], names=["group", "fingerprint"])

        for batch in batches:
            for group, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                new = sketch(text)
                held[group] = smallest(np.concatenate([held[group], new])) if group in held else new
            if len(held) > HELD_GROUPS:
                yield flushed()
                held.clear()
        yield flushed()

    def whole(parts: pa.Table) -> pa.Table:
        total = smallest(np.concatenate([read(t) for t in parts["fingerprint"].to_pylist()]))
        return pa.table({"group": parts["group"][:1], "fingerprint": [printed(total)], "shingles": [distinct_count(total)]})

    narrow = docs.select(F.col(group_col).cast("string").alias("group"), F.col(text_col).cast("string").alias("text"))
    parts = narrow.mapInArrow(partial, "group string, fingerprint string")
    return parts.groupBy("group").applyInArrow(whole, "group string, fingerprint string, shingles double").withColumnRenamed("group", group_col)
