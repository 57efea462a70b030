"""Ranked full-text search for a set of queries, over all documents in one pass.

Each task turns the documents it reads into blocks of postings: for every term that the queries use,
the documents of the block that hold it. A block is searched for each query in two ways that share
the work. The short lists are read term by term and their scores summed up per document. These sums
then stand as one more list, with a known highest value, beside the long lists. All are read document
by document, and whatever cannot reach the best results found so far is skipped. Each task returns
its best results per query, and the best of these are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_analytics.llm.words import plain_words, texts
from civic_analytics.sources.sinks import staged

TOP = 10
#: Queries are searched together until they have this many terms; what a task holds of them stays small.
QUERY_TERMS = 500_000
#: A block ends at this many documents or at this many words.
BLOCK_DOCUMENTS, BLOCK_WORDS = 65_536, 4_000_000
#: The shortest lists of a query count as short until they hold this share of the block's documents.
SHORT_SHARE = 0.25
#: Documents that are looked at together.
WINDOW = 8_192

INDEX = "ids binary, lengths binary, with_terms long, words long, terms array<int>, sizes array<int>, docs binary, counts binary"


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, term) for each different term of a query; queries that share an id are one query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(plain_words(t))) for t in texts(batch.column(1))]
            rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array([t for held in terms for t in held], pa.binary())], names=["item", "term"])

    narrow = queries.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("item"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, f"item {narrow.schema['item'].dataType.simpleString()}, term binary").distinct()


def _indexed(vocabulary: dict[bytes, int]):
    """Turns documents (id, text) into blocks of postings of the vocabulary's terms."""

    def block(ids: list[int], found: list[np.ndarray], lengths: list[int]) -> pa.RecordBatch:
        docs = np.repeat(np.arange(len(ids)), [len(f) for f in found])
        keys, counts = np.unique(np.concatenate(found) * len(ids) + docs, return_counts=True)
        terms, sizes = np.unique(keys // len(ids), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([np.array(ids, np.int64).tobytes()]),
                pa.array([np.array(lengths, np.int64).tobytes()]),
                pa.array([int(np.count_nonzero(lengths))]),
                pa.array([sum(lengths)]),
                pa.array([terms.astype(np.int32)]),
                pa.array([sizes.astype(np.int32)]),
                pa.array([(keys % len(ids)).astype(np.int32).tobytes()]),
                pa.array([counts.astype(np.int32).tobytes()]),
            ],
            names=["ids", "lengths", "with_terms", "words", "terms", "sizes", "docs", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, lengths, held = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                words = plain_words(text)
                codes = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                ids.append(doc)
                found.append(codes[codes >= 0])
                lengths.append(len(words))
                held += len(words)
                if len(ids) == BLOCK_DOCUMENTS or held >= BLOCK_WORDS:
                    yield block(ids, found, lengths)
                    ids, found, lengths, held = [], [], [], 0
        if ids:
            yield block(ids, found, lengths)

    return run


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


class Block:
    """One block's postings with the score that each adds to its document."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, words: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.docs, counts = np.frombuffer(row["docs"], np.int32), np.frombuffer(row["counts"], np.int32).astype(np.int64)
        # texts of average length count as 100, and 90 % of the difference in length counts
        norm = 10 + (90 * np.frombuffer(row["lengths"], np.int64) * documents) // max(1, words)
        terms, sizes = np.array(row["terms"], np.int64), np.array(row["sizes"], np.int64)
        self.adds = np.repeat(weights[terms], sizes) * ((1_000_000_000 * counts) // (1000 * counts + 8 * norm[self.docs]))
        ends = np.cumsum(sizes)
        starts = ends - sizes
        highest = np.maximum.reduceat(self.adds, starts) if len(starts) else starts
        self.lists = dict(zip(terms.tolist(), zip(starts.tolist(), ends.tolist(), highest.tolist())))
        self.sums = np.zeros(len(self.ids), np.int64)

    def search(self, terms: list[int], best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids of a query's leading documents), with this block's documents considered too."""
        lists = sorted((self.lists[t] for t in terms if t in self.lists), key=lambda x: x[1] - x[0])
        if not lists:
            return best
        # term at a time: sum up the short lists
        room, short = SHORT_SHARE * len(self.ids), []
        while lists and lists[0][1] - lists[0][0] <= room:
            start, end, _ = lists.pop(0)
            room -= end - start
            self.sums[self.docs[start:end]] += self.adds[start:end]
            short.append(self.docs[start:end])
        cursors = [(high, self.docs[start:end], self.adds[start:end]) for start, end, high in lists]
        limit = int(best[0][-1]) if len(best[0]) == top else 1
        if short:
            touched = np.unique(np.concatenate(short))
            sums = self.sums[touched]
            self.sums[touched] = 0
            cursors.append((int(sums.max()), touched, sums))
            if len(sums) >= top:
                # a sum is a document's lowest possible score
                limit = max(limit, int(np.partition(sums, -top)[-top]))
        # document at a time: only lists that together can reach the limit name candidates
        cursors.sort(key=lambda x: x[0])
        below = np.cumsum([0] + [c[0] for c in cursors]).tolist()
        for first in range(0, len(self.ids), WINDOW):
            named = next((i for i in range(len(cursors)) if below[i + 1] >= limit), None)
            if named is None:
                break
            window = np.zeros(min(WINDOW, len(self.ids) - first), np.int64)
            for _, docs, adds in cursors[named:]:
                low, high = np.searchsorted(docs, (first, first + WINDOW))
                window[docs[low:high] - first] += adds[low:high]
            candidates = np.flatnonzero(window)
            scores = window[candidates]
            for i in range(named - 1, -1, -1):
                reaching = scores + below[i + 1] >= limit
                candidates, scores = candidates[reaching], scores[reaching]
                if not len(candidates):
                    break
                _, docs, adds = cursors[i]
                at = np.minimum(np.searchsorted(docs, candidates + first), len(docs) - 1)
                scores = scores + np.where(docs[at] == candidates + first, adds[at], 0)
            reaching = scores >= limit
            if reaching.any():
                best = _best(np.concatenate([best[0], scores[reaching]]), np.concatenate([best[1], self.ids[candidates[reaching] + first]]), top)
                if len(best[0]) == top:
                    limit = max(limit, int(best[0][-1]))
        return best


def _search_together(docs: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """(item, doc_id, score): each task's best results for the queries of ``terms``, a bounded number of rows."""
    held = terms.toArrow()
    vocabulary = {t: i for i, t in enumerate(sorted(set(held["term"].to_pylist())))}
    wanted: dict = {}
    for item, term in zip(held["item"].to_pylist(), held["term"].to_pylist()):
        wanted.setdefault(item, []).append(vocabulary[term])
    item_type = held.schema.field("item").type
    index = staged(docs.mapInArrow(_indexed(vocabulary), INDEX))
    size = index.agg(F.sum("with_terms").alias("documents"), F.sum("words").alias("words")).first()
    documents, words = size["documents"] or 0, size["words"] or 0
    in_documents = np.zeros(len(vocabulary), np.int64)
    lists = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list"))
    for row in lists.groupBy("list.terms").agg(F.sum("list.sizes").alias("n")).collect():
        in_documents[row["terms"]] = row["n"]
    weights = np.floor(1000 * np.log((2.0 * documents + 2) / (2.0 * in_documents + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((wanted, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        best = dict.fromkeys(wanted, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch.slice(row, 1).to_pylist()[0], weights, documents, words)
                for item, terms in wanted.items():
                    best[item] = block.search(terms, best[item], top)
        items = [item for item, (scores, _) in best.items() for _ in scores]
        if items:
            scores, ids = (np.concatenate([found[i] for found in best.values()]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(items, item_type), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])

    return index.mapInArrow(run, f"item {terms.schema['item'].dataType.simpleString()}, doc_id long, score long")


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    terms_together: int = QUERY_TERMS,
) -> DataFrame:
    """(query id, rank, doc id, score): the ``top`` documents with a score above 0 for each query.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A rare term
    weighs more, repeats in a document add less and less, and long documents count less. Equal scores
    rank by the smaller document id. NULL and empty texts have no terms and are neither found nor find
    anything. Queries that share an id are one query. Documents that repeat an id are ranked each on
    its own. Rows without an id, of either table, are left out. Empty tables give an empty result.
    """
    terms = staged(query_terms(queries, query_id_col, query_text_col))
    narrow = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rounds = max(1, -(-terms.count() // terms_together))
    found = None
    for number in range(rounds):
        part = _search_together(narrow, terms.where(F.pmod(F.xxhash64("item"), F.lit(rounds)) == number), top)
        found = part if found is None else found.unionByName(part)
    order = [F.desc("score"), F.col("doc_id")]
    # many tasks may answer one query, so their results meet in groups first
    for group in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return found.select(F.col("item").alias(query_id_col), "rank", F.col("doc_id").alias(id_col), "score")
