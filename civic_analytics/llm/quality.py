"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over symbols (UTF-16 code units), so it needs
no word list and works for any language. All trusted text is counted; joins of the count tables,
dealt out by n-gram, give each seen n-gram its probability and each context its back-off weight. The
result is cut into shards of bounded size. Each shard is sent to the tasks that read the documents
and adds up its part of every document's log probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_analytics.llm.selection import drop_ids, keep_ids
from civic_analytics.llm.words import texts
from civic_analytics.sources.sinks import staged

ORDER = 4
SYMBOL_BITS = 16
#: Rows of one shard of the model: about 80 MB in the driver and in each task.
SHARD_ROWS = 4_000_000
#: Symbols handled at once in a task.
BLOCK_SYMBOLS = 1 << 20
#: A document counts as this many symbols of average text more than it has: short texts prove little.
PRIOR_SYMBOLS = 100
#: The threshold lies this many times the distance from the median to the upper quantile above it.
UPPER_QUANTILE, SPREAD = 0.9, 4.0
#: Trusted texts are dealt into so many parts; each part is scored by a model of the others.
FOLDS = 2
#: The model of all parts.
WHOLE = -1
#: The distance between a language's quantiles counts as if so many documents with the usual distance were added.
PRIOR_DOCUMENTS = 20


def symbol_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The texts of a batch's second column, some at a time.

    Yields the n-gram that ends at each symbol (NUL stands before a text's start), the number of
    symbols of each text, and the row of the first text.
    """
    start = b"\0" * (2 * (ORDER - 1))
    parts, sizes, first, held = [], [], 0, 0
    for row, text in enumerate(texts(batch.column(1))):
        units = text.decode("utf-8", "replace").encode("utf-16-le")
        parts += [start, units]
        sizes.append(len(units) // 2)
        held += sizes[-1] + ORDER - 1
        if held >= BLOCK_SYMBOLS or row == batch.num_rows - 1:
            lengths = np.array(sizes)
            units = np.frombuffer(b"".join(parts), "<u2").astype(np.uint64)
            grams = units.copy()
            for i in range(1, ORDER):
                grams[i:] |= units[:-i] << np.uint64(SYMBOL_BITS * i)
            starts = np.cumsum(lengths + ORDER - 1) - lengths - (ORDER - 1)
            real = np.ones(len(units), bool)
            for i in range(ORDER - 1):
                real[starts + i] = False
            yield grams[real], lengths, first
            parts, sizes, first, held = [], [], row + 1, 0


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(fold, gram, n): how often each n-gram of the highest order occurs in the texts of a block, by their fold."""
    for batch in batches:
        for fold in pc.unique(batch.column(0)):
            for grams, _, _ in symbol_blocks(batch.filter(pc.equal(batch.column(0), fold))):
                if len(grams):
                    codes, seen = pd.factorize(grams)
                    folds = pa.array(np.full(len(seen), fold.as_py(), np.int32))
                    yield pa.RecordBatch.from_arrays([folds, pa.array(seen.view(np.int64)), pa.array(np.bincount(codes))], names=["fold", "gram", "n"])


def _last(gram: str, symbols: int) -> Column:
    """The last ``symbols`` symbols of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << SYMBOL_BITS * symbols) - 1))


def _discounted(counts: DataFrame) -> DataFrame:
    """(model, gram, n) with ``own``, the discounted share of the context's count, and ``backoff``, the share it frees."""
    discount = F.lit(None).cast("double")
    # one row per model
    for row in counts.groupBy("model").agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)]).collect():
        n1, n2, n3, n4 = (max(1, row[f"n{i}"]) for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        d1, d2, d3 = (min(i - 0.05, max(0.05, i - (i + 1) * y * b / a)) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        discount = F.when(F.col("model") == row["model"], F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)).otherwise(discount)
    counts = counts.withColumn("context", F.shiftrightunsigned("gram", SYMBOL_BITS))
    of_context = counts.groupBy("model", "context").agg(F.sum("n").alias("total"), F.sum(discount).alias("freed"))
    return counts.join(of_context, ["model", "context"]).select(
        "model", "gram", "context", ((F.col("n") - discount) / F.col("total")).alias("own"), (F.col("freed") / F.col("total")).alias("backoff")
    )


def fold_of(text: Column) -> Column:
    """The fold of a text. Equal texts share one, so no model of the other folds has seen a copy."""
    return F.pmod(F.xxhash64(text), F.lit(FOLDS)).cast("int")


def gram_counts(trusted: DataFrame, text_col: str = "text") -> DataFrame:
    """(fold, gram, n): the n-grams of the highest order in all texts of ``trusted``, counted by fold."""
    text = F.col(text_col).cast("string")
    rows = trusted.select(fold_of(text).alias("fold"), text.alias("text"))
    return staged(rows.mapInArrow(counted, "fold int, gram long, n long").groupBy("fold", "gram").agg(F.sum("n").alias("n")))


def train(trusted: DataFrame, text_col: str = "text") -> DataFrame:
    """The models of the texts of ``trusted``, as :func:`models_of` gives them."""
    return models_of(gram_counts(trusted, text_col))


def models_of(counts: DataFrame) -> DataFrame:
    """The models of counted n-grams (fold, gram, n): (model, size, gram, log_p, log_backoff).

    Model ``WHOLE`` knows all texts, model k all but those of fold k. They are trained together, so
    their number adds no join. Rows with ``log_p`` hold an n-gram's probability after its own context,
    rows with ``log_backoff`` the weight that a context leaves to the next shorter one. The lower
    orders count in how many different contexts an n-gram occurs. Without any text there are no rows.
    """
    knows = F.explode(F.filter(F.array(*map(F.lit, range(WHOLE, FOLDS))), lambda model: model != F.col("fold")))
    orders = {ORDER: staged(counts.select(knows.alias("model"), "gram", "n").groupBy("model", "gram").agg(F.sum("n").alias("n")))}
    for size in range(ORDER - 1, 0, -1):
        orders[size] = orders[size + 1].groupBy("model", _last("gram", size).alias("gram")).agg(F.count("*").alias("n"))
    models, shorter = None, None
    for size in range(1, ORDER + 1):
        shares = _discounted(orders[size])
        if shorter is None:
            full = shares.withColumn("p", F.col("own") + F.col("backoff") / (1 << SYMBOL_BITS))
        else:
            lower = shorter.select("model", F.col("gram").alias("suffix"), F.col("p").alias("lower"))
            full = shares.withColumn("suffix", _last("gram", size - 1)).join(lower, ["model", "suffix"]).withColumn("p", F.col("own") + F.col("backoff") * F.col("lower"))
        full = shorter = staged(full.select("model", "gram", "context", "backoff", "p"))
        none = F.lit(None).cast("double")
        rows = full.select("model", F.lit(size).alias("size"), "gram", F.log("p").alias("log_p"), none.alias("log_backoff"))
        contexts = full.groupBy("model", "context").agg(F.log(F.max("backoff")).alias("log_backoff"))
        rows = rows.unionByName(contexts.select("model", F.lit(size - 1).alias("size"), F.col("context").alias("gram"), none.alias("log_p"), "log_backoff"))
        models = rows if models is None else models.unionByName(rows)
    return models


class Shard:
    """The part of one model whose n-grams have a given remainder in their last symbol but one.

    For one position of a text, all probabilities and back-off weights lie in the same shard.
    """

    def __init__(self, rows: pa.Table):
        self.tables = {}
        size, gram = np.asarray(rows["size"]), np.asarray(rows["gram"]).view(np.uint64)
        for column in ("log_p", "log_backoff"):
            values = np.asarray(rows[column].to_numpy(), np.float64)
            for n in range(ORDER + 1):
                chosen = np.flatnonzero((size == n) & ~np.isnan(values))
                chosen = chosen[np.argsort(gram[chosen])]
                self.tables[column, n] = gram[chosen], values[chosen].astype(np.float32)

    def find(self, column: str, size: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.tables[column, size]
        if not len(keys):
            return np.zeros(len(grams), bool), np.zeros(len(grams), np.float32)
        grams = grams & np.uint64((1 << SYMBOL_BITS * size) - 1)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return keys[at] == grams, values[at]

    def log_p(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last symbol: the longest seen n-gram's, less the back-off on the way."""
        result = np.zeros(len(grams))
        left = np.arange(len(grams))
        for size in range(ORDER, 0, -1):
            seen, values = self.find("log_p", size, grams[left])
            result[left[seen]] += values[seen]
            left = left[~seen]
            known, values = self.find("log_backoff", size - 1, grams[left] >> np.uint64(SYMBOL_BITS))
            result[left[known]] += values[known]
        result[left] -= SYMBOL_BITS * np.log(2)
        return result


class Shards:
    """The same part of every model."""

    def __init__(self, rows: pa.Table, number: int, shards: int):
        self.number, self.shards = number, shards
        self.models = {model: Shard(rows.filter(pc.equal(rows["model"], model))) for model in range(WHOLE, FOLDS)}

    def of_texts(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's number of symbols and its log probability by the whole model and by that without its fold, as far as this part decides them."""
        symbols, total, unseen = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
        folds = np.asarray(batch.column(2))
        for grams, lengths, first in symbol_blocks(batch):
            if not len(grams):
                continue
            codes, seen = pd.factorize(grams)
            before_last = (seen >> np.uint64(SYMBOL_BITS)) & np.uint64(2**SYMBOL_BITS - 1)
            mine = before_last % np.uint64(self.shards) == self.number
            ends, rows = np.cumsum(lengths), slice(first, first + len(lengths))

            def of_each(values: np.ndarray, codes=codes, ends=ends, lengths=lengths) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(values[codes])])
                return sums[ends] - sums[ends - lengths]

            symbols[rows] = of_each(mine)
            for model, shard in self.models.items():
                found = of_each(np.where(mine, shard.log_p(seen), 0))
                if model == WHOLE:
                    total[rows] = found
                else:
                    unseen[rows] = np.where(folds[rows] == model, found, unseen[rows])
        return symbols, total, unseen


def log_probabilities(docs: DataFrame, models: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(id, symbols, log_p, unseen_log_p) per id: its texts' length in symbols and their log probability.

    ``unseen_log_p`` comes from the model that no text of the same fold was trained into.
    """
    context = docs.sparkSession.sparkContext
    models = staged(models)
    shards = max(1, -(-models.count() // shard_rows))
    before_last = F.when(F.col("log_p").isNotNull(), F.shiftrightunsigned("gram", SYMBOL_BITS)).otherwise(F.col("gram")).bitwiseAND(F.lit(2**SYMBOL_BITS - 1))
    text = F.col(text_col).cast("string")
    narrow = docs.select(F.col(id_col).alias("id"), text.alias("text"), fold_of(text).alias("fold"))
    parts = None
    for number in range(shards):
        own = (before_last % shards == number) | (F.col("size") <= 1) & F.col("log_p").isNotNull() | (F.col("size") == 0)
        shard = context.broadcast(Shards(models.where(own).toArrow(), number, shards))

        def run(batches: Iterator[pa.RecordBatch], shard=shard) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arrays = [batch.column(0), *map(pa.array, shard.value.of_texts(batch))]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "symbols", "log_p", "unseen_log_p"])

        part = narrow.mapInArrow(run, f"id {narrow.schema['id'].dataType.simpleString()}, symbols long, log_p double, unseen_log_p double")
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("symbols", "log_p", "unseen_log_p")])


def classify(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(id, lang, perplexity, threshold, accepted) per document.

    ``trusted_ids`` has, in its first column, the ids of the documents that the model learns from.
    A language's threshold comes from two quantiles of its trusted documents' cross-entropy: as far
    above the median as ``SPREAD`` times the distance from there to the ``UPPER_QUANTILE``. Each
    trusted document counts with its score under a model that has not seen it, since new documents
    are as strange to the model. The fewer trusted documents a language has, the more its distance
    is drawn to the usual one within languages. A language (or NULL) without trusted documents takes
    the threshold of all trusted documents.

    Empty and NULL texts have no perplexity and are rejected: there is nothing to learn from. Rows
    that repeat an id are scored together and give one row; rows without an id give none. With no
    trusted documents nothing can be judged, and every document with text is accepted.
    """
    trusted_ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("id")).where("id IS NOT NULL").distinct()
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("id IS NOT NULL")
    scored = log_probabilities(named, train(keep_ids(named, trusted_ids, "id")), "id")
    languages = named.groupBy("id").agg(F.min("lang").alias("lang"))
    scored = staged(scored.join(languages, "id"))
    base = scored.join(trusted_ids, "id").where("symbols > 0")
    base = staged(base.select("id", "lang", "symbols", F.col("unseen_log_p").alias("log_p")))
    average = base.agg(-F.sum("log_p") / F.sum("symbols")).first()[0]
    entropy = (-F.col("log_p") + PRIOR_SYMBOLS * F.lit(average)) / (F.col("symbols") + PRIOR_SYMBOLS)
    quantiles = F.percentile_approx(entropy, [0.5, UPPER_QUANTILE], 10_000)
    overall = base.agg(quantiles[0] + SPREAD * (quantiles[1] - quantiles[0])).first()[0]
    # one row per language code, so small enough to broadcast for any corpus
    by_language = base.where("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("n"), quantiles[0].alias("median"), (quantiles[1] - quantiles[0]).alias("distance"))
    usual = base.join(F.broadcast(by_language), "lang").agg(F.percentile_approx(entropy - F.col("median"), UPPER_QUANTILE, 10_000)).first()[0]
    distance = (F.col("n") * F.col("distance") + PRIOR_DOCUMENTS * F.lit(usual)) / (F.col("n") + PRIOR_DOCUMENTS)
    by_language = by_language.select("lang", (F.col("median") + SPREAD * distance).alias("own_limit"))
    judged = scored.join(F.broadcast(by_language), "lang", "left").withColumns({"entropy": entropy, "limit": F.coalesce("own_limit", F.lit(overall))})
    accepted = (F.col("symbols") > 0) & F.coalesce(F.col("entropy") <= F.col("limit"), F.lit(True))
    perplexity = F.when(F.col("symbols") > 0, F.exp(-F.col("log_p") / F.col("symbols")))
    return judged.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), perplexity.alias("perplexity"), F.exp("limit").alias("threshold"), accepted.alias("accepted"))


def keep_accepted(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that :func:`classify` accepts, columns unchanged; rows without an id stay."""
    verdicts = classify(docs, trusted_ids, id_col)
    return drop_ids(docs, verdicts.where("NOT accepted").select(id_col), id_col)
