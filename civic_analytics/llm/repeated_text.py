"""Removing text that repeats anywhere in a corpus, byte for byte.

A byte goes when a string of ``MATCH`` bytes that covers it also starts somewhere else. All such
strings are found by prefix-free parsing. A rolling hash picks triggers: every start of a string
belongs to the lowest hash among the next ``SPAN`` positions, and neighbouring starts with the same
trigger form a phrase. As the choice depends on nothing but the string, equal strings have their
trigger at the same place.

The parse of all texts is narrowed down to phrases whose trigger is followed by a core of text that
occurs more than once. Only these are read again with their surroundings, and equal ones are held
once, as a dictionary. Tasks bring the dictionary into two orders: that of the text from the trigger
on, and that of the text before it, read backwards. With the common lengths of neighbours in both,
they tell for every start whether another one has the same ``MATCH`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civic_analytics.llm.words import mixed, texts
from civic_analytics.sources.sinks import staged

#: Length of the shortest repeat that is removed.
MATCH = 200
#: A trigger lies fewer than this many bytes after the start of its string.
SPAN = 140
#: Text from the trigger on that all strings of a phrase have in common.
CORE = MATCH - SPAN + 1
#: Dictionary entries that a task orders together, and rows that it hands over at once.
BLOCK_ENTRIES, BATCH_ROWS = 20_000, 50_000

PACKED = "id long, doc long, checksum long, packed binary"
PARSE = "core long, doc long, checksum long, start long"
PLACES = "core long, context long, doc long, checksum long, start long"
ENTRIES = "core long, context long, before int, n int, text binary"
REPEATS = "core long, context long, first int, last int, string long, n long"


def phrases(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, trigger) of each phrase: the starts of its strings, and its trigger's position."""
    starts = len(text) - MATCH + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 3
    # eight bytes at each position, hashed; the position itself decides between equal hashes
    grams = np.frombuffer(text, np.uint8, starts + SPAN + 6).astype(np.uint64)
    for step in (1, 2, 4):
        grams = grams[:-step] << np.uint64(8 * step) | grams[step:]
    lows = mixed(grams) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < SPAN:
        step = min(width, SPAN - width)
        lows = np.minimum(lows[:-step], lows[step:])
        width += step
    triggers = (lows & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(triggers, prepend=-1))
    return first, np.append(first[1:], starts) - 1, triggers[first]


def _cores(text: bytes, triggers: np.ndarray) -> list[int]:
    return [xxh64_intdigest(text[t : t + CORE]) for t in triggers.tolist()]


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) with the texts compressed, since they are shuffled, and the two numbers that name a text.

    Rows that agree in ``doc`` and ``checksum`` are equal, but for NULL in place of 0 or an empty text.
    """
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        held = [(crc32(text), squeeze(text)) for text in texts(batch.column(1))]
        checksums, squeezed = zip(*held) if held else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(0).fill_null(0), pa.array(checksums, pa.int64()), pa.array(squeezed, pa.binary())], names=["id", "doc", "checksum", "packed"])


def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(core, doc, checksum, start) of each phrase of (id, text)."""
    for batch in batches:
        cores, found = [], []
        for row, (doc, text) in enumerate(zip(batch.column(0).fill_null(0).to_pylist(), texts(batch.column(1)))):
            first, _, triggers = phrases(text)
            cores += _cores(text, triggers)
            found.append(np.array([np.full(len(first), doc), np.full(len(first), crc32(text)), first]))
            if len(cores) >= BATCH_ROWS or row == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays([_signed(cores), *map(pa.array, np.concatenate(found, axis=1))], names=["core", "doc", "checksum", "start"])
                cores, found = [], []


def _chosen(batch: pa.RecordBatch) -> Iterator[tuple]:
    """doc, checksum, text, and of the phrases that begin at one of the starts: first, last, trigger, core and a hash of all their text."""
    unpack = zstandard.ZstdDecompressor().decompress
    for doc, checksum, squeezed, wanted in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
        text = unpack(squeezed)
        first, last, triggers = phrases(text)
        chosen = np.isin(first, wanted.values.to_numpy())
        first, last, triggers = first[chosen].tolist(), last[chosen].tolist(), triggers[chosen]
        contexts = [xxh64_intdigest(text[a : b + MATCH]) for a, b in zip(first, last)]
        yield doc, checksum, text, first, last, triggers.tolist(), _cores(text, triggers), contexts


def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(core, context, doc, checksum, start) of the chosen phrases of each text."""
    for batch in batches:
        for doc, checksum, _, first, _, _, cores, contexts in _chosen(batch):
            arrays = [_signed(cores), _signed(contexts), *(pa.array(np.full(len(first), x)) for x in (doc, checksum)), pa.array(first, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["core", "context", "doc", "checksum", "start"])


def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The dictionary: each chosen phrase once, with the text before its trigger and the text after its core.

    A task returns a phrase that it meets again a second time without its text, as a sign that it repeats.
    """
    schema = pa.schema([("core", pa.int64()), ("context", pa.int64()), ("before", pa.int32()), ("n", pa.int32()), ("text", pa.binary())])
    met: dict[int, bool] = {}

    def handed_over(rows: list[tuple]) -> pa.RecordBatch:
        cores, contexts, *others = zip(*rows)
        return pa.RecordBatch.from_arrays([_signed(cores), _signed(contexts), *(pa.array(c, f.type) for c, f in zip(others, list(schema)[2:]))], schema=schema)

    for batch in batches:
        rows = []
        for _, _, text, *found in _chosen(batch):
            for start, last, trigger, core, context in zip(*found):
                again = met.get(core ^ context)
                if again is None:
                    rows.append((core, context, trigger - start, 1, text[start:trigger] + text[trigger + CORE : last + MATCH]))
                    met[core ^ context] = False
                elif not again:
                    rows.append((core, context, trigger - start, 1, None))
                    met[core ^ context] = True
            if len(rows) >= BATCH_ROWS:
                yield handed_over(rows)
                rows = []
        if rows:
            yield handed_over(rows)


def _order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each string's rank in lexicographic order, and in that order the length each has in common with the one before."""
    order = np.array(sorted(range(len(strings)), key=strings.__getitem__))
    width = max(map(len, strings))
    letters = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(len(strings), width)[order] if width else np.zeros((len(strings), 0), np.uint8)
    lengths = np.array([len(s) for s in strings])[order]
    common = np.zeros(len(strings), np.int64)
    if width:
        differs = letters[1:] != letters[:-1]
        same = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        common[1:] = np.minimum(same, np.minimum(lengths[1:], lengths[:-1]))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank, common


def repeated_starts(cores: Sequence[int], before: np.ndarray, n: np.ndarray, held: Sequence[bytes]) -> np.ndarray:
    """For each dictionary entry (row) and distance from start to trigger (column), whether that string occurs again.

    Two starts have the same string when they are equally far from their triggers, the texts before
    the triggers agree that far back, and the cores and the texts after them agree to the strings' end.
    Both hold for runs of neighbours in the two orders.
    """
    before_rank, before_common = _order([text[:b][::-1] for text, b in zip(held, before.tolist())])
    after_rank, after_common = _order([core.to_bytes(8, "big", signed=True) + text[b:] for core, text, b in zip(cores, held, before.tolist())])
    nearest = SPAN - 1 - (np.array([len(text) for text in held]) - before)
    repeated = np.zeros((len(held), SPAN), bool)
    for distance in range(SPAN):
        rows = np.flatnonzero((nearest <= distance) & (distance <= before))
        if len(rows):
            agree_before = np.cumsum(before_common < distance)[before_rank[rows]]
            agree_after = np.cumsum(after_common < 8 + SPAN - 1 - distance)[after_rank[rows]]
            _, string, sizes = np.unique(agree_before * (len(held) + 1) + agree_after, return_inverse=True, return_counts=True)
            repeated[rows, distance] = (sizes[string] > 1) | (n[rows] > 1)
    return repeated


def _found_repeats(block_entries: int):
    """Turns dictionary entries, sorted by core and context, into runs of repeated starts.

    A core with more than ``block_entries`` different contexts doesn't have to fit a task's memory: its
    strings are returned one by one, to be counted by their hash.
    """
    names = ["core", "context", "first", "last", "string", "n"]

    def runs(held: list[list]) -> Iterator[pa.RecordBatch]:
        if len(held) > 1 or held and held[0][3] > 1:
            cores, contexts, before, n, texts_held = zip(*held)
            before = np.array(before)
            repeated = repeated_starts(cores, before, np.array(n), texts_held)
            # starts come in the order of falling distance to the trigger
            edges = np.diff(repeated[:, ::-1].astype(np.int8), axis=1, prepend=0, append=0)
            rows, begins = np.nonzero(edges == 1)
            ends = np.nonzero(edges == -1)[1] - 1
            shift = before[rows] - SPAN + 1
            columns = [np.array(cores, np.int64)[rows], np.array(contexts, np.int64)[rows], (begins + shift).astype(np.int32), (ends + shift).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *[pa.nulls(len(rows), pa.int64())] * 2], names=names)

    def one_by_one(held: list[list]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(held), 1000):
            rows = [
                (core, context, i, i, xxh64_intdigest(text[i : i + SPAN - 1]) ^ (before - i), n)
                for core, context, before, n, text in held[at : at + 1000]
                for i in range(len(text) - SPAN + 2)
            ]
            core, context, first, last, string, n = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(core), pa.array(context), pa.array(first, pa.int32()), pa.array(last, pa.int32()), _signed(string), pa.array(n, pa.int64())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, core_at, large = [], 0, False
        for batch in batches:
            for core, context, before, n, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[-1][0] == core and held[-1][1] == context:
                    held[-1][3] += n
                    held[-1][4] = held[-1][4] or text
                    continue
                if held and held[-1][0] != core:
                    if large or len(held) >= block_entries:
                        yield from one_by_one(held) if large else runs(held)
                        held, large = [], False
                    core_at = len(held)
                elif len(held) - core_at >= block_entries:
                    yield from runs(held[:core_at])
                    yield from one_by_one(held[core_at:])
                    held, core_at, large = [], 0, True
                held.append([core, context, before, n, text])
        if held:
            yield from one_by_one(held) if large else runs(held)

    return run


def repeats(docs: DataFrame, shuffled: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """(doc, checksum, spans): the byte ranges that repeated strings cover, each as start * 2**32 + end.

    ``docs`` has (id, text), ``shuffled`` the same rows as :func:`packed` gives them.
    """
    name = ["doc", "checksum"]
    parse = docs.mapInArrow(parsed, PARSE)
    again = parse.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    wanted = staged(parse.join(again.hint("merge"), "core", "left_semi").groupBy(*name).agg(F.collect_set("start").alias("starts")))
    # with the same columns as the final join reads, so that both can use one shuffle
    read = shuffled.join(wanted.hint("merge"), name).select(*name, "packed", "starts", "id")
    dictionary = read.mapInArrow(entries, ENTRIES).repartition("core").sortWithinPartitions("core", "context")
    runs = staged(dictionary.mapInArrow(_found_repeats(block_entries), REPEATS))
    single = runs.where("string IS NOT NULL")
    twice = single.groupBy("core", "string").agg(F.sum("n").alias("n")).where("n > 1").select("core", "string")
    runs = runs.where("string IS NULL").unionByName(single.join(twice.hint("merge"), ["core", "string"], "left_semi").select(runs.columns))
    placed = read.mapInArrow(places, PLACES).join(runs.select("core", "context", "first", "last").hint("merge"), ["core", "context"])
    span = F.shiftleft(F.col("start") + F.col("first"), 32) + F.col("start") + F.col("last") + MATCH
    return placed.groupBy(*name).agg(F.collect_set(span).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, packed text, spans) to (id, n_bytes, n_removed, n_spans, kept)."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for squeezed, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
            text, kept, end, removed = unpack(squeezed), [], 0, 0
            if spans.is_valid:
                both = np.sort(spans.values.to_numpy())
                begins, ends = both >> 32, np.maximum.accumulate(both & 0xFFFFFFFF)
                new = np.append(True, begins[1:] > ends[:-1])
                for begin, last in zip(begins[new].tolist(), ends[np.append(new[1:], True)].tolist()):
                    kept.append(text[end:begin])
                    end, removed = last, removed + 1
            kept = b"".join([*kept, text[end:]])
            rows.append((len(text), len(text) - len(kept), removed, kept))
        numbers, kept = np.array([r[:3] for r in rows], np.int64).reshape(-1, 3), pa.array([r[3] for r in rows], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers.T.copy()), kept], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of each row: its text's UTF-8 bytes without repeated parts.

    A byte is removed when any ``MATCH`` bytes that cover it and lie within one text occur again, in
    the same text or another, overlapping or not. Every occurrence is removed, also the first, and
    ``n_spans`` counts the unbroken removed parts. The cut may fall inside a character, so ``kept`` is
    binary. NULL and empty texts have no bytes. Rows that repeat an id, or have none, are treated each
    on its own. An empty table gives an empty result.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # always true, but an inner join would ask for it and then couldn't share a shuffle with an outer one
    shuffled = narrow.mapInArrow(packed, PACKED).where("doc IS NOT NULL AND checksum IS NOT NULL")
    cut = shuffled.join(repeats(narrow, shuffled, block_entries).hint("merge"), ["doc", "checksum"], "left").select("id", "packed", "spans")
    return cut.mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
