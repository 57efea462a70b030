"""Packing tokenised documents into sequences of bounded length.

Documents longer than a sequence are cut into full pieces; what remains of each document is placed
by best fit. The pieces are dealt evenly over as many tasks as their number takes, so that each task
has pieces of all sizes. Tasks pack what they hold and settle all nearly full bins. The bins with
room left are then merged by ever fewer tasks, as items of another best-fit round, until one task has
seen them all. A bin row carries its pieces, at most one per token, so no step needs to look anything
up.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civic_analytics.llm.words import texts
from civic_analytics.sources.sinks import staged

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: A bin with this share of its tokens is settled.
NEARLY_FULL = 0.99
#: Items that are packed together; a task takes one such block after another.
BLOCK_ITEMS = 50_000
#: With more bins than one task packs, a round that merges less than this share of them is the last.
LEAST_GAIN = 0.001

PIECE = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>"
PIECE_TYPE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


#: How byte-level vocabularies split a text before they merge bytes; the part that looks ahead matters only where white space runs on.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
SPLIT, SPLIT_SINGLE_SPACED = WORDS + r"|\s+(?!\S)|\s+", WORDS + r"|\s+"
ASCII_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
#: Where the UTF-8 forms of all other white space begin.
OTHER_SPACE = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")


class TokenIds:
    """Token ids of a byte-level vocabulary as its own library gives them, several times as fast.

    The vocabulary file is read by the tokenizers library; tiktoken merges the bytes. Texts that
    name a special token go through the former.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # in such a vocabulary visible bytes stand for themselves, the others for characters from 256 on
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in self.special}
        self.any_text = tiktoken.Encoding("any text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.single_spaced = tiktoken.Encoding("single-spaced", pat_str=SPLIT_SINGLE_SPACED, mergeable_ranks=ranks, special_tokens={})

    def of_text(self, utf8: bytes) -> list[int]:
        text = utf8.decode("utf-8", "replace")
        if any(s in text for s in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        space = ASCII_SPACE[np.frombuffer(utf8, np.uint8)]
        runs_on = (space[1:] & space[:-1]).any() or any(s in utf8 for s in OTHER_SPACE)
        return (self.any_text if runs_on else self.single_spaced).encode_ordinary(text)


@lru_cache(maxsize=1)
def _token_ids(definition: str) -> TokenIds:
    return TokenIds(definition)


def cut(ids: bytes, capacity: int = CAPACITY) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, crc32 of the ids) of a document; only its first piece may be short."""
    total = len(ids) // 4
    start, view = 0, memoryview(ids)
    for piece in range(-(-total // capacity)):
        length = (total - start - 1) % capacity + 1 if piece == 0 else capacity
        yield piece, start, length, zlib.crc32(view[4 * start : 4 * (start + length)])
        start += length


def pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """(fill, pieces): one row per piece of each document, as a bin that holds just this piece."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_ids(definition.value)
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                found += [(doc, *x) for x in cut(np.array([*tokens.of_text(text), END_OF_DOCUMENT], "<u4").tobytes(), capacity)]
            columns = [pa.array(x, t.type) for x, t in zip(zip(*found), PIECE_TYPE)]
            each = pa.StructArray.from_arrays(columns, fields=list(PIECE_TYPE))
            bins = pa.ListArray.from_arrays(pa.array(range(len(each) + 1), pa.int32()), each)
            yield pa.RecordBatch.from_arrays([columns[3], bins], names=["fill", "pieces"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, f"fill long, pieces array<{PIECE}>")


def best_fit(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that still has room."""
    bins, with_room, rooms, count = np.zeros(len(sizes), np.int64), [[] for _ in range(capacity + 1)], 0, 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target, count = capacity, count, count + 1
        bins[item] = target
        with_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins


def _merged(capacity: int):
    """A task of one round: packs its bins block by block and joins the pieces of those that meet."""

    def pack(block: pa.Table) -> pa.RecordBatch:
        block = block.combine_chunks()
        fill, held = np.asarray(block["fill"]), block["pieces"].combine_chunks()
        if isinstance(held, pa.ChunkedArray):
            held = pa.concat_arrays(held.chunks)
        bins = best_fit(fill, capacity)
        order = np.argsort(bins, kind="stable")
        held = held.take(pa.array(order))
        ends = np.flatnonzero(np.diff(bins[order], append=-1)) + 1
        offsets = np.concatenate([[0], np.asarray(held.offsets)[ends] - held.offsets[0].as_py()])
        joined = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), held.flatten())
        return pa.RecordBatch.from_arrays([pa.array(np.bincount(bins, fill).astype(np.int64)), joined], names=["fill", "pieces"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= 2 * BLOCK_ITEMS:
                yield pack(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
        if rows:
            yield pack(pa.Table.from_batches(waiting))

    return run


def pack(
    docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its token ids and an end mark. Documents of more than ``capacity`` tokens are cut
    into pieces, of which only the first may be short. ``start`` counts the document's ids before
    the piece, ``offset`` those of its sequence; sequences have no gaps. NULL and empty texts are
    just the end mark. Each row of ``docs`` is packed once, rows that repeat an id too.
    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = f"fill long, pieces array<{PIECE}>"
    all_pieces = staged(pieces(docs, tokenizer_file, id_col, text_col, capacity))
    is_settled = F.col("fill") >= F.lit(int(capacity * NEARLY_FULL))
    settled, open_bins = [all_pieces.where(is_settled)], all_pieces.where(~is_settled)
    left = open_bins.count()
    while left:
        tasks, before = -(-left // BLOCK_ITEMS), left
        packed = staged(open_bins.repartition(tasks).mapInArrow(_merged(capacity), schema))
        settled.append(packed.where(is_settled))
        open_bins = packed.where(~is_settled)
        left = open_bins.count()
        if tasks == 1 or left > (1 - LEAST_GAIN) * before:
            # evenly dealt bins that fit nowhere in their own task fit nowhere in others either
            settled.append(open_bins)
            break
    sequences = settled[0]
    for more in settled[1:]:
        sequences = sequences.unionByName(more)
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    before_piece = F.aggregate(F.slice("pieces", 1, F.col("at")), F.lit(0).cast("long"), lambda total, p: total + p["length"])
    placed = numbered.select("sequence_id", "pieces", F.posexplode("pieces").alias("at", "p"))
    return placed.select(F.col("p.doc_id").alias(id_col), "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", before_piece.alias("offset"))
