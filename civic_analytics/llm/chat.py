"""Repairing and rendering the turns of conversations.

A legal conversation is one that a small automaton accepts: perhaps a system turn, then user and
assistant in turn. Dynamic programming over its states chooses the cheapest repair of any other
sequence: merging a turn with the one before, relabelling it, or inserting empty turns before it.

Turns are sorted over all tasks, so that a conversation of any length may span several. What a part
of a conversation costs between any two states is a small table. Only conversations that cross the
border of a part need such tables on the driver, which are two for each part at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.sources.sinks import staged

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["start", "system", "user", "assistant"]
#: Which state may follow which. A conversation may end after any turn.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Other names of the roles.
SYNONYMS = {"human": "user", "prompter": "user", "bot": "assistant", "model": "assistant", "gpt": "assistant", "ai": "assistant", "developer": "system"}
MERGE_COST, INSERT_COST, RELABEL_COST, NAME_COST = 1.0, 2.5, 4.0, 0.5
HEADER, FOOTER, JOINT = "<|{role}|>\n", "\n<|end|>\n", "\n\n"


class Step(NamedTuple):
    """One way to take a turn: its cost, the state after it, whether it merges, and roles inserted before."""

    cost: float
    state: int
    merges: bool
    inserted: tuple[int, ...]


def _ways(role: int | None) -> list[list[Step | None]]:
    """For a turn of ``role`` (None: unknown): the cheapest step from each state to each state."""
    table = [[None] * len(ROLES) for _ in ROLES]
    for state in LEGAL:
        for target in (SYSTEM, USER, ASSISTANT):
            label = 0.0 if target == role else NAME_COST if role is None else RELABEL_COST
            steps = [Step(label + MERGE_COST, target, True, ())] if target == state else []
            if target in LEGAL[state]:
                steps.append(Step(label, target, False, ()))
            for between in LEGAL[state]:
                if target in LEGAL[between]:
                    steps.append(Step(label + INSERT_COST, target, False, (between,)))
            if steps:
                table[state][target] = min(steps)
    return table


WAYS = {role: _ways(role) for role in (None, SYSTEM, USER, ASSISTANT)}
COSTS = {role: np.array([[s.cost if s else np.inf for s in row] for row in table]) for role, table in WAYS.items()}


def role_code(role: str | None) -> int | None:
    name = (role or "").strip().lower()
    name = SYNONYMS.get(name, name)
    return ROLES.index(name) if name in ROLES[1:] else None


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest costs between states over two parts in a row."""
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


def total_costs(roles: list[int | None]) -> np.ndarray:
    """Cheapest costs of taking all turns, from each state to each state."""
    total = np.where(np.eye(len(ROLES), dtype=bool), 0.0, np.inf)
    for role in roles:
        total = joined(total, COSTS[role])
    return total


def cheapest(roles: list[int | None], first: int = START, last: int | None = None) -> list[Step]:
    """The cheapest steps that take all turns from state ``first`` to ``last`` (None: any)."""
    best, back = np.full(len(ROLES), np.inf), []
    best[first] = 0
    for role in roles:
        through = best[:, None] + COSTS[role]
        back.append(through.argmin(axis=0))
        best = through.min(axis=0)
    state = int(best.argmin()) if last is None else last
    steps = []
    for role, origin in zip(reversed(roles), reversed(back)):
        steps.append(WAYS[role][int(origin[state])][state])
        state = int(origin[state])
    return steps[::-1]


def fragment(step: Step, is_first: bool, text: str | None) -> str:
    """What a turn adds to the rendered conversation; the footer of a turn comes with the next one's header."""
    parts = [JOINT if step.merges else "" if is_first else FOOTER]
    parts += [HEADER.format(role=ROLES[r]) + FOOTER for r in step.inserted]
    if not step.merges:
        parts.append(HEADER.format(role=ROLES[step.state]))
    return "".join(parts) + (text or "")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int | None], list[tuple]]]:
    """((part, conversation), its turns) for sorted rows (part, conv_id, position, ...)."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, turns in groupby(rows, key=lambda row: row[:2]):
        yield key, list(turns)


def _border_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, conv_id, costs) of the first and the last conversation of each part."""
    rows = []
    for _, conversations in groupby(_conversations(batches), key=lambda c: c[0][0]):
        first, last = next(conversations), None
        for last in conversations:
            pass
        for (part, conversation), turns in filter(None, (first, last)):
            rows.append({"part": part, "conv_id": conversation, "costs": total_costs([role_code(t[3]) for t in turns]).ravel().tolist()})
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int64()), ("conv_id", pa.int64()), ("costs", pa.list_(pa.float64()))]))


def _borders(rows: list) -> dict[tuple[int, int | None], tuple[int, int, bool]]:
    """(state before, state after, whether it continues) for each part of a conversation that spans several."""
    states = {}
    by_conversation = groupby(sorted(rows, key=lambda r: (r["conv_id"] is not None, r["conv_id"], r["part"])), key=lambda r: r["conv_id"])
    for conversation, parts in by_conversation:
        parts = [(r["part"], np.array(r["costs"]).reshape(len(ROLES), -1)) for r in parts]
        best = [np.where(np.arange(len(ROLES)) == START, 0.0, np.inf)]
        for _, costs in parts:
            best.append((best[-1][:, None] + costs).min(axis=0))
        state = int(best[-1].argmin())
        for i in range(len(parts) - 1, -1, -1):
            before = int((best[i] + parts[i][1][:, state]).argmin())
            states[parts[i][0], conversation] = before, state, i > 0
            state = before
    return states


def repair(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, position, turn, role, new_role, action, inserted and rendered.

    ``conversations`` has the columns conv_id, turn, role and text. The fragments in ``rendered``,
    joined in the order of ``position``, are the repaired conversation in the chat template, up to
    the last turn's footer. ``action`` is keep, merge or relabel (a merged turn may be relabelled
    too), and ``inserted`` lists the roles of empty turns put before this one.

    Turns are ordered by ``turn``, NULL first, then by role and a hash of the text; equal turns count
    each. Unknown and NULL roles take whatever role is cheapest, NULL texts are empty, and turns with
    a NULL conv_id form one conversation.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    dealt = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = staged(dealt.select(F.spark_partition_id().cast("long").alias("part"), "conv_id", F.monotonically_increasing_id().alias("position"), "role", "turn", "text"))
    roles = numbered.select("part", "conv_id", "position", "role").repartition("part").sortWithinPartitions("part", "position")
    borders = _borders(roles.mapInArrow(_border_costs, "part long, conv_id long, costs array<double>").collect())
    states = numbered.sparkSession.sparkContext.broadcast(borders)
    schema = "conv_id long, position long, turn long, role string, new_role string, action string, inserted array<string>, rendered string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), *((c, pa.string()) for c in ("role", "new_role", "action")), ("inserted", pa.list_(pa.string())), ("rendered", pa.string())])
        rows = []
        for key, turns in _conversations(batches):
            before, after, continues = states.value.get(key, (START, None, False))
            codes = [role_code(t[3]) for t in turns]
            for i, (turn, code, step) in enumerate(zip(turns, codes, cheapest(codes, before, after))):
                action = "merge" if step.merges else "keep" if step.state == code else "relabel"
                text = fragment(step, i == 0 and not continues, turn[5])
                rows.append((turn[1], turn[2], turn[4], turn[3], ROLES[step.state], action, [ROLES[r] for r in step.inserted], text))
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    return numbered.repartition("part").sortWithinPartitions("part", "position").mapInArrow(run, schema)
