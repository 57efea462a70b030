import itertools

import pytest

from civic_analytics.llm import chat

# All turns in this file are made up for the test.
LEGAL = [(a, b) for a, after in chat.LEGAL.items() for b in after]


def plain_cost(roles):
    """The cheapest repair by trying every label, merge and inserted turn."""
    best = {chat.START: 0.0}
    for role in roles:
        ends = {}
        for (state, cost), target in itertools.product(best.items(), (1, 2, 3)):
            cost += 0 if target == role else chat.NAME_COST if role is None else chat.RELABEL_COST
            ways = [chat.MERGE_COST] * (target == state) + [0.0] * ((state, target) in LEGAL)
            ways += [chat.INSERT_COST for between in (1, 2, 3) if (state, between) in LEGAL and (between, target) in LEGAL]
            if ways:
                ends[target] = min(ends.get(target, 1e9), cost + min(ways))
        best = ends
    return min(best.values())


def test_repairs_are_the_cheapest_and_legal():
    for length in range(1, 6):
        for roles in itertools.product((None, 1, 2, 3), repeat=length):
            steps = chat.cheapest(list(roles))
            assert sum(s.cost for s in steps) == pytest.approx(plain_cost(roles))
            state = chat.START
            for step in steps:
                for following in (*step.inserted, *(() if step.merges else (step.state,))):
                    assert following in chat.LEGAL[state]
                    state = following
                assert state == step.state


def render(rows):
    return "".join(r["rendered"] for r in sorted(rows, key=lambda r: r["position"]))


def test_rendered_conversations(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"),
        (2, 0, "human", "One"), (2, 1, "user", "Two"), (2, 2, "gpt", None),
        (3, 0, "assistant", "Welcome"), (3, 1, "user", "Thanks"),
        (4, 0, None, "a"), (4, 1, "narrator", "b"), (4, 1, "narrator", "b"),
        (None, None, "user", ""),
        (5, 0, "user", "long " * 50_000), (5, 1, "assistant", "ok"),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, action string")
    found = chat.repair(frame).collect()
    assert len(found) == len(turns)
    texts = {c: render(r for r in found if r["conv_id"] == c) for c in (1, 2, 3, None)}
    end = chat.FOOTER
    assert texts[1] == f"<|system|>\nBe brief.{end}<|user|>\nHi{end}<|assistant|>\nHello"
    assert texts[2] == f"<|user|>\nOne\n\nTwo{end}<|assistant|>\n"
    assert texts[3] == f"<|user|>\n{end}<|assistant|>\nWelcome{end}<|user|>\nThanks"
    assert texts[None] == "<|user|>\n"
    assert [r["new_role"] for r in sorted(found, key=lambda r: r["position"]) if r["conv_id"] == 4] == ["user", "assistant", "user"]
    assert chat.repair(frame.limit(0)).count() == 0


def test_a_conversation_over_many_parts_is_repaired_as_a_whole(spark):
    roles = ["user", "assistant", "user", "user", "assistant", "assistant", "system", "user"]
    turns = [(7, i, roles[i * i % 8], f"t{i}") for i in range(4000)] + [(i, 0, "user", "x") for i in range(7)]
    found = chat.repair(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(8)).where("conv_id = 7").collect()
    found.sort(key=lambda r: r["position"])
    steps = chat.cheapest([chat.role_code(t[2]) for t in turns[:4000]])
    cost = 0
    for r in found:
        code = chat.role_code(r["role"])
        target = chat.ROLES.index(r["new_role"])
        cost += (0 if target == code else chat.RELABEL_COST) + chat.INSERT_COST * len(r["inserted"]) + chat.MERGE_COST * (r["action"] == "merge")
    assert [r["turn"] for r in found] == list(range(4000))
    assert cost == pytest.approx(sum(s.cost for s in steps))
    assert render(found).count("<|") == 2 * render(found).count("<|end|>") + 1
