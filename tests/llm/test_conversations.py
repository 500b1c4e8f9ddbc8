"""Conversation repair against trying every edit; all turns are made up for these tests."""

import random
from itertools import groupby

from ratelens.llm import conversations
from ratelens.llm.conversations import plan_repairs, repair_conversations

SCHEMA = "conv_id string, turn int, role string, text string, audit string"
PLAN = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        words = text.encode().split()
        repeated = (role, text) in seen
        out.append("blank" if not words else "duplicate" if repeated else None if words[-1][-1:] in b".!?" else "truncated")
        seen.add((role, text))
    return out


def plain_repair(turns, faults):
    """The least (cost, audit, repaired turns) over all sequences of edits, by number of turns done and roles so far."""
    best = {}

    def go(at, last, cost, audit, out):
        if cost > 3 * len(turns) + 4 * len(turns) + 6 or best.get((at, last), (cost, audit)) < (cost, audit):
            return
        best[at, last] = (cost, audit)
        if at == len(turns) and last in "a":
            ends.append((cost, audit, out))
        new = "assistant" if last == "u" else "user"
        if not audit.endswith("III"):
            go(at, new[0], cost + 3, audit + "I", [*out, (new, "")])
        if at < len(turns):
            _, role, text = turns[at]
            more = 3 * (faults[at] == "truncated")
            go(at + 1, last, cost + 4, audit + "D", out)
            if faults[at] not in ("blank", "duplicate"):
                go(at + 1, new[0], cost + 3 + more, audit + "R", [*out, (new, text)])
                if role and (role[0] == new[0] or (role[0] == "s" and not last)):
                    go(at + 1, role[0], cost + more, audit + "K", [*out, (role, text)])

    ends = []
    go(0, "", 0, "", [])
    return min(ends)


def made_up_conversation(rng, n):
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", ""], ["Yes.", "No!", "and", " ", "So?\n", "", "Why. "]
    return [(turn, rng.choice(roles), rng.choice(texts) + (str(turn) + "." if rng.random() < 0.7 else "")) for turn in sorted(rng.choices(range(12), k=n))]


def check(spark, talks):
    rows = [(name, *turn, "kept out") for name, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()
    plans = {row["conv_id"]: row for row in plan_repairs(table).collect()}
    repaired = repair_conversations(table, plan_repairs(table)).collect()
    texts = {name: [(row["role"], row["text"]) for row in own] for name, own in groupby(repaired, lambda row: row["conv_id"])}
    assert set(plans) == set(talks)
    return plans, texts


def test_repairs_match_all_edits(spark, monkeypatch):
    rng = random.Random(8)
    talks = {str(i): made_up_conversation(rng, rng.randrange(1, 7)) for i in range(60)}
    for name, turns in talks.items():  # one turn a number, so the order is plain
        talks[name] = [next(own) for _, own in groupby(turns, lambda turn: turn[0])]
    plans, texts = check(spark, talks)
    for name, turns in talks.items():
        faults = faults_of(turns)
        cost, audit, repaired = plain_repair(turns, faults)
        numbers = [turn for turn, _, _ in turns]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        expected = [numbers[-1] - numbers[0] + 1 - len(set(numbers)), *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit]
        assert [plans[name][c] for c in PLAN] == expected
        assert texts.get(name, []) == repaired


def test_stretches_join_to_the_same_repair():
    rng = random.Random(3)
    for _ in range(100):
        turns = made_up_conversation(rng, 12)
        rows = [(turn, role[:1], fault) for (turn, role, _), fault in zip(turns, faults_of(turns), strict=True)]
        whole = conversations._join([conversations._stretch(rows, [0])])
        cuts = sorted(rng.sample(range(1, 12), 3))
        parts = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, 12], strict=True)]
        assert conversations._join([conversations._stretch(part, range(4)) for part in parts]) == whole


def test_long_conversation_and_nulls(spark):
    talks = {"long": [(i, "user", f"Turn {i}.") for i in range(5000)], "empty": [(None, None, None)] * 3, None: [(None, "user", "Hm."), (3, "user", "Hm."), (3, "assistant", "Oh.")]}
    plans, texts = check(spark, talks)
    assert plans["long"]["cost"] == 7500 and len(texts["long"]) == 5000
    assert [role for role, _ in texts["long"][:4]] == ["user", "assistant"] * 2
    assert [plans["empty"][c] for c in PLAN] == [0, 3, 0, 0, 2, 12, "DDD"] and "empty" not in texts
    assert plans[None]["audit"].count("K") == 2 and texts[None] == [("user", "Hm."), ("assistant", "Oh.")]
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none, plan_repairs(none)).count() == 0
