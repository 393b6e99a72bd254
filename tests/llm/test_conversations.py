"""Conversation repair against an exhaustive search. All turns are made up for these tests."""

import hashlib
import random
import re

import pytest

from barsmith.llm.conversations import repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string, n string"


def expected(rows):
    """The digest row of one conversation, by trying every edit at every turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {len(rows): {"": (0, "", ()), "s": (4, "II", ("user:", "assistant:")), "u": (2, "I", ("assistant:",)), "a": (0, "", ())}}
    for k in range(len(rows) - 1, -1, -1):
        _, role, text = rows[k]
        now = {}
        for inserted in range(4):
            for state in follow:
                last, letters, said = state, "", ()
                for _ in range(inserted):
                    last = follow[last]
                    letters, said = letters + "I", (*said, "user:" if last == "u" else "assistant:")
                after, cut = best[k + 1], faults[k] == "truncated"
                ways = [(3, "D", last, ())]
                if faults[k] not in ("blank", "duplicate"):
                    to = follow[last]
                    ways.append((2 + cut, "R", to, ("user:" + text if to == "u" else "assistant:" + text,)))
                    initial = (role or "-")[0]
                    if (initial == "s" and last == "") or initial == follow[last]:
                        ways.append((cut + 0, "K", initial, (f"{role}:{text}",)))
                for cost, letter, to, out in ways:
                    found = 2 * inserted + cost + after[to][0], letters + letter + after[to][1], said + out + after[to][2]
                    now[state] = min(now.get(state, (10**9,)), found)
        best[k] = now
    cost, audit, said = best[0][""]
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(r or "")[:1] for _, r, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest(),
    )


def conversations():
    draw = random.Random(5)
    rows = []
    for name in [None, *range(120)]:
        for turn in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", " ", None])
            text = draw.choice(["Yes.", "No!", "Why", " ", "", None, f"a{turn}?", f"b{turn}", "Ünï.\n"])
            number = draw.choice([turn, turn, turn, turn + 3, None])
            rows += [(name, number, role, text)] * draw.choice([1, 1, 1, 2, 4])
    long_one = [(500, k, draw.choice(["user", "assistant"]), draw.choice([f"t{k}.", f"t{k}", "Again."])) for k in range(3000)]
    return rows + long_one + [(501, 0, "user", "word " * 50000 + "."), (501, 1, "assistant", "same"), (502, 0, "user", "x.")] + [(503, 1, "user", "copy.")] * 2000


@pytest.mark.parametrize("merged", ["true", "false"])
def test_cheapest_repairs_match_exhaustive_search(spark, merged):
    rows = conversations()
    by_name = {}
    for name, *turn in rows:
        by_name.setdefault(name, []).append(tuple(turn))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    try:
        turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
        found = {r[0]: tuple(r[1:]) for r in summarize_repairs(repair_conversations(turns)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found.keys() == by_name.keys()
    for name, turns in by_name.items():
        assert found[name] == expected(turns), name


def test_no_conversations(spark):
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
