"""Repaired conversations against a search over all edits.  The conversations are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

from encore.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"
NAMES = {"u": "user", "a": "assistant"}


def searched(messages):
    """Counts of faults, then cost, edits and lines of the best repair, from all repairs of every ending."""
    faults, seen = [], set()
    for _, role, text in messages:
        core = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    rest = {"": (0, "", ()), "a": (0, "", ()), "u": (5, "I", ("assistant:",)), "s": (10, "II", ("user:", "assistant:"))}
    for (_, role, text), fault in reversed(list(zip(messages, faults))):
        now = {}
        for state in ("", "s", "u", "a", "", "s", "u", "a", "", "s", "u", "a"):  # again, for inserted messages
            after = "a" if state == "u" else "u"
            ways = [(rest[state][0] + 2, "D" + rest[state][1], rest[state][2])]
            if after in now:
                ways.append((now[after][0] + 5, "I" + now[after][1], (NAMES[after] + ":",) + now[after][2]))
            if fault not in ("blank", "duplicate"):
                price = 5 * (fault == "truncated")
                ways.append((rest[after][0] + price + 1, "R" + rest[after][1], (f"{NAMES[after]}:{text}",) + rest[after][2]))
                if role[:1] == after or role[:1] == "s" and not state:
                    ways.append((rest[role[0]][0] + price, "K" + rest[role[0]][1], (f"{role}:{text}",) + rest[role[0]][2]))
            now[state] = min(ways)
        rest = now
    turns = [turn for turn, _, _ in messages if turn is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    count = Counter(faults)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, count["blank"], count["duplicate"], count["truncated"],
            illegal, *rest[""])


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    order = lambda message: (message[0] is not None, message[0] or 0, *message[1:])
    return {conv_id: searched(sorted(messages, key=order)) for conv_id, messages in conversations.items()}


def made_up(draw, conv_id, length):
    """Messages with every kind of fault, repeated and missing turns among them."""
    texts = ["Hello.", "Why?", "No", "", " \t", "wait", "So it is! ", None, "ünd so weiter", "x" * 40 + "."]
    rows = []
    for turn in range(length):
        text = draw.choice(texts) if draw.random() < 0.5 else f"Line {draw.random()}."
        role = draw.choice(["user", "assistant", "assistant", "user", "system", "tool", None, ""])
        rows += [(conv_id, draw.choice([turn, turn, turn, None, turn + 3]), role, text, "kept", 7)] * draw.choice([1, 1, 1, 2])
    return rows


def check(spark, rows, partitions):
    want = expected(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    report = {row["conv_id"]: row for row in conversation_repair.repair_report(frame).collect()}
    lines = defaultdict(list)
    for row in conversation_repair.repaired(frame).orderBy("place").collect():
        lines[row["conv_id"]].append(f"{row['role']}:{row['text']}")
    assert report.keys() == want.keys()
    for conv_id, (gaps, blank, duplicate, truncated, illegal, cost, audit, repaired) in want.items():
        got = report[conv_id]
        assert tuple(got[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) == (
            gaps, blank, duplicate, truncated, illegal, cost, audit)
        assert lines[conv_id] == list(repaired)
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_short_conversations(spark):
    draw = random.Random(1)
    rows = [row for conv_id in [None, *range(200)] for row in made_up(draw, conv_id, draw.randint(1, 7))]
    check(spark, rows, 4)


def test_a_conversation_over_many_partitions(spark):
    """One conversation holds most rows, one text most of its messages, and one text is very long."""
    draw = random.Random(2)
    rows = made_up(draw, 5, 1500) + [(5, turn, "user", "Again.", None, None) for turn in range(2000, 2600)]
    rows += [(5, 2000, "user", "Again.", None, None)] * 300 + [(6, 0, "user", "long " * 400_000, None, None), (7, 1, "assistant", "Yes.", None, None)]
    check(spark, rows, 6)


def test_stretches_join_to_the_whole():
    draw = random.Random(3)
    codes = bytes(draw.choices(range(9), k=500))
    whole, cost, _ = conversation_repair.walk(codes)
    behind = conversation_repair.costs_before(codes[200:], conversation_repair.END)
    first, first_cost, state = conversation_repair.walk(codes[:200], behind)
    second, second_cost, _ = conversation_repair.walk(codes[200:], state=state)
    assert (first + second, first_cost + second_cost) == (whole, cost)


def test_no_conversations(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(frame).collect() == []
    assert conversation_repair.repaired(frame).collect() == []
