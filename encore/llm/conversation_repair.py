"""Repairs the structure of conversations with the cheapest edits.

A conversation is sound when it is empty, or when an optional system message is followed
by one or more pairs of a user's and an assistant's message.  Messages can be kept,
deleted, given the other role, or inserted without text; blank and repeated ones must go, and
keeping one that breaks off has a price.  ``COSTS`` states the prices.  Of equally cheap
repairs the one whose edits, written as D, I, K and R, come first in ASCII order is taken.

The cheapest edits come from dynamic programming over four states (what the last kept
message was).  Costs of what remains are computed backwards and kept only at about the square
root of all messages; walking forwards, the stretch between two of them is computed again.
A conversation of any length may spread over many partitions: each reports how it turns
the costs behind it into those before it, and which state it leaves, so that all can
walk at the same time.

* Messages are ordered by turn (null first), then role, then text (its first ``HEAD`` characters, then its MD5).
* A null role or text counts as one space.  Null ids form a conversation of their own.
* Rows that stand there twice are repeated messages.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm.components import saved
from encore.llm.text_bytes import pieces
from encore.session import durable

COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
BROKEN_OFF = 5
HEAD = 32
SPACES = " \t\n\x0b\f\r"

# States: nothing kept yet, or the last message kept is of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A message is coded by its role (s, u, a or another), plus BROKEN if it breaks off; GONE must be deleted.
BROKEN, GONE = 4, 8
SOUND_PAIRS = (0, 1), (1, 2), (2, 1)
# Cheapest ways to end a conversation from each state: nothing, or one or two messages inserted.
END = (0, 2 * COSTS["I"], COSTS["I"], 0)


def _following(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _edits(state: int, code: int):
    """(edit, cost, next state) of all edits that deal with a message, in ASCII order."""
    yield "D", COSTS["D"], state
    if code == GONE:
        return
    broken, role = divmod(code, BROKEN)
    if role + 1 == _following(state) or (role + 1, state) == (SYSTEM, START):
        yield "K", COSTS["K"] + broken * BROKEN_OFF, role + 1
    yield "R", COSTS["R"] + broken * BROKEN_OFF, _following(state)


@lru_cache(None)
def _costs(after: tuple, code: int) -> tuple:
    """Costs from each state on, before a message, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _edits(state, code)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, COSTS["I"] + costs[_following(state)]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(None)
def _before(after: tuple, code: int) -> tuple:
    """``_costs`` with the least taken as 0, which leaves few different ones."""
    costs = _costs(after, code)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(None)
def _step(state: int, after: tuple, code: int) -> tuple[str, int, int]:
    """The first edits in ASCII order that deal with a message and lie on a cheapest way; their cost, and the next state."""
    costs, edits, paid = _costs(after, code), "", 0
    while not edits or edits[-1] == "I":
        insert = "I", COSTS["I"], _following(state)
        ways = [(edit, cost, to) for edit, cost, to in _edits(state, code) if cost + after[to] == costs[state]]
        if insert[1] + costs[insert[2]] == costs[state]:
            ways.append(insert)
        edit, cost, state = min(ways)
        edits, paid = edits + edit, paid + cost
    return edits, paid, state


def costs_before(codes: bytes, after: tuple) -> tuple:
    for code in reversed(codes):
        after = _before(after, code)
    return after


def walk(codes: bytes, after: tuple = END, state: int = START) -> tuple[str, int, int]:
    """Edits of a stretch of messages, their cost, and the state behind it; ``after`` holds the costs behind it."""
    stride = isqrt(len(codes)) + 1
    kept = [after]
    for at in range((len(codes) - 1) // stride * stride, 0, -stride):
        kept.append(costs_before(codes[at:at + stride], kept[-1]))
    edits, total = [], 0
    for at in range(0, len(codes), stride):
        block, behind = codes[at:at + stride], [kept.pop()]
        for code in reversed(block[1:]):
            behind.append(_before(behind[-1], code))
        for code in block:
            edit, cost, state = _step(state, behind.pop(), code)
            edits.append(edit)
            total += cost
    return "".join(edits), total, state


@lru_cache(None)
def possible_costs() -> tuple:
    """All costs that any messages can have before them."""
    found, open_ = {END}, [END]
    while open_:
        after = open_.pop()
        new = {_before(after, code) for code in range(GONE + 1)} - found
        found |= new
        open_ += new
    return tuple(sorted(found))


def _messages(conversations: DataFrame) -> DataFrame:
    """Messages without nulls in role and text, and what they are ordered by."""
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))
    return rows.withColumn("head", F.substring("text", 1, HEAD)).withColumn("key", F.unhex(F.md5("text")))


ORDER = ["conv_id", "turn", "role", "head"]


def _coded(messages: DataFrame) -> DataFrame:
    """Messages without their texts, in order; a row without ``copies`` marks the next one as the first of its kind."""
    seen = F.rtrim("text", F.lit(SPACES))
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0)), F.lit(4)) - 1
    role = F.when(F.col("role") == "", 3).otherwise(role)
    broken = F.when(F.substring(seen, -1, 1).isin(".", "!", "?"), 0).otherwise(BROKEN)
    code = F.when(seen == "", GONE + role).otherwise(role + broken).cast("int")
    rows = messages.select(*ORDER, "key", code.alias("code")).groupBy(*ORDER, "key", "code").agg(F.count("*").alias("copies"))
    first = F.when(~F.bool_or(F.col("turn").isNull()), F.min("turn"))
    marks = rows.groupBy("conv_id", "role", "head", "key", "code").agg(first.alias("turn")).withColumn("copies", F.lit(0).cast("long"))
    ordered = rows.unionByName(marks).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER, "key", "copies")
    return durable(ordered.select("conv_id", "turn", "code", "copies")).withColumn("part", F.spark_partition_id())


class _Stretch:
    """The messages of one conversation in one partition, one byte each, and counts of their faults."""

    def __init__(self, conv_id, part: int):
        self.conv_id, self.part, self.codes = conv_id, part, bytearray()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first_role = self.last_role = self.first_turn = self.last_turn = None

    def add(self, turn: int | None, code: int, copies: int, first: bool) -> None:
        """``copies`` equal messages; ``first`` tells whether none like them came before."""
        blank, broken, role = code >= GONE, code >= BROKEN, code % BROKEN
        self.first_role = role if self.last_role is None else self.first_role
        self.illegal += copies - 1 + (self.last_role is not None and (self.last_role, role) not in SOUND_PAIRS)
        self.last_role = role
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        kept = int(first and not blank)
        self.blank += copies * blank
        self.duplicate += (copies - kept) * (not blank)
        self.truncated += kept * broken
        self.codes += bytes([code]) * kept + bytes([GONE]) * (copies - kept)

    def repair(self, behind: tuple | None, state: int) -> None:
        """Add ``audit`` and ``cost``; ``behind`` holds the costs behind this stretch if the conversation goes on."""
        self.audit, self.cost, state = walk(bytes(self.codes), behind or END, state)
        missing = 0 if behind else END[state] // COSTS["I"]
        self.audit += "I" * missing
        self.cost += COSTS["I"] * missing


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[_Stretch]:
    """One stretch after the other, from coded messages in order."""
    now, first = None, False
    for batch in batches:
        for conv_id, turn, code, copies, part in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield now
                now = _Stretch(conv_id, part)
            if copies:
                now.add(turn, code, copies, first)
            first = not copies
    if now is not None:
        yield now


def _each_stretch(coded: DataFrame, fields: str, report: Callable[[_Stretch], tuple | None]) -> DataFrame:
    """``report`` of every stretch but those for which it is None, with columns ``fields``."""
    schema = T.StructType([coded.schema["conv_id"]] + T.StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        reports = (row for row in map(report, _stretches(batches)) if row is not None)
        while rows := list(islice(reports, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return coded.mapInArrow(run, schema)


def _cut_conversations(coded: DataFrame) -> tuple[dict, dict]:
    """How to repair the stretches of conversations that cross partitions, all at the same time.

    Returns, by partition and conversation, the costs behind each stretch that is
    continued, and the state in which each stretch begins.  A partition has at most two such
    stretches, so what comes to the driver is bounded by the number of partitions.
    """
    ends = coded.groupBy("part").agg(F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id")).alias("last"))
    parts = sorted(ends.collect(), key=lambda row: row["part"])
    chains = []
    for row, after in zip(parts, parts[1:]):
        if row["last"] == after["first"]:
            conv_id = row["last"]["conv_id"]
            if not chains or chains[-1][-1] != (row["part"], conv_id):
                chains.append([(row["part"], conv_id)])
            chains[-1].append((after["part"], conv_id))
    behind, begin = {}, {}
    if not chains:
        return behind, begin
    cut = {at for links in chains for at in links}
    own = F.struct("conv_id")
    edges = coded.join(F.broadcast(ends), "part").where(own.eqNullSafe(F.col("first")) | own.eqNullSafe(F.col("last")))
    edges = edges.select(coded.columns)

    def asked(question: Callable[[_Stretch], list[int]]) -> dict:
        report = lambda s: (s.conv_id, s.part, question(s)) if (s.part, s.conv_id) in cut else None
        return {(row["part"], row["conv_id"]): row["answer"] for row in _each_stretch(edges, "part int, answer array<int>", report).collect()}

    costs = possible_costs()
    number = {cost: i for i, cost in enumerate(costs)}
    turned = asked(lambda s: [number[costs_before(bytes(s.codes), cost)] for cost in costs])
    for links in chains:
        after = END
        for at, previous in zip(links[:0:-1], links[-2::-1]):
            after = behind[previous] = costs[turned[at][number[after]]]
    left = asked(lambda s: [walk(bytes(s.codes), behind.get((s.part, s.conv_id), END), state)[2] for state in range(4)])
    for links in chains:
        state = START
        for at in links:
            begin[at] = state
            state = left[at][state]
    return behind, begin


def _audits(messages: DataFrame) -> DataFrame:
    coded = _coded(messages)
    behind, begin = _cut_conversations(coded)
    fields = ("part int, audit string, cost long, blank long, duplicate long, truncated long, illegal long, turns long, "
              "first_role int, last_role int, first_turn long, last_turn long")
    names = ["conv_id"] + [field.split()[0] for field in fields.split(", ")]

    def repaired(stretch: _Stretch) -> tuple:
        at = stretch.part, stretch.conv_id
        stretch.repair(behind.get(at), begin.get(at, START))
        return tuple(getattr(stretch, name) for name in names)

    stretches = _each_stretch(coded, fields, repaired)
    before = Window.partitionBy("conv_id").orderBy("part")
    meeting = F.struct(F.lag("last_role").over(before).alias("a"), F.col("first_role").alias("b"))
    sound = F.lit(False)
    for a, b in SOUND_PAIRS:
        sound |= (meeting["a"] == a) & (meeting["b"] == b)
    joined = stretches.select(
        "*", (meeting["a"].isNotNull() & ~sound).cast("long").alias("_illegal"),
        F.coalesce((F.lag("last_turn").over(before) == F.col("first_turn")).cast("long"), F.lit(0)).alias("_same_turn"))
    span = F.max("last_turn") - F.min("first_turn") + 1 - F.sum(F.col("turns") - F.col("_same_turn"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda s: s["audit"]), "")
    return joined.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        F.sum(F.col("illegal") + F.col("_illegal")).alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))


def audits(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it.

    ``gaps`` counts turns missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count messages by their first fault; ``illegal`` counts neighbours whose roles
    may not follow each other.  ``audit`` names the edits in order and ``cost`` is their price.
    """
    return _audits(_messages(conversations))


def _apply(messages: DataFrame, audited: DataFrame) -> DataFrame:
    """Repaired messages: ``conv_id``, ``place`` from 1, ``role`` and ``text``.

    All rows of a conversation are in one partition, in order; they stream through it,
    an input batch at a time.
    """
    edits = audited.select("conv_id", F.col("audit").alias("role"), F.lit(0).alias("kind"))
    rows = messages.withColumn("kind", F.lit(1)).unionByName(edits, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER[1:], "key").select("conv_id", "kind", "role", "text")
    schema = T.StructType([messages.schema["conv_id"]] + T.StructType.fromDDL("place long, role string, text string").fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        conv_id, state, place, edits = None, START, 0, iter("")
        for batch in chain((piece for batch in batches for piece in pieces(batch, 3)), [None]):
            out = []

            def put(role, text):
                nonlocal state, place
                state, place = (SYSTEM if role[0] == "s" else USER if role[0] == "u" else ASSISTANT), place + 1
                out.append((conv_id, place, role, text))

            rows = zip(*(column.to_pylist() for column in batch.columns)) if batch else [(None, 0, "", None)]
            for own, kind, role, text in rows:
                if not kind:
                    for _ in edits:  # what is left are messages to insert at the end
                        put(ROLES[_following(state)], "")
                    conv_id, state, place, edits = own, START, 0, iter(role)
                    continue
                while (edit := next(edits)) == "I":
                    put(ROLES[_following(state)], "")
                if edit != "D":
                    put(role if edit == "K" else ROLES[_following(state)], text)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return ordered.mapInArrow(run, schema)


def repaired(conversations: DataFrame) -> DataFrame:
    """The messages of all conversations after their cheapest repair: ``conv_id``, ``place`` from 1, ``role`` and ``text``."""
    messages = _messages(conversations)
    return _apply(messages, _audits(messages))


def _digests(messages: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation's ``role:text`` lines, which arrive in order."""
    schema = T.StructType([messages.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        now, digest = None, None
        for batch in batches:
            out = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    if digest:
                        out.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "repaired_sha256": digest.hexdigest()}], arrow)

    return messages.mapInArrow(run, schema)


def repair_report(conversations: DataFrame) -> DataFrame:
    """``audits``, with ``repaired_sha256``: the digest of the repaired ``role:text`` lines of each conversation."""
    messages = _messages(conversations)
    audited = saved(_audits(messages), "audits")
    digests = _digests(_apply(messages, audited))
    return audited.alias("a").join(digests.alias("d"), F.col("a.conv_id").eqNullSafe(F.col("d.conv_id")), "left").select(
        "a.*", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
