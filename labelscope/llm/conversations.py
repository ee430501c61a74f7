"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A good conversation is an optional system turn followed by pairs of user and
assistant turns, or nothing. The cheapest edits that lead there are found by
dynamic programming over four states: nothing said yet, or the last turn kept
is a system, user or assistant turn.

Only the differences between the four costs steer the search, and few
combinations of them occur. So the effect of every block of three rows on
every combination is worked out once, and conversations are solved by looking
their blocks up. Costs are looked up from the last block to the first; the
edits are then read off the other way, so that of equally cheap repairs the
first in alphabetical order is found.

Rows are put in order by range, so a conversation of any length is spread
over tasks. Where one crosses from a task's rows to the next, a summary of
its part on either side (a few numbers a task) carries the costs over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from labelscope.plans.tables import written

INSERT, DELETE, REROLE, CUT_OFF = 3, 4, 3, 3
SYSTEM, USER, ASSISTANT, OTHER = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NONE, BLANK, REPEATED, TRUNCATED = range(4)
# Symbols 0 to 3 are sound turns by role and 4 to 7 truncated ones; then a turn that must go, and no turn at all.
GONE, NOTHING = 8, 9
BLOCK = 3
PIECE = 10_000

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_NEXT = {START: USER, AFTER_SYSTEM: USER, AFTER_USER: ASSISTANT, AFTER_ASSISTANT: USER}
_AFTER = {SYSTEM: AFTER_SYSTEM, USER: AFTER_USER, ASSISTANT: AFTER_ASSISTANT}


def _options(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """The edits that deal with one row, in alphabetical order: (letter, cost, state after it)."""
    if symbol == NOTHING:
        return [("", 0, state)]
    found = [("D", DELETE, state)]
    if symbol != GONE:
        role, extra = symbol % 4, CUT_OFF * (symbol // 4)
        if role == _NEXT[state] or (role == SYSTEM and state == START):
            found.append(("K", extra, _AFTER[role]))
        if role != _NEXT[state]:
            found.append(("R", REROLE + extra, _AFTER[_NEXT[state]]))
    return found


def _with_inserts(costs: list[float]) -> list[float]:
    """The cheapest way on from each state when turns may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[_AFTER[_NEXT[s]]]) for s, c in enumerate(costs)]
    return costs


def _read_off(symbol: int | None, state: int, costs: list[float], after: list[float]) -> tuple[str, int]:
    """The first of the cheapest edits in alphabetical order, inserted turns included, and the state they lead to."""
    letters = ""
    while True:
        if symbol is None:
            options = [("", 0, state)] if after[state] == costs[state] else []
        else:
            options = [x for x in _options(symbol, state) if x[1] + after[x[2]] == costs[state]]
        inserted = _AFTER[_NEXT[state]]
        if INSERT + costs[inserted] == costs[state]:
            options.append(("I", INSERT, inserted))
        letter, _, state = min(options)
        letters += letter
        if letter != "I":
            return letters, state


class Blocks:
    """For every combination of costs after a block, and every block: the combination before it, and its edits.

    ``before[costs][block]`` is the combination before the block;
    ``edits[costs][block][state]`` holds the edits' letters and the state after them.
    """

    def __init__(self):
        infinite = float("inf")
        self.finish = [0, infinite, infinite, 0]
        self.last = _with_inserts(self.finish)
        known, one = [self._normal(self.last)], {}
        for at in known:
            for symbol in range(NOTHING + 1):
                costs = _with_inserts([min(c + at[s] for _, c, s in _options(symbol, state)) for state in range(4)])
                one[at, symbol] = self._normal(costs), [_read_off(symbol, s, costs, list(at)) for s in range(4)]
                if one[at, symbol][0] not in known:
                    known.append(one[at, symbol][0])
        place = {at: k for k, at in enumerate(known)}
        self.before, self.edits = [], []
        for at in known:
            before, edits = {}, {}
            for block in product(range(NOTHING + 1), repeat=BLOCK):
                now, read = at, [("", s) for s in range(4)]
                for symbol in reversed(block):
                    now, step = one[now, symbol]
                    read = [(letters + read[s][0], read[s][1]) for letters, s in step]
                before[bytes(block)], edits[bytes(block)] = place[now], read
            self.before.append(before)
            self.edits.append(edits)

    @staticmethod
    def _normal(costs: list[float]) -> tuple[float, ...]:
        return tuple(c - min(costs) for c in costs)

    def trace(self, symbols: bytes, after: int, state: int, ends: bool) -> str:
        """The letters of the cheapest edits of consecutive rows."""
        blocks = _blocks(symbols)
        at = [after]
        for block in reversed(blocks):
            at.append(self.before[at[-1]][block])
        letters = []
        for block, costs in zip(blocks, at[-2::-1], strict=True):
            edit, state = self.edits[costs][block][state]
            letters.append(edit)
        if ends:
            letters.append(_read_off(None, state, self.last, self.finish)[0])
        return "".join(letters)

    def summary(self, symbols: bytes) -> tuple[list[int], list[int]]:
        """For every combination after the rows: the one before them, and the state that each state leads to."""
        at = np.arange(len(self.before))
        leads = np.tile(np.arange(4), (len(at), 1))
        for block in reversed(_blocks(symbols)):
            step = np.array([[s for _, s in self.edits[k][block]] for k in at])
            leads = np.take_along_axis(leads, step, 1)
            at = np.array([self.before[k][block] for k in at])
        return at.tolist(), leads.ravel().tolist()


def _blocks(symbols: bytes) -> list[bytes]:
    padded = bytes([NOTHING]) * (-len(symbols) % BLOCK) + symbols
    return [padded[k : k + BLOCK] for k in range(0, len(padded), BLOCK)]


@lru_cache(maxsize=1)
def block_table() -> Blocks:
    return Blocks()


def _marked(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns without nulls in role and text, with their place (nulls first), fault and a digest that equal turns share."""
    words = F.coalesce(F.col(text).cast("string"), F.lit(""))
    who = F.coalesce(F.col(role).cast("string"), F.lit(""))
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), who.alias("role"), words.alias("text"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(NONE)
    )
    conversation_id = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    content = F.concat_ws("\n", conversation_id, F.length("role"), F.concat("role", "text"))
    return rows.withColumn("fault", fault).withColumn("same", F.unhex(F.sha2(content, 256)))


ORDER = ["conv_id", "turn", "role", "opening", "same"]


def _in_order(marked: DataFrame) -> DataFrame:
    """One row for each distinct turn, without its text, with the number of the range (``part``) that holds it."""
    light = marked.select("conv_id", "turn", "role", F.left("text", F.lit(32)).alias("opening"), "same", "fault")
    turns = written(light.groupBy(*ORDER, "fault").agg(F.count("*").alias("copies")), "distinct-turns")
    at = F.coalesce("turn", F.lit(-(2**63)))
    again = turns.groupBy("same").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first")
    later = F.coalesce(at > F.col("first"), F.lit(False)) & (F.col("fault") != BLANK)
    rows = turns.join(again, "same", "left").select(*ORDER, F.when(later, REPEATED).otherwise(F.col("fault")).alias("fault"), "copies")
    return written(rows.repartitionByRange(*ORDER).withColumn("part", F.spark_partition_id()), "ordered-turns")


class _Stretch:
    """Consecutive rows of one conversation within one range."""

    def __init__(self, part: int, conversation):
        self.part, self.conversation = part, conversation
        self.turn, self.role, self.fault, self.same, self.copies = [], [], [], [], []

    def symbols(self) -> bytes:
        out = bytearray()
        for role, fault, copies in zip(self.role, self.fault, self.copies, strict=True):
            out.append(GONE if fault in (BLANK, REPEATED) else _kind(role) + 4 * (fault == TRUNCATED))
            out.extend(bytes([GONE]) * (copies - 1))
        return bytes(out)


def _kind(role: str) -> int:
    return {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1], OTHER)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Stretch]:
    held = None
    for batch in batches:
        names = ("part", "conv_id", "turn", "role", "fault", "same", "copies")
        for part, conversation, *row in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            if held is None or held.part != part or held.conversation != conversation:
                if held:
                    yield held
                held = _Stretch(part, conversation)
            for column, value in zip((held.turn, held.role, held.fault, held.same, held.copies), row, strict=True):
                column.append(value)
    if held:
        yield held


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summaries of the first and last stretch of every range, the only ones that can go on elsewhere."""
    found: list[_Stretch] = []
    for stretch in _stretches(batches):
        if len(found) > 1 and found[-1].part == found[-2].part == stretch.part:
            found[-1] = stretch
        else:
            found.append(stretch)
    rows = []
    for x in found:
        before, leads = block_table().summary(x.symbols())
        rows.append({"part": x.part, "conversation": repr(x.conversation), "before": before, "leads": leads, "role": _kind(x.role[-1]), "turn": x.turn[-1]})
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("conversation", pa.string()), ("before", pa.list_(pa.int32())), ("leads", pa.list_(pa.int32())), ("role", pa.int32()), ("turn", pa.int64())]))


def _carried(edges: list) -> dict[tuple[int, str], tuple]:
    """For each stretch that goes on elsewhere: (costs after it, state before it, ends here, role and turn before it)."""
    runs: list[list] = []
    for x in sorted(edges, key=lambda x: x.part):
        if runs and runs[-1][-1].part < x.part and runs[-1][-1].conversation == x.conversation:
            runs[-1].append(x)
        else:
            runs.append([x])
    carried = {}
    for run in runs:
        after = [0]
        for x in reversed(run[1:]):
            after.append(x.before[after[-1]])
        state, before = START, (None, None)
        for x, costs in zip(run, reversed(after), strict=True):
            carried[x.part, x.conversation] = (costs, state, x is run[-1], *before)
            state, before = x.leads[4 * costs + state], (x.role, x.turn)
    return carried


SOLVED = (
    "part int, piece int, first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, "
    "illegal long, cost long, audit string, kept array<struct<role: string, same: binary>>"
)


def _solved(stretch: _Stretch, after: int, state: int, ends: bool, role: int | None, turn: int | None) -> Iterator[dict]:
    """The edits of a stretch in pieces of bounded length, with the counts of what was wrong."""
    letters = iter(block_table().trace(stretch.symbols(), after, state, ends))
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

    def piece(n: int) -> dict:
        numbers = dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        return {"part": stretch.part, "piece": n, "first_turn": None, "last_turn": None, **numbers, "audit": [], "kept": []}

    out, number = piece(0), 0

    def edit(same: bytes | None, fault: int) -> None:
        """Carry out edits up to the one that deals with the present row."""
        nonlocal state
        for letter in letters:
            out["audit"].append(letter)
            if letter == "D":
                out["cost"] += DELETE
                return
            new = letter != "K"
            kind = _NEXT[state] if new else _kind(who)
            state = _AFTER[kind]
            out["kept"].append({"role": ROLES[kind] if new else None, "same": None if letter == "I" else same})
            out["cost"] += {"I": INSERT, "R": REROLE, "K": 0}[letter]
            if letter != "I":
                out["cost"] += CUT_OFF * (fault == TRUNCATED)
                return

    for at, who, fault, same, copies in zip(stretch.turn, stretch.role, stretch.fault, stretch.same, stretch.copies, strict=True):
        if at is not None:
            out["turns"] += at != turn
            out["first_turn"] = at if out["first_turn"] is None else out["first_turn"]
            out["last_turn"] = turn = at
        for copy in range(copies):
            kind = _kind(who)
            out["illegal"] += role is not None and (role, kind) not in legal
            role = kind
            found = REPEATED if copy and fault != BLANK else fault
            for name, value in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", TRUNCATED)):
                out[name] += found == value
            edit(same, found)
            if len(out["audit"]) >= PIECE:
                yield out
                number += 1
                out = piece(number)
    edit(None, NONE)
    yield out


def repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation: (pieces, rows).

    Turns are taken by their number, nulls first, and those of one number by
    role and text. Null roles and texts count as empty; rows with a null
    conversation id form one conversation. A turn without a word, or equal in
    role and text to an earlier one, must be deleted (cost 4). Others may be
    kept, given the role of user or assistant (3) or deleted (4); keeping one
    that does not end in ``.``, ``!`` or ``?`` costs 3 more. Turns without
    text may be inserted anywhere (3). ``audit`` holds the edits' first
    letters (K, R, D, I) in order.

    ``pieces`` has the counts and edits of up to some 10,000 rows of a
    conversation each, in the order of (part, piece); see ``summaries``.
    ``rows`` is the repaired text: (conv_id, part, piece, place, role, text).
    An empty table gives two empty ones.
    """
    marked = _marked(turns, conversation, turn, role, text)
    ordered = _in_order(marked)
    by_range = ordered.repartition("part").sortWithinPartitions("part", *ORDER)
    edges = by_range.mapInArrow(_edges, "part int, conversation string, before array<int>, leads array<int>, role int, turn long")
    carried = _carried(edges.collect())  # at most two rows for each range
    solved = f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, {SOLVED}"
    shape = to_arrow_schema(StructType.fromDDL(solved))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for stretch in _stretches(batches):
            known = carried.get((stretch.part, repr(stretch.conversation)), (0, START, True, None, None))
            for piece in _solved(stretch, *known):
                held.append({"conv_id": stretch.conversation, **piece, "audit": "".join(piece["audit"])})
                if len(held) >= 1000 or len(piece["audit"]) > 1000:
                    yield pa.RecordBatch.from_pylist(held, shape)
                    held = []
        yield pa.RecordBatch.from_pylist(held, shape)

    pieces = written(by_range.mapInArrow(solve, solved), "repairs")
    kept = pieces.select("conv_id", "part", "piece", F.posexplode("kept").alias("place", "turn"))
    kept = kept.select("conv_id", "part", "piece", "place", F.col("turn.role").alias("new_role"), F.col("turn.same").alias("same"))
    texts = marked.groupBy("same").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    found = kept.where("same IS NOT NULL").join(texts, "same").withColumn("role", F.coalesce("new_role", "role"))
    columns = ["conv_id", "part", "piece", "place", "role", "text"]
    added = kept.where("same IS NULL").withColumn("text", F.lit("")).withColumnRenamed("new_role", "role")
    return pieces, found.select(*columns).unionByName(added.select(*columns))


def summaries(pieces: DataFrame, rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong, the edits and their cost, and the SHA-256 of its repaired text.

    The ids in ``conversations`` are reported even if they have no turns:
    with zeros, no edits and the hash of an empty text.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring turns whose roles may not follow each other.
    The text hashed is ``role:text`` of every turn, joined by line feeds.
    """
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    edits = F.sort_array(F.collect_list(F.when(F.col("audit") != "", F.struct("part", "piece", "audit"))))
    gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0))
    marks = pieces.select("conv_id", "part", "piece", "first_turn", "last_turn", "turns", *counts, "audit", F.lit(None).cast("string").alias("digest"))
    both = marks.unionByName(_digests(rows), allowMissingColumns=True)
    if conversations is not None:
        both = both.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return both.groupBy("conv_id").agg(
        gaps.cast("long").alias("gaps"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.array_join(F.transform(edits, lambda x: x["audit"]), "").alias("audit"),
        F.coalesce(F.max("digest"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def _digests(rows: DataFrame) -> DataFrame:
    """(conv_id, digest): each conversation's turns pass through one hash in order, a batch at a time."""
    order = ["conv_id", "part", "piece", "place"]
    lines = rows.select(*order, F.concat_ws(":", "role", "text").alias("line")).repartition("conv_id").sortWithinPartitions(*order)
    kind = rows.schema["conv_id"].dataType
    shape = to_arrow_schema(StructType().add("conv_id", kind).add("digest", StringType()))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest, done = None, None, []
        for batch in batches:
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if digest is None or conversation != held:
                    if digest:
                        done.append({"conv_id": held, "digest": digest.hexdigest()})
                    held, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pylist(done, shape)
            done = []
        yield pa.RecordBatch.from_pylist([{"conv_id": held, "digest": digest.hexdigest()}] if digest else [], shape)

    return lines.mapInArrow(hashed, f"conv_id {kind.simpleString()}, digest string")
