"""Repair of the turn structure of conversations, at the least cost.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, assistant last; an empty one is sound too. The repair may
keep a turn (0), give it the role user or assistant (2), delete it (3) or insert
an empty turn of either role (2). Blank turns and repeats of an earlier turn are
always deleted; a turn that breaks off without a full stop costs 1 more unless
it is deleted. Of the cheapest repairs, the one whose letters (D, I, K, R for
delete, insert, keep, change of role) come first in ASCII order is taken.

One whole number stands for each way to repair the turns read so far. Its high
digits are the cost; below them every turn has two digits of base 5 at a place of
its own, for a turn inserted before it and for its own edit, and unused digits
are zero. Letters so written compare as the strings do, because no turn's letters
begin another's. So the smallest number is the cheapest and first repair, and a
table of edges, which only adds and takes minima, finds it.

Conversations are read as a stream, one task for each: a conversation's turns
have one order. A task holds the turns whose edit is still open (rarely more than
``WINDOW``) and 16 bytes for each distinct message of the conversation at hand.

Turns are read by number, nulls first, then by role and text. A null role or text
is an empty one, and null identifiers are one conversation. Only the four columns
``conv_id``, ``turn``, ``role`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.llm.batches import SLICE_BYTES

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP_COST, ROLE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 0, 2, 2, 3, 1
#: Turns that wait for their edit before the ones that are settled leave.
WINDOW = 64

#: What a sound conversation's last turn can be.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that must follow; a system turn can also begin.
NEXT = {BEGIN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: A way that ends in the second state and costs more than one in the first by over this much is never cheapest.
MARGIN = {(ASSISTANT, BEGIN): 3, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 2, (USER, ASSISTANT): 2, (USER, SYSTEM): 2,
          (USER, BEGIN): 5, (BEGIN, ASSISTANT): 0, (BEGIN, SYSTEM): 0, (BEGIN, USER): 2}

LETTERS = "\0DIKR"
DIGITS = 25


def _digits(letters: str) -> int:
    return LETTERS.index(letters[0]) * 5 + LETTERS.index(letters[1:] or "\0")


def _edges(initial: str, truncated: bool) -> list[tuple[int, int, int, int]]:
    """(state before, state after, cost, digits) of the edits of a turn whose role begins with ``initial``."""
    edges = [(state, state, DELETE_COST, _digits("D")) for state in NEXT]
    for state in NEXT:
        for before, start, cost in (("", state, 0), ("I", NEXT[state], INSERT_COST)):
            cost += TRUNCATED_COST * truncated
            if initial == "s" and start == BEGIN:
                edges.append((state, SYSTEM, cost + KEEP_COST, _digits(before + "K")))
            if ROLES[NEXT[start]][0] == initial:
                edges.append((state, NEXT[start], cost + KEEP_COST, _digits(before + "K")))
            else:
                edges.append((state, NEXT[start], cost + ROLE_COST, _digits(before + "R")))
    return edges


EDGES = {(initial, truncated): _edges(initial, truncated) for initial in ("s", "u", "a", "") for truncated in (False, True)}
ONLY_DELETE = [(state, state, DELETE_COST, _digits("D")) for state in NEXT]


@dataclass(slots=True)
class Turn:
    number: int | None
    role: str
    text: str
    fault: str | None = None


@dataclass(slots=True)
class Edit:
    """A letter, the turn as repaired (for a deletion, as it was) and the turn that it comes from."""
    letter: str
    role: str
    text: str
    turn: Turn | None


class Repair:
    """Takes the turns of one conversation in order and gives back their edits."""

    def __init__(self, window: int = WINDOW):
        self.width = window + 1
        self.waiting: list[Turn] = []
        self.settled = BEGIN
        self.ways = {BEGIN: 0}
        self.seen: set[bytes] = set()
        self.cost = 0

    def fault_of(self, role: str, text: str) -> str | None:
        said = text.rstrip(WHITE_SPACE)
        if not said:
            return "blank"
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if digest in self.seen:
            return "duplicate"
        self.seen.add(digest)
        return None if said[-1] in ".!?" else "truncated"

    def add(self, turn: Turn) -> Iterator[Edit]:
        turn.fault = self.fault_of(turn.role, turn.text)
        initial = turn.role[:1] if turn.role[:1] in ("s", "u", "a") else ""
        edges = ONLY_DELETE if turn.fault in ("blank", "duplicate") else EDGES[initial, turn.fault == "truncated"]
        unit, place = DIGITS ** self.width, DIGITS ** (self.width - 1 - len(self.waiting))
        ways: dict[int, int] = {}
        for before, after, cost, digits in edges:
            if before in self.ways:
                way = self.ways[before] + cost * unit + digits * place
                if after not in ways or way < ways[after]:
                    ways[after] = way
        self.ways = ways
        self.waiting.append(turn)
        if len(self.waiting) == self.width - 1:
            yield from self.settle()

    def settle(self) -> Iterator[Edit]:
        """Give the first edits that all ways share, and drop ways that can no longer be cheapest."""
        unit = DIGITS ** self.width
        costs = {state: way // unit for state, way in self.ways.items()}
        ways = {state: way for state, way in self.ways.items()
                if not any(costs[state] > cost + MARGIN.get((other, state), costs[state]) for other, cost in costs.items())}
        low, shared = [way % unit for way in ways.values()], 0
        while shared < len(self.waiting) and len({n // DIGITS ** (self.width - 1 - shared) for n in low}) == 1:
            shared += 1
        if shared:
            yield from self.take(low[0], shared)
        else:
            self.width *= 2
        # What is left moves to the first places.
        rest = unit // DIGITS ** shared
        self.ways = {state: way // unit * DIGITS ** self.width + way % rest * (DIGITS ** self.width // rest) for state, way in ways.items()}

    def take(self, digits: int, count: int) -> Iterator[Edit]:
        """The edits of the first ``count`` waiting turns, as ``digits`` has them."""
        for i, turn in enumerate(self.waiting[:count]):
            first, second = divmod(digits // DIGITS ** (self.width - 1 - i) % DIGITS, 5)
            if LETTERS[first] == "I":
                yield self.insert()
            letter = LETTERS[second or first]
            if letter == "D":
                yield Edit(letter, turn.role, turn.text, turn)
            elif letter == "K" and turn.role[0] == "s":
                self.settled = SYSTEM
                yield Edit(letter, turn.role, turn.text, turn)
            else:
                self.settled = NEXT[self.settled]
                yield Edit(letter, turn.role if letter == "K" else ROLES[self.settled], turn.text, turn)
        self.waiting = self.waiting[count:]

    def insert(self) -> Edit:
        self.settled = NEXT[self.settled]
        return Edit("I", ROLES[self.settled], "", None)

    def end(self) -> Iterator[Edit]:
        """The edits still open, once all turns are in."""
        unit, place = DIGITS ** self.width, DIGITS ** (self.width - 1 - len(self.waiting))
        ends = [self.ways[state] for state in (BEGIN, ASSISTANT) if state in self.ways]
        if USER in self.ways:
            ends.append(self.ways[USER] + INSERT_COST * unit + _digits("I") * place)
        self.cost, digits = divmod(min(ends), unit)
        yield from self.take(digits, len(self.waiting))
        if digits % (place * DIGITS) // place:
            yield self.insert()


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Each identifier with its turns, from rows that are sorted by identifier."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        yield conversation, (Turn(number, role or "", text or "") for _, number, role, text in turns)


def _in_order(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text")


def _with_columns(turns: DataFrame, columns: str) -> StructType:
    return StructType([turns.schema["conv_id"], *StructType.fromDDL(columns).fields])


def _batches(rows: Iterable[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + size_of(row)
        if size > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit of ``turns``: ``conv_id``, ``place``, ``edit``, ``role``, ``text``, ``turn``, ``fault``.

    ``place`` counts the edits of a conversation from 0. The repaired
    conversation is the rows whose ``edit`` is not D, in order of ``place``.
    ``turn`` is null for inserted turns; ``fault`` is blank, duplicate,
    truncated or null.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = _with_columns(turns, "place long, edit string, role string, text string, turn long, fault string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation, said in _conversations(batches):
                repair = Repair()
                edits = (edit for turn in said for edit in repair.add(turn))
                place = -1
                for place, e in enumerate(edits):
                    yield conversation, place, e.letter, e.role, e.text, e.turn and e.turn.number, e.turn and e.turn.fault
                for place, e in enumerate(repair.end(), place + 1):
                    yield conversation, place, e.letter, e.role, e.text, e.turn and e.turn.number, e.turn and e.turn.fault

        return _batches(rows(), arrow, lambda row: len(row[4]))

    return _in_order(turns).mapInArrow(run, schema)


class _Report:
    """Counts over the turns and edits of one conversation."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.numbers, self.first, self.last, self.illegal, self.before = 0, None, None, 0, None
        self.letters: list[str] = []
        self.digest = hashlib.sha256()
        self.kept = 0

    def read(self, turns: Iterable[Turn]) -> Iterator[Turn]:
        for turn in turns:
            if turn.number is not None and turn.number != self.last:
                self.first = turn.number if self.first is None else self.first
                self.last, self.numbers = turn.number, self.numbers + 1
            initial = turn.role[:1]
            if self.before is not None and self.before + initial not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = initial
            yield turn

    def write(self, edits: Iterable[Edit]) -> None:
        for edit in edits:
            self.letters.append(edit.letter)
            if edit.turn and edit.turn.fault:
                self.faults[edit.turn.fault] += 1
            if edit.letter != "D":
                self.digest.update(f"{chr(10) * (self.kept > 0)}{edit.role}:{edit.text}".encode())
                self.kept += 1

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.numbers


def repair_report(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns``, what was wrong and what the repair did.

    Columns: ``conv_id``; ``gaps``, the numbers missing between the first and
    last turn; ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal``
    neighbours by role; ``cost``; ``audit``, the edits' letters; and
    ``repaired_sha256``, the digest of the repaired lines ``role:text``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = _with_columns(turns, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation, said in _conversations(batches):
                repair, report = Repair(), _Report()
                report.write(edit for turn in report.read(said) for edit in repair.add(turn))
                report.write(repair.end())
                yield (conversation, report.gaps, *report.faults.values(), report.illegal, repair.cost, "".join(report.letters),
                       report.digest.hexdigest())

        return _batches(rows(), arrow, lambda row: len(row[7]))

    return _in_order(turns).mapInArrow(run, schema)
