"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong role.

A whole conversation has at most one system turn, at its start, and then pairs of a user and an
assistant turn: `(s?(ua)+)?` in role initials, or nothing. Each turn is kept, given another role or
deleted, and empty turns can be inserted; every edit has a cost. The repair is the cheapest list of
edits, and among equals the one whose initials (D, I, K, R) come first in ASCII order.

It is found by weighted CYK parsing over spans of turns. A cell holds, for each category of role
sequences, the least (cost, edits) that turn the span into one; a category is the first and last role of
a sequence, or none for the empty one. The grammar in Chomsky normal form has a rule XZ -> XY Y'Z for
each pair Y Y' that may stand side by side. Leaves are closed under insertion: up to two turns are
inserted on either side. Any piece of a whole conversation has a category, so one way to halve a span
finds its best parse, and spans are combined bottom-up: single turns, then pairs, fours and so on.

Turns are sorted over all tasks by conversation and turn, so a long conversation is cut into pieces
that several tasks hold. Only a few bytes per turn meet for the parse; the texts then follow their
pieces, and the digest runs over them in order, so no task holds all texts of a conversation.

Defined cases: a null role or text counts as an empty one; null turns come first; turns with one number
are ordered by role and text. Rows that are equal in all columns are repeated turns. Roles other than
those whose initial is s, u or a cannot be kept. Other columns are ignored; an empty table has no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged, text_or_empty

#: Costs of edits and of leaving a cut-off turn in place.
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
#: Role initials that may follow each other.
NEIGHBOURS = {"su", "ua", "au"}
#: Sequences that are whole conversations, by first and last role.
WHOLE = ("", "sa", "ua")

#: Turns and characters in one piece of a conversation; they bound memory only.
_PIECE_TURNS, _PIECE_CHARACTERS = 10_000, 4_000_000

#: A character other than the space, tab, line feed, vertical tab, form feed and carriage return; the last one ends the text.
_LAST_SIGN = r"(?s)([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z"

Cell = dict[str, tuple[int, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """The cheapest way to each category from two adjacent spans."""
    out: Cell = {}
    for x, (cost_x, edits_x) in left.items():
        for y, (cost_y, edits_y) in right.items():
            if x and y and x[1] + y[0] not in NEIGHBOURS:
                continue
            category = x[0] + y[1] if x and y else x or y
            found = (cost_x + cost_y, edits_x + edits_y)
            if category not in out or found < out[category]:
                out[category] = found
    return out


_ONE_INSERTED: Cell = {"": (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "I")}
_INSERTED = _join(_ONE_INSERTED, _ONE_INSERTED)


@lru_cache(maxsize=None)
def _leaf(turn: str) -> Cell:
    """One turn, written as its role's initial, in upper case if it is cut off, or `-` if it must go."""
    edits: Cell = {"": (DELETE, "D")}
    if turn != "-":
        left = LEFT_TRUNCATED if turn.isupper() else 0
        edits |= {"uu": (REROLE + left, "R"), "aa": (REROLE + left, "R")}
        if (role := turn.lower()) in "sua":
            edits[2 * role] = (left, "K")
    return _join(_join(_INSERTED, edits), _INSERTED)


@lru_cache(maxsize=50_000)
def _short_span(turns: str) -> Cell:
    half = len(turns) // 2
    return _join(_short_span(turns[:half]), _short_span(turns[half:])) if half else _leaf(turns)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; `turns` has one character per turn, see `_leaf`; other roles are `x`."""
    spans = [_short_span(turns[i : i + 8]) for i in range(0, len(turns), 8)] or [{"": (0, "")}]
    while len(spans) > 1:
        spans = [_join(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][c] for c in WHOLE if c in spans[0])


def _roles(turns: str, edits: str) -> list[str]:
    """What becomes of each turn: `-` deleted, `k` kept, `u` or `a` for a new role; inserted turns stand in upper case before it."""
    out, before, last, at = [], "", "", 0
    for edit in edits:
        role = "a" if last == "u" else "u"
        if edit == "I":
            before, last = before + role.upper(), role
            continue
        if edit == "K":
            last = turns[at].lower()
        elif edit == "R":
            last = role
        out.append(before + {"D": "-", "K": "k", "R": role}[edit])
        before, at = "", at + 1
    if before:
        out[-1] += before
    return out


_PIECE = "part int, piece int, first_turn long, last_turn long, n_turns long, initials array<string>, faults array<string>, copies array<long>, digests array<binary>"
_PIECES = f"conv_id string, {_PIECE}, roles array<string>, texts array<string>"


def _pieces(turns: DataFrame) -> DataFrame:
    """Turns in order, in rows of many turns; no row holds turns of two conversations."""
    text, role = text_or_empty("text"), text_or_empty("role")
    last = F.regexp_extract(text, _LAST_SIGN, 1)
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    digest = F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256))
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), "copies", digest.alias("digest"), "role", "text")
    schema = pa.schema(
        [("conv_id", pa.string()), ("part", pa.int32()), ("piece", pa.int32()), *[(c, pa.int64()) for c in ("first_turn", "last_turn", "n_turns")]]
        + [("initials", pa.list_(pa.string())), ("faults", pa.list_(pa.string())), ("copies", pa.list_(pa.int64())), ("digests", pa.list_(pa.binary()))]
        + [("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))]
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n, done = TaskContext.get().partitionId(), 0, []
        held, characters, conversation, waiting = [], 0, None, 0

        def close() -> None:
            nonlocal n, held, characters
            numbers = [t for t in (r[0] for r in held) if t is not None]
            ends = (numbers[0], numbers[-1]) if numbers else (None, None)
            done.append((conversation, part, n, *ends, len(set(numbers)), *map(list, list(zip(*held, strict=True))[1:])))
            n, held, characters = n + 1, [], 0

        for batch in batches:
            for conv_id, *turn in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                if held and (conv_id != conversation or len(held) >= _PIECE_TURNS or characters >= _PIECE_CHARACTERS):
                    close()
                conversation = conv_id
                held.append(turn)
                characters += len(turn[-1])
                waiting += len(turn[-1])
                if waiting > _PIECE_CHARACTERS and done:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
                    done, waiting = [], 0
        if held:
            close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)

    return staged(rows.mapInArrow(gather, _PIECES), "conversation-pieces")


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_FOUND = f"struct<{', '.join(f'{c}:long' for c in _COUNTS)}, audit:string, fates:array<array<string>>>"


def _judge(pieces: list[dict]) -> dict:
    """Faults and cheapest repair of one conversation, given its pieces in order."""
    seen: set[bytes] = set()
    turns, initials, counted = [], [], dict.fromkeys(_COUNTS, 0)
    numbers = [(p["first_turn"], p["last_turn"], p["n_turns"]) for p in pieces if p["n_turns"]]
    for p in pieces:
        for initial, fault, copies, digest in zip(p["initials"], p["faults"], p["copies"], p["digests"], strict=True):
            fault = "duplicate" if digest in seen and fault != "blank" else fault
            seen.add(digest)
            role = initial if initial in ("s", "u", "a") else "x"
            turns.append("-" if fault in ("blank", "duplicate") else role.upper() if fault else role)
            if fault:
                counted[fault] += 1
            again = "blank" if fault == "blank" else "duplicate"
            counted[again] += copies - 1
            turns.append("-" * (copies - 1))
            initials.append(role * copies)
    roles = "".join(initials)
    counted["illegal"] = sum(roles[i : i + 2] not in NEIGHBOURS for i in range(len(roles) - 1))
    if numbers:
        # A turn number that ends one piece and starts the next is counted in both.
        shared = sum(a[1] == b[0] for a, b in zip(numbers, numbers[1:], strict=False))
        counted["gaps"] = numbers[-1][1] - numbers[0][0] + 1 - sum(n for _, _, n in numbers) + shared
    turns = "".join(turns)
    counted["cost"], audit = cheapest_repair(turns)
    fates, at, every = [], 0, _roles(turns, audit)
    for p in pieces:
        fates.append([])
        for copies in p["copies"]:
            fates[-1].append("".join(every[at : at + copies]))
            at += copies
    return counted | {"audit": audit, "fates": fates}


def _judged(conversations: pa.Array) -> pa.Array:
    kind = pa.struct([*[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("fates", pa.list_(pa.list_(pa.string())))])
    return pa.array([_judge(pieces) for pieces in conversations.to_pylist()], kind)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation. `turns`: conv_id, turn, role, text.

    Columns: conv_id (text), gaps (missing turn numbers), blank, duplicate and truncated (turns by their first
    fault), illegal (neighbours whose roles may not follow each other), cost, audit (initials of the edits) and
    repaired_sha256 (of the repaired `role:text` lines).
    """
    pieces = _pieces(turns)
    narrow = [c.split()[0] for c in _PIECE.split(", ")]
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*narrow))).alias("pieces"))
    judged = whole.select("conv_id", "pieces.part", "pieces.piece", F.arrow_udf(_judged, _FOUND)("pieces").alias("found"))
    judged = judged.select("conv_id", "found.*", F.arrays_zip("part", "piece", F.col("found.fates").alias("fate")).alias("placed")).drop("fates")
    results = ["conv_id", *_COUNTS, "audit"]
    # The results ride on the first piece of each conversation.
    fates = judged.select(F.posexplode("placed").alias("at", "p"), *results)
    fates = fates.select("p.part", "p.piece", "p.fate", *[F.when(F.col("at") == 0, F.col(c)).alias(c) for c in results], F.col("conv_id").alias("_conv"))
    rows = fates.join(pieces.select("part", "piece", "roles", "texts"), ["part", "piece"])
    rows = rows.repartition("_conv").sortWithinPartitions("_conv", "part", "piece").select(*results, "fate", "roles", "texts")
    names = {"-": "", "u": "user", "a": "assistant"}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, first = None, hashlib.sha256(), True

        def line(role: str, text: str) -> None:
            nonlocal first
            running.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["audit"] is not None:
                    if current:
                        done.append(current | {"repaired_sha256": running.hexdigest()})
                    current, running, first = {c: row[c] for c in results}, hashlib.sha256(), True
                for fate, role, text in zip(row["fate"], row["roles"], row["texts"], strict=True):
                    for sign in fate:
                        if sign.isupper():
                            line(names[sign.lower()], "")
                        elif sign != "-":
                            line(names.get(sign, role), text)
            yield pa.RecordBatch.from_pylist(done, out)
        if current:
            yield pa.RecordBatch.from_pylist([current | {"repaired_sha256": running.hexdigest()}], out)

    out = pa.schema([("conv_id", pa.string()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return rows.mapInArrow(digest, f"conv_id string, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string")
