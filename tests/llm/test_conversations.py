"""Repair of conversations against a search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

from ledgerspark.llm import conversations
from ledgerspark.llm.conversations import cheapest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def searched(turns: str) -> tuple[int, str]:
    """The cheapest repair, found turn by turn: after each, the least cost and edits for each last role."""

    def inserted(reached: dict) -> dict:
        for _ in range(3):
            for last, (cost, edits) in list(reached.items()):
                role = "a" if last == "u" else "u"
                reached[role] = min(reached.get(role, (10**9, "")), (cost + 5, edits + "I"))
        return reached

    reached = inserted({"": (0, "")})
    for turn in turns:
        new: dict = {}

        def reach(last: str, cost: int, edits: str, new: dict = new) -> None:
            new[last] = min(new.get(last, (10**9, "")), (cost, edits))

        for last, (cost, edits) in reached.items():
            reach(last, cost + 2, edits + "D")
            if turn != "-":
                left, following = 5 * turn.isupper(), "a" if last == "u" else "u"
                reach(following, cost + 1 + left, edits + "R")
                if turn.lower() == following or (turn.lower() == "s" and edits.count("D") == len(edits)):
                    reach(turn.lower(), cost + left, edits + "K")
        reached = inserted(new)
    return min(reached[last] for last in ("", "a") if last in reached)


def test_repair_of_all_short_conversations_is_the_cheapest():
    for n in range(6):
        for turns in map("".join, itertools.product("suaUA-x", repeat=n)):
            assert cheapest_repair(turns) == searched(turns), turns


def test_repair_of_long_conversations_is_the_cheapest():
    rng = random.Random(5)
    for n in (17, 100, 399, 3000):
        turns = "".join(rng.choices("suaUASx-", [1, 20, 20, 2, 2, 1, 1, 3], k=n))
        assert cheapest_repair(turns) == searched(turns)


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Hi."), (2, 2, "user", "Hello."), (2, 2, "user", "Hello."), (2, 5, "assistant", " \t"),
        (3, None, None, None), (3, None, "tool", "Done."), (3, 7, "user", "cut off"),
        (4, 1, "user", "Hi."), (4, 2, "assistant", "Yes.\n"), (4, 3, "user", "Hi."), (4, 4, "assistant", "No.\x0b"),
    ]
    found = {int(r.conv_id): r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Why?", "assistant:So."))
    assert found[2][1:] == (3, 1, 1, 0, 2, 5, "KRDD", digest("user:Hi.", "assistant:Hello."))
    assert found[3][1:] == (0, 1, 0, 1, 2, 6, "DDD", digest())
    # The repeated question goes, and with it one answer.
    assert found[4][1:] == (0, 0, 1, 0, 0, 4, "KDDK", digest("user:Hi.", "assistant:No.\x0b"))


def test_a_conversation_in_many_pieces_is_one(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(7, i // 2, rng.choice(["user", "assistant"]), rng.choice(["Yes.", "No.", "Maybe", f"Turn {i}."])) for i in range(600)]
    rows += [(8, 1, "user", "The same again.")] * 500 + [(i, 0, "user", "Hi.") for i in range(20, 60)]
    table = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(repair_conversations(table.coalesce(1)).collect())
    monkeypatch.setattr(conversations, "_PIECE_TURNS", 7)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that all partitions of the sort stay apart
    try:
        assert sorted(repair_conversations(table).collect()) == whole
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(whole) == 42
    assert next(r for r in whole if r.conv_id == "8")[1:7] == (0, 0, 499, 0, 499, 1000)


def test_empty_table_and_other_columns(spark):
    empty = spark.createDataFrame([], SCHEMA + ", part string, audit string, texts string")
    assert repair_conversations(empty).collect() == []
    row = spark.createDataFrame([(1, 0, "user", "x" * 3_000_000 + "."), (1, 1, "assistant", "Yes!")], SCHEMA)
    row = row.selectExpr("*", "'a' part", "'b' audit", "'c' copies", "'d' digest")
    assert repair_conversations(row).first().audit == "KK"
