"""Conversation repair against a plain search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from tidemark.llm import conversation_repair
from tidemark.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\x0b\x0c\r"
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, hash) of one conversation's (turn, role, text)."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(WHITE)
        faults.append(
            "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        )
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple:
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        forced = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[forced]
        if inserted < 2:
            cost, audit, lines = best(i, forced, inserted + 1)
            options.append((cost + 2, "I" + audit, (f"{name}:", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, lines = best(i + 1, last, 0)
            options.append((cost + 3, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                if role[:1] and role[:1] in MAY_FOLLOW[last]:
                    cost, audit, lines = best(i + 1, role[:1], 0)
                    options.append((cost + cut, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = best(i + 1, forced, 0)
                options.append((cost + 2 + cut, "R" + audit, (f"{name}:{text}", *lines)))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_conversations(lengths: list[int]) -> list[tuple]:
    pick, rows = random.Random(5), []
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    texts = ["Fine.", "Why?", "cut off", "Done!  \n", "", " \t", None, "é…", "Yes. "]
    for conv_id, length in enumerate(lengths):
        for turn in range(length):
            text = pick.choice(texts) if pick.random() < 0.4 else f"Line {turn}."
            rows.append((conv_id, pick.choice([turn, turn, turn, turn + 3, None]), pick.choice(roles), text))
            if pick.random() < 0.1:
                rows.append(rows[-1])
    pick.shuffle(rows)
    return rows


def results(found) -> dict:
    return {r["conv_id"]: tuple(r)[1:] for r in found.collect()}


@pytest.mark.parametrize("block_bits", [14, 2])
def test_repairs_match_a_plain_search(spark, monkeypatch, block_bits):
    """Blocks of four rows cut most conversations; the result is the same."""
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", block_bits)
    rows = made_up_conversations([*range(1, 12)] * 6 + [120])
    found = results(repair_conversations(spark.createDataFrame(rows, SCHEMA).withColumn("edits", F.lit(1))))
    for conv_id in {r[0] for r in rows}:
        assert found[conv_id] == plain_repair([r[1:] for r in rows if r[0] == conv_id]), conv_id


def test_a_whole_conversation_is_kept(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    text = "system:Be kind.\nuser:Hi!\nassistant:Hello."
    expected = (0, 0, 0, 0, 0, 0, "KKK", hashlib.sha256(text.encode()).hexdigest())
    assert results(repair_conversations(spark.createDataFrame(rows, SCHEMA))) == {1: expected}


def test_conversations_without_turns_and_without_id(spark):
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    empty = spark.createDataFrame([], SCHEMA)
    assert results(repair_conversations(empty)) == {}
    assert results(repair_conversations(empty, spark.createDataFrame([(7,), (None,)], "conv_id long"))) == {7: nothing, None: nothing}
    rows = [(None, None, "user", "Long. " * 100_000), (None, None, "assistant", "Right.")]
    assert results(repair_conversations(spark.createDataFrame(rows, SCHEMA)))[None] == plain_repair([r[1:] for r in rows])
