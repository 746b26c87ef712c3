"""Conversations that others continue go, the rest become texts. All chats are made up for the tests."""

import random

from tidemark.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, h string, section string"


def texts_by_hand(rows):
    """The definition, by comparing every conversation with every other one."""
    turns = {}
    for conv_id, *turn in {r[:4] for r in rows if r[0] is not None}:
        turns.setdefault(conv_id, []).append(tuple((v is not None, v) for v in turn))
    said = {k: [(role[1], text[1]) for _, role, text in sorted(t)] for k, t in turns.items()}
    return {(k, len(own), "".join(f"<|{'unknown' if role is None else role}|>\n{text or ''}\n" for role, text in own))
            for k, own in said.items()
            if not any(other[:len(own)] == own and (len(other) > len(own) or j < k)
                       for j, other in said.items() if j != k)}


def formatted(spark, rows):
    return {tuple(r) for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_texts_equal_those_found_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(chat, "SECTION", 3)  # most conversations then span several sections
    rnd = random.Random(3)
    rows = []
    for conv_id in range(120):
        first = rnd.choice([0, 1, 7])
        for turn in range(rnd.randint(1, 8)):
            number = rnd.choice([first + turn] * 8 + [first, None])  # tied and missing turn numbers
            rows.append((conv_id, number, rnd.choice(["user", "user", None]), rnd.choice(["a", "a", "a", "", None]),
                         "own", "own"))
    rows += rows[:50] + [(None, 0, "user", "a", None, None)]
    assert formatted(spark, rows) == texts_by_hand(rows)


def test_a_long_conversation_is_one_text(spark):
    rows = [(k, turn, "user", str(turn), None, None) for k, turns in ((1, 2500), (2, 1500)) for turn in range(turns)]
    (conv_id, n_turns, text), = formatted(spark, rows)
    assert (conv_id, n_turns) == (1, 2500) and text == "".join(f"<|user|>\n{k}\n" for k in range(2500))


def test_no_conversations(spark):
    assert formatted(spark, []) == set()
