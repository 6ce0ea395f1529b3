"""Conversation repair against a search over all edits, and on odd conversations. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush
from itertools import pairwise

from shelfcast.llm import conversation_repair
from shelfcast.llm.conversation_repair import best_route, conversation_digests, repair_conversations, ways_through

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """What repair_conversations reports of one conversation, by trying all edits, cheapest and ASCII-least first."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, counts, faults = set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), []
    for _, role, text in rows:
        kept = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, lines = heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at < len(rows):
            _, role, text = rows[at]
            heappush(queue, (cost + 3, audit + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                late = faults[at] == "truncated"
                heappush(queue, (cost + late, audit + "K", at + 1, roles + (role[:1] or "x"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heappush(queue, (cost + 2 + late, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))
        for new in ("user", "assistant"):
            heappush(queue, (cost + 2, audit + "I", at, roles + new[0], (*lines, f"{new}:")))
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def repaired(spark, rows):
    report, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, empty)) for r in report.collect()}


def drawn_turns(draw, n):
    roles = ["user", "assistant"] * 6 + ["system", "tool", " "]
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "Fine. "] + [f"Line {i}." for i in range(12)]
    start = ["system"] if draw.random() < 0.4 else []
    return [
        (draw.choice([None, i, i, i, i + 1]), draw.choice(roles) if draw.random() < 0.3 else (start + ["user", "assistant"] * n)[i], draw.choice(texts))
        for i in range(n)
    ]


def test_equals_a_search_over_all_edits(spark, monkeypatch):
    draw = random.Random(5)
    conversations = {i: drawn_turns(draw, draw.randrange(1, 8)) for i in range(150)}
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    draw.shuffle(rows)
    want = {i: plain_repair(turns) for i, turns in conversations.items()}
    assert repaired(spark, rows) == want


def test_pieces_of_a_conversation_give_the_whole_ones_repair():
    draw = random.Random(7)
    for _ in range(300):
        turns = "".join(draw.choice("suauauauUA-x") for _ in range(draw.randrange(1, 13)))
        cut = draw.randrange(len(turns) + 1)
        piece = lambda part: {"turns": part, "initials": part.lower(), "ways": ways_through(part)}
        whole = best_route([piece(turns)])
        parts = best_route([piece(part) for part in (turns[:cut], turns[cut:]) if part])
        assert "".join(parts["audits"]) == "".join(whole["audits"]) and parts["cost"] == whole["cost"]


def test_long_and_odd_conversations(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(700) if t != 333]
    rows += [(2, t, "user", "Again and again.") for t in range(300)]  # one line repeated throughout
    rows += [(3, None, None, None), (4, 0, None, None), (5, None, "user", None), (None, 1, "user", "Nobody's.")]
    rows += [(6, 0, "user", "word " * 60_000 + "end."), (6, 1, "assistant", "Short.")]
    got = repaired(spark, rows)
    assert got.keys() == {1, 2, 3, 4, 5, 6}
    assert got[1][:6] == (1, 0, 0, 0, 1, 2) and got[1][6] == "K" * 333 + "I" + "K" * 366
    assert got[2][:6] == (0, 0, 299, 0, 299, 299 * 3 + 2) and got[2][6] == "K" + "D" * 299 + "I"
    assert got[3][:7] == (0, 0, 0, 0, 0, 0, "") and got[4][:7] == got[5][:7] == (0, 1, 0, 0, 0, 3, "D")
    assert got[6][5:7] == (0, "KK")


def test_extra_columns_and_empty_table(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi.", 3, "x")], f"{SCHEMA}, position int, edit string")
    report, turns = repair_conversations(table)
    assert [tuple(r) for r in report.collect()] == [(1, 0, 0, 0, 0, 0, 2, "KI")]
    assert sorted(map(tuple, turns.collect())) == [(1, 1, "K", "user", "Hi."), (1, 2, "I", "assistant", "")]
    report, turns = repair_conversations(table.limit(0))
    assert report.count() == turns.count() == conversation_digests(turns).count() == 0


def test_repairs_do_not_depend_on_the_size_of_pieces(spark, monkeypatch):
    draw = random.Random(9)
    rows = [(i, *turn) for i in range(30) for turn in drawn_turns(draw, 9)]
    whole = repaired(spark, rows)
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", 4)
    assert repaired(spark, rows) == whole
