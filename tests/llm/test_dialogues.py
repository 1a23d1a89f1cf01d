"""Repairs of made-up conversations against all edits of short ones."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from starloom.llm import dialogues
from starloom.llm.dialogues import repair_conversations, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, place int, chunk string"
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def all_repairs(turns):
    """(cost, audit, turns) of every way to edit a few turns, with up to two insertions at each place."""
    fillers = [p for n in range(3) for p in itertools.product("ua", repeat=n)]
    choices = []
    for role, text, fault in turns:
        own = [(3, "D", None)]
        if fault in (None, "truncated"):
            extra = int(fault == "truncated")
            own += [(extra, "K", (role, text))] + [(2 + extra, "R", (new, text)) for new in ("user", "assistant")]
        choices.append(own)
    for own in itertools.product(*choices):
        for filling in itertools.product(fillers, repeat=len(turns) + 1):
            cost, audit, out = 0, "", []
            for k, new in enumerate(filling):
                cost += 2 * len(new)
                audit += "I" * len(new)
                out += [(ROLES[r], "") for r in new]
                if k < len(own):
                    cost += own[k][0]
                    audit += own[k][1]
                    out += [own[k][2]] if own[k][2] else []
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)):
                yield cost, audit, out


def expected(rows):
    """Report and repaired turns of one conversation, straight from the rules."""
    rows, seen, turns = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[0] for r in rows} - {None}
    count = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = min(all_repairs(turns))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *count, illegal, cost, audit), out


def conversations(seed, n, longest):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "so", "", " \n", None, "Ja. ", "é…", "x "]
    for conv_id in range(n):
        for turn in range(rng.randint(1, longest)):
            yield conv_id, rng.choice([turn, turn, 2 * turn, None] if turn == 0 else [turn * 2]), rng.choice(
                ["system", "user", "user", "assistant", "assistant", "tool", None, ""]), rng.choice(texts)


@pytest.mark.parametrize("chunk", [1, 2, 512])
def test_cheapest_edits_of_all(spark, monkeypatch, chunk):
    monkeypatch.setattr(dialogues, "CHUNK_TURNS", chunk)
    rows = list(conversations(chunk, 60, 3))
    reports, turns = repair_conversations(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA))
    digests = {r.conv_id: r.digest for r in transcript_digests(turns).collect()}
    repaired = {}
    for t in turns.orderBy("conv_id", "place").collect():
        repaired.setdefault(t.conv_id, []).append((t.role, t.text))
        assert t.place == len(repaired[t.conv_id]) - 1
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert set(found) == {r[0] for r in rows}
    for conv_id, report in found.items():
        want, out = expected([r[1:] for r in rows if r[0] == conv_id])
        assert (report, repaired.get(conv_id, [])) == (want, out)
        if out:
            assert digests[conv_id] == hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()


def test_grammar_gives_texts_back():
    rng = random.Random(5)
    texts = sorted({bytes(rng.choices(range(4), k=rng.randint(1, 40))) for _ in range(200)} | {b"\x01" * 33})
    short, rules = dialogues.re_pair(texts)

    def plain(symbol):
        return [symbol] if symbol < dialogues.SYMBOLS else [s for part in rules[symbol - dialogues.SYMBOLS] for s in plain(part)]

    assert [bytes(s for part in parts for s in plain(part)) for parts in short] == texts
    assert sum(map(len, short)) < sum(map(len, texts)) / 2


def test_one_long_conversation_is_cut(spark):
    """30,000 made-up turns of one conversation, each other one with a wrong role."""
    n = 30_000
    rows = spark.range(n).selectExpr("7 conv_id", "id turn", "if(id % 4 = 1 or id % 4 = 2, 'assistant', 'user') role",
                                     "concat('Turn ', id, '.') text")
    reports, turns = repair_conversations(rows)
    report = reports.collect()[0]
    edits = report.audit
    assert len(edits) - edits.count("I") == n
    assert report.cost == 2 * edits.count("R") + 3 * edits.count("D") + 2 * edits.count("I")
    roles = [r.role for r in turns.orderBy("place").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_no_rows(spark):
    reports, turns = repair_conversations(spark.createDataFrame([(None, 1, "user", "Hi.", 1, "")], SCHEMA))
    assert reports.collect() == turns.collect() == transcript_digests(turns).collect() == []
