"""Repair the turn structure of conversations with the fewest edits.

A sound conversation may open with a system turn; then user and assistant take turns, the user first
and the assistant last. Turns are kept, given another role, deleted, or inserted without text.

Only roles and faults decide which edits are cheapest, so each conversation becomes a sequence of small
symbols. Pairs of symbols that occur often are replaced by new symbols (Re-Pair), over all sequences of
a batch together. Each symbol has one table: for every state before and after it, the lowest cost and
the edits that give it. The table of a new symbol is made from those of its pair (min-plus product), so
what conversations have in common is worked out once. Long conversations are cut into chunks, whose
tables are joined in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.exchange import saved

BLANKS = " \t\n\x0b\x0c\r"
#: Turns in a chunk of a conversation. A batch of chunks is in memory at once.
CHUNK_TURNS = 512
#: Distinct sequences whose tables a task remembers.
REMEMBERED = 100_000

#: Cost of each edit, and what a turn without a closing mark costs unless it is deleted.
KEEP, REROLE, DELETE, INSERT, OPEN_END = 0, 2, 3, 2, 1

# A symbol is 4 * fault + role.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
SYMBOLS = 16
LEGAL = np.zeros((4, 4), bool)
LEGAL[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True

#: States: nothing yet, and the role of the last turn. A conversation may end in the first and the last.
STATES = range(4)
FINAL = (0, ASSISTANT)
#: Roles that may follow each state.
FOLLOWS = {0: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

# The edits of a table's entry are a rope: a string, or a pair of ropes.
Rope = str | tuple
Table = list[dict[int, tuple[int, Rope]]]


def letters(rope: Rope) -> Iterator[str]:
    """The edits' initials, in order."""
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield from top
        else:
            stack += (top[1], top[0])


def before(one: Rope, other: Rope) -> bool:
    """Whether one rope comes first in the order of its letters.

    Edits of equal cost for the same turns are never the beginning of one another, because each further
    insertion costs something. So the first difference decides, whatever follows.
    """
    return next((a < b for a, b in zip(letters(one), letters(other)) if a != b), False)


def product(one: Table, other: Table) -> Table:
    """The table of two parts that follow each other."""
    out: Table = []
    for row in one:
        best: dict[int, tuple[int, Rope]] = {}
        for state, (cost, rope) in row.items():
            for end, (more, rest) in other[state].items():
                have, total = best.get(end), cost + more
                if have is None or total < have[0] or total == have[0] and before((rope, rest), have[1]):
                    best[end] = total, (rope, rest)
        out.append(best)
    return out


def insertions() -> Table:
    """Any number of inserted turns; more than two never pay."""
    once: Table = [{s: (0, "")} | {r: (INSERT, "I") for r in FOLLOWS[s] if r != SYSTEM} for s in STATES]
    return product(once, once)


def single(symbol: int) -> Table:
    """Insertions before one turn, then the turn's own edit."""
    fault, role = divmod(symbol, 4)
    own: Table = [{s: (DELETE, "D")} for s in STATES]
    if fault in (SOUND, TRUNCATED):
        extra = OPEN_END if fault == TRUNCATED else 0
        for state in STATES:
            for follower in FOLLOWS[state]:
                if follower == role:
                    own[state][follower] = KEEP + extra, "K"
                elif follower != SYSTEM:
                    own[state][follower] = REROLE + extra, "R"
    return product(insertions(), own)


def re_pair(texts: list[bytes]) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Each text as a short list of symbols, and the pair behind each symbol from ``SYMBOLS`` on.

    Each pass replaces the most frequent pairs that can't overlap, until no pair occurs twice.
    """
    symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    rules: list[tuple[int, int]] = []
    while True:
        pairs = np.where(text[1:] == text[:-1], symbols[:-1] << 32 | symbols[1:], -1)
        values, counts = np.unique(pairs, return_counts=True)
        often = np.flatnonzero((counts > 1) & (values >= 0))
        chosen, first, second = [], set(), set()
        for value in values[often[np.argsort(-counts[often], kind="stable")]].tolist():
            a, b = value >> 32, value & 0xFFFFFFFF
            if a not in second and b not in first:
                first.add(a), second.add(b), chosen.append(value)
        if not chosen:
            return [part.tolist() for part in np.split(symbols, np.searchsorted(text, np.arange(1, len(texts))))], rules
        chosen.sort()
        hit = np.isin(pairs, chosen)
        place = np.arange(len(pairs))
        # In a run such as "aaaa" every second pair is replaced.
        at = np.flatnonzero(hit & ((place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1))
        symbols[at] = SYMBOLS + len(rules) + np.searchsorted(chosen, pairs[at])
        rules += [(v >> 32, v & 0xFFFFFFFF) for v in chosen]
        symbols, text = np.delete(symbols, at + 1), np.delete(text, at + 1)


def tables(texts: list[bytes]) -> dict[bytes, Table]:
    """The table of each distinct sequence of symbols."""
    short, rules = re_pair(texts)
    known = {s: single(s) for s in range(SYMBOLS)}
    for k, (a, b) in enumerate(rules):
        known[SYMBOLS + k] = product(known[a], known[b])
    out = {}
    for text, parts in zip(texts, short):
        table = known[parts[0]]
        for part in parts[1:]:
            table = product(table, known[part])
        out[text] = table
    return out


class Conversation:
    """The cheapest edits of a conversation's chunks so far, for each state they may end in."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.paths: dict[int, tuple[int, tuple | None]] = {0: (0, None)}
        self.chunks: list[int] = []
        self.faults = np.zeros(4, np.int64)
        self.illegal = self.turns = 0
        self.last_role = self.first_turn = self.last_turn = None

    def follow(self, table: Table) -> None:
        paths: dict[int, tuple[int, tuple | None]] = {}
        for state, (cost, link) in self.paths.items():
            for end, (more, rope) in table[state].items():
                have, new = paths.get(end), (cost + more, (link, rope))
                if have is None or new[0] < have[0] or new[0] == have[0] and self.earlier(new[1], have[1]):
                    paths[end] = new
        self.paths = paths

    @staticmethod
    def earlier(one: tuple | None, other: tuple | None) -> bool:
        a, b = "", ""
        while one is not other:
            a, b = (one[1], a), (other[1], b)
            one, other = one[0], other[0]
        return before(a, b)

    def add(self, chunk: int, codes: bytes, table: Table, first: int | None, last: int | None, turns: int) -> None:
        symbols = np.frombuffer(codes, np.uint8)
        roles = symbols % 4
        self.faults += np.bincount(symbols // 4, minlength=4)
        self.illegal += int((~LEGAL[roles[:-1], roles[1:]]).sum())
        if self.last_role is not None:
            self.illegal += not LEGAL[self.last_role, roles[0]]
        self.last_role = roles[-1]
        if turns:
            self.turns += turns - (first == self.last_turn)
            self.first_turn = first if self.first_turn is None else self.first_turn
            self.last_turn = last
        self.chunks.append(chunk)
        self.follow(table)

    def close(self) -> dict:
        self.follow(insertions())
        cost, link = min((self.paths[s] for s in FINAL if s in self.paths), key=lambda p: p[0])
        for state in FINAL:
            if state in self.paths and self.paths[state][0] == cost and self.earlier(self.paths[state][1], link):
                link = self.paths[state][1]
        edits = []
        while link is not None:
            edits.append("".join(letters(link[1])))
            link = link[0]
        edits.reverse()
        edits[-2:] = [edits[-2] + edits[-1]]
        kept = np.cumsum([0] + [len(e) - e.count("D") for e in edits]).tolist()
        return {"conv_id": self.conv_id, "gaps": self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0,
                "blank": int(self.faults[BLANK]), "duplicate": int(self.faults[DUPLICATE]),
                "truncated": int(self.faults[TRUNCATED]), "illegal": self.illegal, "cost": cost, "audit": "".join(edits),
                "parts": [{"chunk": c, "edits": e, "place": p, "turns": kept[-1]} for c, e, p in zip(self.chunks, edits, kept)]}


PARTS = "array<struct<chunk: bigint, edits: string, place: bigint, turns: bigint>>"
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          f"audit string, parts {PARTS}")
REPORT_TYPE = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                         ("audit", pa.string()), ("parts", pa.list_(pa.struct([
                             ("chunk", pa.int64()), ("edits", pa.string()), ("place", pa.int64()), ("turns", pa.int64())])))])


def cut_chunks(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Sorted turns as chunks of at most ``most`` turns, numbered in their order."""
    number = TaskContext.get().partitionId() << 33
    for batch in filter(len, batches):
        conv, place = batch["conv_id"].to_numpy(), np.arange(len(batch))
        new = np.append(True, conv[1:] != conv[:-1])
        begin = np.flatnonzero(new | ((place - np.maximum.accumulate(np.where(new, place, 0))) % most == 0))
        end = np.append(begin[1:], len(batch))
        turn, known = batch["turn"].fill_null(0).to_numpy(), batch["turn"].is_valid().to_numpy(zero_copy_only=False)
        # Nulls come first, so a chunk's known turns are its last rows.
        first = end - np.add.reduceat(known.astype(np.int64), begin)
        fresh = known & np.append(True, (turn[1:] != turn[:-1]) | ~known[:-1])
        fresh[begin] = known[begin]
        none = first == end
        codes = pa.BinaryArray.from_buffers(pa.binary(), len(begin), [
            None, pa.py_buffer(np.append(begin, len(batch)).astype(np.int32)), pa.py_buffer(batch["code"].to_numpy().astype(np.uint8))])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number + np.arange(len(begin))), pa.array(conv[begin]), codes,
             pa.ListArray.from_arrays(pa.array(np.append(begin, len(batch)), pa.int32()), batch["key"]),
             pa.array(turn[np.minimum(first, len(batch) - 1)], mask=none), pa.array(turn[end - 1], mask=none),
             pa.array(np.add.reduceat(fresh.astype(np.int64), begin))],
            ["chunk", "conv_id", "codes", "keys", "first_turn", "last_turn", "turns"])
        number += len(begin)


def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation, whose chunks follow each other in order."""
    known: dict[bytes, Table] = {}
    current: Conversation | None = None
    for batch in batches:
        reports, rows = [], batch.to_pydict()
        if len(known) > REMEMBERED:
            known.clear()
        if new := sorted(set(rows["codes"]) - known.keys()):
            known |= tables(new)
        for conv_id, chunk, codes, *turns in zip(*(rows[c] for c in ("conv_id", "chunk", "codes", "first_turn", "last_turn", "turns"))):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    reports.append(current.close())
                current = Conversation(conv_id)
            current.add(chunk, codes, known[codes], *turns)
        yield pa.RecordBatch.from_pylist(reports, REPORT_TYPE)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.close()], REPORT_TYPE)


def apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each chunk leaves, with the key of their text and their new role, if they have one."""
    for batch in filter(len, batches):
        edits = batch["edits"].to_pylist()
        letter = np.frombuffer("".join(edits).encode(), np.uint8)
        row = np.repeat(np.arange(len(batch)), list(map(len, edits)))
        own, stays = letter != ord("I"), letter != ord("D")
        # Each letter but an insertion stands for the next turn of the table.
        source = np.where(own, np.cumsum(own) - 1, -1)[stays]
        place = np.cumsum(stays) - stays
        begin = np.searchsorted(row, row)
        place = (batch["place"].to_numpy()[row] + place - place[begin])[stays] if len(row) else place
        row, kept = row[stays], letter[stays] == ord("K")
        last = (batch["turns_left"].to_numpy()[row] - 1 - place) % 2 == 0
        role = pa.array(np.where(last, "assistant", "user").astype(object), pa.string(), mask=kept)
        keys = batch["keys"].flatten().take(pa.array(source, mask=source < 0))
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"].take(pa.array(row)), pa.array(place), pa.array([chr(c) for c in letter[stays]], pa.string()), role, keys],
            ["conv_id", "place", "edit", "new_role", "key"])


def repair_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """(reports, turns): what was wrong with each conversation and its cheapest edits, and the repaired turns.

    ``reports`` counts missing turn numbers (``gaps``), ``blank``, ``duplicate`` and ``truncated`` turns, each
    under its first fault, and neighbours whose roles can't follow each other (``illegal``). ``audit`` holds the
    initials of the edits (keep, rerole, delete, insert) of ``cost`` in total; of equally cheap ones, those that
    come first in the alphabet. ``turns`` holds ``conv_id``, ``place`` from 0, ``edit``, ``role`` and ``text``.

    Turns follow each other by turn number, nulls first; turns of one number by role and text in a fixed
    order. Null texts and roles are empty, so a null text is blank. Blank and repeated turns are always
    deleted. Rows without a conversation id belong to none and are left out. An empty table gives two
    empty results. Other columns don't matter, whatever their names.
    """
    role, text = F.coalesce(F.col(role_column), F.lit("")), F.coalesce(F.col(text_column), F.lit(""))
    rows = rows.select(F.col(id_column).cast("bigint").alias("conv_id"), F.col(turn_column).cast("bigint").alias("turn"),
                       role.alias("role"), text.alias("text")).where(F.col("conv_id").isNotNull())
    rows = rows.withColumn("key", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"))))
    same = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy("turn"))

    words = F.rtrim("text", F.lit(BLANKS))
    kind = F.element_at(F.create_map(*(F.lit(x) for x in ("s", SYSTEM, "u", USER, "a", ASSISTANT))), F.substring("role", 1, 1))
    light = rows.select("conv_id", "turn", "key", F.coalesce(kind, F.lit(OTHER)).alias("kind"),
                        F.when(words == "", BLANK).when(~F.right(words, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
                        .otherwise(SOUND).alias("fault"))
    fault = F.when((F.col("fault") != BLANK) & (same > 1), DUPLICATE).otherwise(F.col("fault"))
    light = light.select("conv_id", "turn", "key", (fault * 4 + F.col("kind")).cast("int").alias("code"))

    order = ["conv_id", "turn", "key"]
    chunks = saved(light.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        partial(cut_chunks, most=CHUNK_TURNS), "chunk bigint, conv_id bigint, codes binary, keys array<binary>, first_turn bigint, last_turn bigint, turns bigint"),
        "conversation-chunks")
    judged = saved(chunks.drop("keys").repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(judge, REPORT),
                   "conversation-reports")

    parts = judged.select(F.inline("parts")).withColumnRenamed("turns", "turns_left")
    edited = parts.join(chunks.select("chunk", "conv_id", "keys"), "chunk").mapInArrow(
        apply_edits, "conv_id bigint, place bigint, edit string, new_role string, key binary")
    texts = rows.withColumn("copy", same).where(F.col("copy") == 1).select("conv_id", "key", "role", "text")
    turns = edited.join(texts, ["conv_id", "key"], "left").select(
        "conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return judged.drop("parts"), turns


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 (lower-case hex) of each conversation's ``role:text`` lines.

    A digest needs its lines in order, so one task reads a conversation; it holds one batch at a time.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if conv_id != current:
                    if state is not None:
                        ids.append(current), digests.append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "digest"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "digest"])

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, "conv_id bigint, digest string")
