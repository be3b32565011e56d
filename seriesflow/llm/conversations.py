"""Repair of conversations whose turns were lost, doubled, cut off or given the wrong role.

A repaired conversation may open with the system and then goes user, assistant, user and so
on, ending with the assistant. The cheapest edits that get there depend only on each turn's
role and fault, so a conversation is written as a word with one sign a turn. Ordered by their
ends, words share their suffixes: an automaton read from the end holds each suffix once for all
conversations. A suffix's cost to go and best edit are worked out once for every state of the
grammar, and states that differ only by a constant share one entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; a turn that is kept as it is costs nothing
LOST = "x"  # sign of a turn that must go; the others are role initials, upper case if cut off
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})  # states: start, after system, user, assistant
ROLES = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))  # what an insertion or new role gives
END = (0, (0, 6, 3, 0), ".II.")  # nothing left to read; "." means done
WHITE = "' \\t\\n\\x0B\\f\\r'"
OPENING = 100  # characters


@cache
def before(sign: str, costs: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """Cost to go and best edit in each state ahead of a turn, from the costs after it. Of
    equally cheap edits the alphabetically first is best, since no two lead to the same place."""
    late = CUT_OFF if sign.isupper() else 0
    options = []
    for state in range(4):
        ways = {"D": DELETE + costs[state]}
        if sign != LOST:
            ways["R"] = REROLE + late + costs[ROLES[state][1]]
            if sign.lower() in KEPT[state]:
                ways["K"] = late + costs[KEPT[state][sign.lower()]]
        options.append(ways)
    for _ in range(2):  # more than two insertions in a row lead nowhere new
        for state, ways in enumerate(options):
            ways["I"] = INSERT + min(options[ROLES[state][1]].values())
    found = [min((cost, edit) for edit, cost in ways.items()) for ways in options]
    base = min(cost for cost, _ in found)
    return base, tuple(cost - base for cost, _ in found), "".join(edit for _, edit in found)


def edits(signs: str, nodes: list[tuple[int, tuple[int, ...], str]]) -> str:
    """The cheapest edits of a conversation, one letter each, from the nodes of its suffixes."""
    found, state, at = [], 0, 0
    while (edit := nodes[len(signs) - at][2][state]) != ".":
        found.append(edit)
        if edit == "K":
            state = KEPT[state][signs[at].lower()]
        elif edit != "D":
            state = ROLES[state][1]
        at += edit != "I"
    return "".join(found)


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, nodes, audit = "", [END], ""
    for batch in batches:
        costs, audits = [], []
        for signs in batch["signs"].to_pylist():
            if signs != last or not audit:
                same = 0
                while same < min(len(signs), len(last)) and signs[-1 - same] == last[-1 - same]:
                    same += 1
                del nodes[same + 1 :]
                for sign in reversed(signs[: len(signs) - same]):
                    total, relative, _ = nodes[-1]
                    base, relative, best = before(sign, relative)
                    nodes.append((total + base, relative, best))
                last, audit = signs, edits(signs, nodes)
            costs.append(nodes[-1][0] + nodes[-1][1][0])
            audits.append(audit)
        columns = [c for c in batch.schema.names if c != "signs"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], [*columns, "cost", "audit"])


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a conversation from its turns in order, which may go on from batch to batch."""
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "signs")

    def done() -> tuple:
        gaps = newest - oldest + 1 - turns if turns else 0
        return current, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, "".join(signs)

    signs: list[str] = []
    current = kind = None
    for batch in batches:
        kind, found = batch.schema.field("conv_id").type, []
        for conv, turn, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if not signs or conv != current:
                if signs:
                    found.append(done())
                current, signs, before_this = conv, [], None
                faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
                illegal = turns = 0
                oldest = newest = None
            if turn is not None and turn != newest:
                oldest, newest, turns = turn if oldest is None else oldest, turn, turns + 1
            faults[fault] += 1
            illegal += before_this is not None and before_this + initial not in ("su", "ua", "au")
            before_this = initial
            sign = initial if initial in ("s", "u", "a") else "o"
            signs.append(LOST if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
        if found:
            yield _rows(found, names, kind)
    if signs:
        yield _rows([done()], names, kind)


def _rows(found: list[tuple], names: tuple[str, ...], key: pa.DataType) -> pa.RecordBatch:
    types = [key, *[pa.int64()] * (len(names) - 2), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], list(names))


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with what orders them: turn, role, the start of the text, then a digest."""
    text = {c: F.coalesce(c, F.lit(" ")) for c in ("role", "text")}
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[v.alias(c) for c, v in text.items()])
    return turns.withColumns({"opening": F.substring("text", 1, OPENING), "digest": F.unhex(F.md5(F.concat(F.length("role"), F.lit(" "), "role", "text")))})


ORDER = ("turn", "role", "opening", "digest")  # nulls first


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of `turns` (conv_id, turn, role, text).

    gaps counts the turn numbers missing between the first and last; blank, duplicate and
    truncated count turns by their first fault (nothing but white space; role and text came
    before; no full stop, exclamation or question mark at the end); illegal counts neighbours
    whose roles can't follow each other. `audit` lists the edits that cost least, `cost`: K keeps
    a turn, R makes it the user's or the assistant's (3), D deletes it (4), I inserts an empty one
    (3), and a cut-off turn that stays costs 3 more. Blank and repeated turns have to go.

    Turns go by number, nulls first, equal numbers by role and text. A null role or text counts
    as one space. Other columns are ignored, and an empty table has no conversations."""
    rest = F.expr(f"rtrim({WHITE}, text)")
    rows = _turns(turns).select("conv_id", *ORDER, (rest == "").alias("blank"), (~F.right(rest, F.lit(1)).isin(".", "!", "?")).alias("open"))
    again = F.expr("row_number() OVER (PARTITION BY conv_id, digest ORDER BY turn) > 1")
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("open"), "truncated")
    rows = rows.select("conv_id", *ORDER, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long"
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", "initial", "fault")
    words = stored(in_order.mapInArrow(_signs, f"{key}, {counts}, signs string"), "conversations")
    # equal and similar words lie together; those of very common conversations are dealt to several tasks
    by_end = words.repartitionByRange(F.reverse("signs"), "conv_id").sortWithinPartitions(F.reverse("signs"))
    return by_end.mapInArrow(_audit, f"{key}, {counts}, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns. Each conversation's edits come first, then its turns in order."""
    current = audit = None
    place = at = state = 0
    names = ("conv_id", "place", "role", "text", "edit")
    for batch in batches:
        found: list[tuple] = []

        def add(role: str, text: str, edit: str) -> None:
            nonlocal place
            found.append((current, place, role, text, edit))
            place += 1

        def insert() -> None:
            nonlocal at, state
            while at < len(audit) and audit[at] == "I":
                role, state = ROLES[state]
                add(role, "", "I")
                at += 1

        for conv, edits_of, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if edits_of is not None:
                current, audit = conv, edits_of
                place = at = state = 0
                insert()
                continue
            edit = audit[at]
            at += 1
            if edit == "K":
                state = KEPT[state][role[:1]]
            elif edit == "R":
                role, state = ROLES[state]
            if edit != "D":
                add(role, text, edit)
            insert()
        if found:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], list(names))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns left by the edits in `audits`, the result of `audit_conversations` for the same
    `turns`: conv_id, place (from 0), role, text and the edit that each went through.

    The turns of a conversation follow each other in order within a partition, and none is held
    in memory as a whole. Conversations whose turns all go have no rows."""
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    # only edits have no digest, so they come first
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), *ORDER)
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    return in_order.select("conv_id", "audit", "role", "text").mapInArrow(_apply, f"{key}, place long, role string, text string, edit string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = state = None
    for batch in batches:
        found = []
        for conv, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
            line = f"{role}:{text}".encode("utf-8", "surrogatepass")
            if place == 0:
                if state:
                    found.append((current, state.hexdigest()))
                current, state = conv, hashlib.sha256(line)
            else:
                state.update(b"\n" + line)
        kind = batch.schema.field("conv_id").type
        yield _rows(found, ("conv_id", "sha256"), kind) if found else pa.RecordBatch.from_arrays([pa.array([], kind), pa.array([], pa.string())], ["conv_id", "sha256"])
    if state:
        yield _rows([(current, state.hexdigest())], ("conv_id", "sha256"), kind)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of each transcript, `role:text` lines joined by newlines. Takes the
    result of `repair_conversations` in the order in which it comes."""
    key = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}"
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(_digest, f"{key}, sha256 string")
