"""Repair of conversations whose turns are lost, doubled, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. The
repair is the cheapest list of edits that leads there: keep a turn (K), give it to the other
speaker (R), delete it (D) or insert an empty one (I). Among equally cheap lists the first in ASCII order is taken.

What is left of a conversation so far is one of four states: nothing, or ending in a system, user or
assistant turn. Hirschberg's method finds the edits: costs are carried forward from the start and backward from the
end as one number per state, the cheapest state in the middle is settled, and both halves are solved in the same way. This
needs no table of all turns. Long conversations are cut into segments, which are summed up as tables of state
changes; the states between segments are settled first, and then each segment is solved by itself.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.llm.tables import stored

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
REASSIGN, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
BLANKS = " \t\n\v\f\r"
# A segment holds the different turns whose places agree but for the lowest bits.
SEGMENT_BITS = 12

# From each state to others: (state, cost, place in ASCII order among the edits from the same state).
Moves = list[list[tuple[int, int, int]]]


def _next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _edits(code: str) -> list[dict[int, tuple[int, str]]]:
    """For each state, where a turn can lead and by which edits at what cost.

    ``code`` is ``-`` for a turn that must go, otherwise ``s``, ``u``, ``a`` or ``x`` for its speaker, in upper case if it is cut off. Up
    to two turns may be inserted before it; more never pay.
    """
    found = []
    for start in range(4):
        best: dict[int, tuple[int, str]] = {}
        state, cost, text = start, 0, ""
        for _ in range(3):
            ways = [(state, cost + DELETE, text + "D")]
            if code != "-":
                extra = CUT_OFF * code.isupper()
                follows = {"s": SYSTEM if state == NOTHING else None, "u": USER if state != USER else None,
                           "a": ASSISTANT if state == USER else None}.get(code.lower())
                if follows is not None:
                    ways.append((follows, cost + extra, text + "K"))
                ways.append((_next_speaker(state), cost + REASSIGN + extra, text + "R"))
            for to, total, edits in ways:
                best[to] = min(best.get(to, (total, edits)), (total, edits))
            state, cost, text = _next_speaker(state), cost + INSERT, text + "I"
        found.append(best)
    return found


def _moves(edits: list[dict[int, tuple[int, str]]]) -> Moves:
    return [[(to, cost, sorted(text for _, text in best.values()).index(edit)) for to, (cost, edit) in best.items()] for best in edits]


EDITS = {code: _edits(code) for code in "-suaxSUAX"}
MOVES = {code: _moves(edits) for code, edits in EDITS.items()}
# What must still be inserted at the end.
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
END: Moves = [[(NOTHING, INSERT * len(CLOSING[state]), 0)] for state in range(4)]


def _forward(costs: dict[int, tuple[int, int]], moves: Moves) -> dict[int, tuple[int, int]]:
    """Cost and ASCII order of the best edits that lead to each state, one step on.

    Lists of edits for equally many turns that end with an edit of the last turn are never a beginning of one another, so their order
    is settled by the order before the step and, from the same state, by the step itself.
    """
    best: dict[int, tuple[int, int, int]] = {}
    for state, (cost, rank) in costs.items():
        for to, more, place in moves[state]:
            new = (cost + more, rank, place)
            if to not in best or new < best[to]:
                best[to] = new
    order = sorted(best, key=lambda to: best[to][1:])
    return {to: (best[to][0], rank) for rank, to in enumerate(order)}


def _backward(costs: dict[int, int], moves: Moves) -> dict[int, int]:
    before = {}
    for state in range(4):
        ways = [more + costs[to] for to, more, _ in moves[state] if to in costs]
        if ways:
            before[state] = min(ways)
    return before


def crossings(steps: list[Moves], start: int, end: int) -> list[int]:
    """The states before, between and after ``steps`` on the cheapest, ASCII-first way from ``start`` to ``end``."""
    states = [start] * len(steps) + [end]
    open_parts = [(0, len(steps))]
    while open_parts:
        low, high = open_parts.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        ahead = {states[low]: (0, 0)}
        for moves in steps[low:middle]:
            ahead = _forward(ahead, moves)
        back = {states[high]: 0}
        for moves in reversed(steps[middle:high]):
            back = _backward(back, moves)
        states[middle] = min((ahead[s][0] + back[s], ahead[s][1], s) for s in ahead if s in back)[2]
        open_parts += [(middle, high), (low, middle)]
    return states


def summary(codes: str) -> Moves:
    """A segment as one step: from each state, the best way to every other."""
    found = []
    for start in range(4):
        costs = {start: (0, 0)}
        for code in codes:
            costs = _forward(costs, MOVES[code])
        found.append([(to, cost, rank) for to, (cost, rank) in costs.items()])
    return found


def edits_of(codes: str, start: int, end: int) -> list[str]:
    """The edits of each turn on the best way from one state to another, with those inserted before it."""
    states = crossings([MOVES[code] for code in codes], start, end)
    return [EDITS[code][a][b][1] for code, a, b in zip(codes, states, states[1:])]


def illegal_pairs(roles: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


def placed_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) with a place ``at`` that orders all of them, equal rows counted in ``copies``.

    Order is by conversation, turn (nulls first), role and text. Null roles and texts become one space. Ranges of rows are sorted in parallel,
    so a long conversation is spread over tasks.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role", "text"]
    rows = filled.groupBy(*order).agg(F.count(F.lit(1)).alias("copies"))
    spread = rows.repartitionByRange(*order[:3], F.left("text", F.lit(40))).sortWithinPartitions(*order)
    return stored(spread.withColumn("at", F.monotonically_increasing_id()), "turns")


def _segments(placed: DataFrame) -> DataFrame:
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    seen = placed.select("conv_id", "role", F.sha2("text", 256).alias("digest"), "at").groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at"))
    rows = placed.select("conv_id", "at", "copies", F.left("role", F.lit(1)).alias("role"), last.alias("last")).join(
        seen.select("at", F.lit(True).alias("first")), "at", "left")
    role = F.when(F.col("role").isin("s", "u", "a"), F.col("role")).otherwise("x")
    blank, first, cut_off = F.col("last") == "", F.col("first").isNotNull(), ~F.col("last").isin(".", "!", "?")
    code = F.when(blank | ~first, "-").when(cut_off, F.upper(role)).otherwise(role)
    n = F.col("copies")
    return rows.groupBy("conv_id", F.shiftright("at", SEGMENT_BITS).alias("_part")).agg(
        F.min("at").alias("start"), F.sort_array(F.collect_list(F.struct("at", code.alias("code"), role.alias("role"), "copies"))).alias("rows"),
        F.sum(F.when(blank, n).otherwise(0)).alias("blank"), F.sum(F.when(blank, 0).when(first, n - 1).otherwise(n)).alias("duplicate"),
        F.count(F.when(~blank & first & cut_off, 1)).alias("truncated")).drop("_part")


def _strings(rows: list[dict]) -> tuple[str, str]:
    """Codes and speakers turn by turn; of equal turns all but the first must go."""
    return ("".join(r["code"] + "-" * (r["copies"] - 1) for r in rows), "".join(r["role"] * r["copies"] for r in rows))


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        strings = [_strings(rows) for rows in batch.column("rows").to_pylist()]
        yield pa.record_batch([pa.array([json.dumps(summary(codes)) for codes, _ in strings]), pa.array([r[0] + r[-1] for _, r in strings]),
                               batch.column("conv_id"), batch.column("start")], names=["moves", "ends", "conv_id", "start"])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per segment, its first and last state, whether the conversation ends there, and if its first turn may not follow the one before."""
    for batch in batches:
        out = []
        for parts in batch.column("parts").to_pylist():
            states = crossings([json.loads(p["moves"]) for p in parts] + [END], NOTHING, NOTHING)
            for i, part in enumerate(parts):
                joint = illegal_pairs(parts[i - 1]["ends"][1] + part["ends"][0]) if i else 0
                out.append({"start": part["start"], "enter": states[i], "leave": states[i + 1], "ends": i == len(parts) - 1, "joint": joint})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("start", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32()),
                                                                ("ends", pa.bool_()), ("joint", pa.int64())]))


PIECE = "start long, audit string, cost long, illegal long, left array<struct<at:long,role:string,edit:string>>"


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("at", pa.int64()), ("role", pa.string()), ("edit", pa.string())])
    schema = pa.schema([("start", pa.int64()), ("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()), ("left", pa.list_(turn))])
    for batch in batches:
        out = []
        for segment in batch.select(["start", "rows", "enter", "leave", "ends", "joint"]).to_pylist():
            codes, roles = _strings(segment["rows"])
            places = [r["at"] for r in segment["rows"] for _ in range(r["copies"])]
            edits = edits_of(codes, segment["enter"], segment["leave"])
            state, left = segment["enter"], []
            cost = 0
            for code, at, text in zip([*codes, ""], [*places, None], [*edits, CLOSING[segment["leave"]] if segment["ends"] else ""]):
                for edit in text:
                    cost += {"K": 0, "R": REASSIGN, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if edit in "KR" and code.isupper() else 0)
                    if edit == "K":
                        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[code.lower()]
                        left.append({"at": at, "role": None, "edit": edit})
                    elif edit != "D":
                        state = _next_speaker(state)
                        left.append({"at": at if edit == "R" else None, "role": SPEAKER[state], "edit": edit})
            out.append({"start": segment["start"], "audit": "".join(edits) + (CLOSING[segment["leave"]] if segment["ends"] else ""), "cost": cost,
                        "illegal": illegal_pairs(roles) + segment["joint"], "left": left})
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report and the repaired turns of conversations given as ``conv_id, turn, role, text``.

    The report has one row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``. A turn's first fault
    counts: it is blank, it repeats the role and text of an earlier one, or it doesn't end with ``.``, ``!`` or ``?``. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours that can't follow each other. The repaired turns are ``conv_id, start, place, role, text, edit``, ordered by
    ``start`` and ``place``.

    Rows without ``conv_id`` form one conversation. No turns give no rows.
    """
    placed = placed_turns(turns)
    segments = stored(_segments(placed), "segments")
    key = segments.schema["conv_id"].dataType.simpleString()
    sums = segments.select("conv_id", "start", "rows").mapInArrow(_summed_up, f"moves string, ends string, conv_id {key}, start long")
    whole = sums.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "moves", "ends"))).alias("parts"))
    states = whole.select("parts").mapInArrow(_settled, "start long, enter int, leave int, ends boolean, joint long")
    solved = stored(segments.select("start", "rows").join(states, "start").mapInArrow(_solved, PIECE), "edits")

    numbers = placed.groupBy("conv_id", "turn").agg(F.count(F.lit(1)).alias("_n")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    faults = segments.drop("rows").join(solved.drop("left"), "start").groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "audit"))), lambda p: p["audit"]), "").alias("audit"))
    numbers = numbers.withColumnRenamed("conv_id", "_id")
    report = faults.join(numbers, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    left = solved.select("start", F.posexplode("left").alias("place", "_turn")).select("start", "place", F.col("_turn.at").alias("at"), F.col("_turn.role").alias("_role"), "_turn.edit")
    own = left.where("at is not null").join(placed.select("at", "role", "text"), "at").select(
        "start", "place", F.coalesce("_role", "role").alias("role"), "text", "edit")
    new = left.where("at is null").select("start", "place", F.col("_role").alias("role"), F.lit("").alias("text"), "edit")
    repaired = own.union(new).join(segments.select("start", "conv_id"), "start").select("conv_id", "start", "place", "role", "text", "edit")
    return report, repaired


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: SHA-256 over each conversation's turns as lines of ``role:text``.

    The turns of a conversation pass through one task in order, as this digest needs them, but never lie in memory together.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if running is None or conv != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pa.record_batch([pa.array([c for c, _ in done], batch.schema.field("conv_id").type), pa.array([h for _, h in done], pa.string())],
                                  names=["conv_id", "repaired_sha256"])
            done, schema = [], batch.schema
        if running is not None:
            yield pa.record_batch([pa.array([current], schema.field("conv_id").type), pa.array([running.hexdigest()])], names=["conv_id", "repaired_sha256"])

    key = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "start", "place")
    return ordered.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {key}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair`` with a digest of each repaired transcript, for every ``conv_id`` of ``conversations``.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repair(turns)
    digests = transcript_digests(repaired).withColumnRenamed("conv_id", "_id")
    found = report.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id").withColumnRenamed("conv_id", "_id")
    rows = conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    empty = hashlib.sha256().hexdigest()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return rows.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
                       F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
