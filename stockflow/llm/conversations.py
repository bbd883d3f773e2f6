"""Repair of conversations that lost, repeated or damaged turns.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns. The edits that lead there form a lattice: a node is how many
turns were read and who spoke last, an edge keeps, reassigns, deletes or inserts
a turn at a cost. The cheapest way through is searched from both ends at once.
Long conversations are cut into pieces that are searched on their own, for every
speaker that the piece before may have left last, and then put together.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns per searched piece.
PIECE = 512
#: Costs of edits; a truncated turn that stays costs CUT more.
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5

#: Who spoke last; a conversation may end at its begin or after an assistant.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
_ENDS = (BEGIN, ASSISTANT)
#: Who has to speak next.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: How a turn is written in a piece: its speaker, upper case if truncated; others never fit, and "-" has to go.
_SPEAKER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_BLANK = r"^[\x20\x09-\x0D]*\z"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"

Node = tuple[int, int]


def _edits(turns: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edits possible at a node: initial, cost and the node they lead to."""
    at, last = node
    yield "I", INSERT, (at, _NEXT[last])
    if at < len(turns):
        yield "D", DELETE, (at + 1, last)
        if turns[at] != "-":
            cut, speaker = CUT * turns[at].isupper(), _SPEAKER.get(turns[at].lower())
            yield "R", REROLE + cut, (at + 1, _NEXT[last])
            if speaker == _NEXT[last] or (speaker == SYSTEM and last == BEGIN):
                yield "K", KEEP + cut, (at + 1, speaker)


def _edits_into(turns: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edits that lead to a node: initial, cost and the node they start from."""
    for at in (node[0], node[0] - 1):
        for last in range(4) if at >= 0 else ():
            yield from ((e, cost, (at, last)) for e, cost, reached in _edits(turns, (at, last)) if reached == node)


def cheapest_edits(turns: str, start: int = BEGIN, ends: tuple[int, ...] = _ENDS) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits, the least in ASCII order of equal ones.

    ``turns`` has one letter per turn. Two searches by rising cost run towards
    each other from ``start`` and ``ends``. They stop once no pair of open nodes
    can match the best crossing, so every way of that cost was seen. Of ways to
    one node neither audit begins with the other, as more edits to the same node
    cost more; so the least audits of both halves make the least whole. None if
    no edits lead to the ends.
    """
    size, best = len(turns), None
    # Cost, then turns read: equal costs are settled in the order of the edits.
    heaps: list[list] = [[(0, 0, "", (0, start))], [(0, 0, "", (size, end)) for end in ends]]
    settled: list[dict[Node, tuple[int, str]]] = [{}, {}]
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = heaps[1][0][0] <= heaps[0][0][0]
        cost, _, audit, node = heapq.heappop(heaps[back])
        if node in settled[back]:
            continue
        settled[back][node] = cost, audit
        crossings = [("", 0, node)]
        for edit, price, other in (_edits_into if back else _edits)(turns, node):
            crossings.append((edit, price, other))
            if other not in settled[back]:
                read = size - other[0] if back else other[0]
                heapq.heappush(heaps[back], (cost + price, read, edit + audit if back else audit + edit, other))
        for edit, price, other in crossings:
            if other in settled[not back]:
                rest, remaining = settled[not back][other]
                whole = remaining + edit + audit if back else audit + edit + remaining
                best = min(best or (cost + price + rest, whole), (cost + price + rest, whole))
    return best


def joined_edits(pieces: list[list[dict]]) -> tuple[int, str]:
    """The cheapest edits of a conversation from those of its pieces."""
    ways = {BEGIN: (0, "")}
    for routes in pieces:
        onward: dict[int, tuple[int, str]] = {}
        for route in routes:
            if route["start"] in ways:
                cost, audit = ways[route["start"]]
                way = cost + route["cost"], audit + route["audit"]
                onward[route["end"]] = min(onward.get(route["end"], way), way)
        ways = onward
    return min(ways.values())


def repaired_roles(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns left by the edits: number in the conversation, none if inserted, and new role, none if kept."""
    last, at, left = BEGIN, 0, []
    for edit in audit:
        if edit == "K":
            last = _SPEAKER[turns[at].lower()]
        elif edit != "D":
            last = _NEXT[last]
        if edit != "D":
            left.append((None if edit == "I" else at, None if edit == "K" else _ROLES[last]))
        at += edit != "I"
    return left


_ROUTES = "array<struct<start:int,end:int,cost:long,audit:string>>"
_TURNS = "array<struct<number:long,role:string>>"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each piece from every speaker it may start after, to every one it may end with."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        found = []
        for piece, last, turns in zip(*(batch.column(c).to_pylist() for c in ("piece", "last", "turns")), strict=True):
            starts, ends = range(4) if piece else [BEGIN], [_ENDS] if last else [(end,) for end in range(4)]
            routes = [(s, e[0], cheapest_edits(turns, s, e)) for s in starts for e in ends]
            found.append([{"start": s, "end": e, "cost": r[0], "audit": r[1]} for s, e, r in routes if r])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "routes"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("number", pa.int64()), ("role", pa.string())]))
    for batch in batches:
        found, left = [], []
        for pieces in batch.column("pieces").to_pylist():
            found.append(joined_edits([p["routes"] for p in pieces]))
            roles = repaired_roles("".join([p["turns"] for p in pieces]), found[-1][1])
            left.append([{"number": n, "role": r} for n, r in roles])
        costs, audits = pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), costs, audits, pa.array(left, kind)], ["conv_id", "cost", "audit", "left"])


def numbered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of each conversation in order, with their faults.

    Adds to ``conv_id``, ``turn``, ``role`` and ``text``: ``number`` from 0 and
    ``fault``, the first that holds of ``blank``, ``duplicate`` (role and text
    seen earlier) and ``truncated`` (the last character that is not white space
    ends no sentence). Null turns come first; turns of one number follow role
    and text; a null role or text is one space. All null ids are one conversation.
    """
    blank_for_null = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), *blank_for_null)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    fault = F.when(F.col("text").rlike(_BLANK), "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("text").rlike(_ENDED), "truncated")
    numbered = rows.withColumn("copy", copy).withColumn("number", F.row_number().over(order).cast("long") - 1)
    return numbered.select("conv_id", "turn", "role", "text", "number", fault.alias("fault"))


def _count(condition: Column) -> Column:
    return F.coalesce(F.sum(condition.cast("long")), F.lit(0))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound.

    ``turns`` comes from :func:`numbered_turns`. Returns one row per
    conversation: ``conv_id``; ``gaps``, the turn numbers missing between the
    first and last; how many turns are ``blank``, ``duplicate`` or
    ``truncated``; ``illegal``, the neighbouring turns whose speakers may not
    follow each other; ``cost`` and ``audit`` of the edits (D, I, K and R for
    delete, insert, keep and reassign); and ``left``, the turns that remain, by
    number and by new role if it changes.

    Blank and duplicate turns are always deleted. An empty table gives no rows.
    The search sees one letter per turn, in pieces; texts never leave the JVM.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(~initial.isin("s", "u", "a"), "x").otherwise(initial)
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    whole = Window.partitionBy("conv_id")
    pair = F.concat(F.lag(initial).over(whole.orderBy("number")), initial)
    rows = turns.select("conv_id", "turn", "number", "fault", letter.alias("letter"), (~pair.isin("su", "ua", "au")).alias("illegal"))
    pieces = rows.groupBy("conv_id", F.floor(F.col("number") / PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "letter"))), lambda t: t["letter"]), "").alias("turns")
    )
    pieces = pieces.withColumn("last", F.col("piece") == F.max("piece").over(whole))
    searched = pieces.mapInArrow(_search, f"{_ddl(pieces)}, routes {_ROUTES}")
    together = searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "turns", "routes"))).alias("pieces"))
    edits = together.mapInArrow(_join, f"{_ddl(together.select('conv_id'))}, cost long, audit string, left {_TURNS}")
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[_count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        _count(F.col("illegal")).alias("illegal"),
    )
    joined = faults.alias("f").join(edits.alias("e"), F.col("f.conv_id").eqNullSafe(F.col("e.conv_id")))
    return joined.select("f.*", "e.cost", "e.audit", "e.left")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place``, ``role`` and ``text``, empty if inserted."""
    left = repairs.select("conv_id", F.posexplode("left").alias("place", "turn")).select("conv_id", "place", "turn.*").alias("l")
    same = F.col("l.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("l.number") == F.col("t.number"))
    role, text = F.coalesce("l.role", "t.role").alias("role"), F.coalesce("t.text", F.lit("")).alias("text")
    return left.join(turns.alias("t"), same, "left").select("l.conv_id", "l.place", role, text)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines: ``conv_id`` and ``sha256``.

    ``turns`` comes from :func:`repaired_turns`. Turns stream by in order, so
    a long conversation is never held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, whole, ids, sums, kind = None, None, [], [], None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if whole is None or conv_id != current:
                    if whole is not None:
                        ids.append(current)
                        sums.append(whole.hexdigest())
                    current, whole = conv_id, hashlib.sha256(line.encode())
                else:
                    whole.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums, pa.string())], ["conv_id", "sha256"])
            ids, sums = [], []
        if whole is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([whole.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, f"{_ddl(lines.select('conv_id'))}, sha256 string")
