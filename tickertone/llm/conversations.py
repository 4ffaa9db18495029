"""Audit and repair of conversations whose turns were lost, emptied, repeated, cut off or given the wrong role."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.common import arrow_schema, stored

WHITE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SOUND, UNUSABLE, CUT_OFF = 0, 4, 8  # a turn's code is one of these plus the number of its role
LEAST_COST = {SOUND: 0, UNUSABLE: DELETE, CUT_OFF: TRUNCATED}
ROLES = "?sua"  # by first letter: other roles, system, user, assistant
SEGMENT = 32  # turns that are searched at once
NEVER = 1 << 40

# After what came last (nothing, system, user, assistant), the role that must follow, and what it costs to end there.
NEXT = (2, 2, 3, 2)
ENDINGS = (0, 2 * INSERT, INSERT, 0)
SPELLED = {2: "user", 3: "assistant"}

AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
REPAIRED = "conv_id long, place int, turn long, role string, text string"
BATCH_ROWS = 5_000


def edits_of(code: int, last: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, turns read, what came last then) of every edit at a turn, in ASCII order."""
    role, fault = code % 4, code - code % 4
    follows = NEXT[last]
    found = [("D", DELETE, 1, last), ("I", INSERT, 0, follows)]
    if fault != UNUSABLE:
        cut = TRUNCATED if fault == CUT_OFF else 0
        if role == follows or role == 1 and last == 0:
            found.append(("K", cut, 1, role))
        found.append(("R", REROLE + cut, 1, follows))
    return found


@lru_cache(maxsize=200_000)
def cheapest_edits(codes: bytes, last: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, edits and final state of the cheapest way through some turns; of equally cheap ones the ASCII-least.

    Iterative-deepening A*: a depth-first search tries edits in ASCII order and gives up where the cost so far
    and the least possible rest exceed a bound, which rises until a way is found. ``after`` is what the rest of
    the conversation costs from each state.
    """
    rest = [min(after)]
    for code in reversed(codes):
        rest.append(rest[-1] + LEAST_COST[code - code % 4])
    # The least cost from each turn and state. A failed search raises it, so the state is not tried again below that.
    least = [[h] * 4 for h in reversed(rest[1:])] + [list(after)]

    def search(i: int, last: int, left: int) -> tuple[str, int] | None:
        if least[i][last] > left:
            return None
        if i == len(codes):
            return "", last
        needed = NEVER
        for edit, cost, read, then in edits_of(codes[i], last):
            found = search(i + read, then, left - cost)
            if found:
                return edit + found[0], found[1]
            needed = min(needed, cost + least[i + read][then])
        least[i][last] = max(least[i][last], needed)
        return None

    while True:
        bound = least[0][last]
        if found := search(0, last, bound):
            return bound, *found


def repair(codes: bytes) -> tuple[int, str]:
    """Cost and edits that give the roles an optional system turn and then user and assistant in turn.

    Long conversations are searched in segments, the last first, so the work grows with their length.
    """
    starts = range(0, len(codes), SEGMENT)
    after, ways = ENDINGS, []
    for start in reversed(starts[1:]):
        ways.append([cheapest_edits(codes[start:start + SEGMENT], last, after) for last in range(4)])
        after = tuple(w[0] for w in ways[-1])
    cost, edits, last = cheapest_edits(codes[:SEGMENT], 0, after)
    parts = [edits]
    for way in reversed(ways):
        _, edits, last = way[last]
        parts.append(edits)
    return cost, "".join(parts) + "I" * (ENDINGS[last] // INSERT)


def _in_order(turns: DataFrame, *columns) -> DataFrame:
    """Each conversation's turns together and in order: by number (none first), role and text.

    Texts are compared by their first characters and a checksum, so the audit need not move them.
    """
    order = ["conv_id", "turn", "role", "start", "digest"]
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
            .withColumns({"start": F.substring("text", 1, 80), "digest": F.unhex(F.md5("text"))})
            .select(*order, *columns)), order


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and its cheapest repair.

    * gaps: numbers missing between the least and greatest turn number;
    * blank, duplicate, truncated: turns without a visible character, with a role and text seen earlier, and
      without a sentence end at their end; only a turn's first fault counts;
    * illegal: neighbours whose roles may not follow each other;
    * cost, audit: the cheapest edits, a letter each: Keep, Rerole, Delete, Insert.

    Null roles and texts count as empty. Turns without a conv_id form one conversation. Repeated rows are
    duplicates. Only a few bytes per turn are moved and held, however long the texts are.
    """
    shown = F.rtrim("text", F.lit(WHITE))
    rows, order = _in_order(turns, (shown == "").alias("blank"),
                            (~F.right(shown, F.lit(1)).isin(*SENTENCE_ENDS)).alias("truncated"))
    arrow = arrow_schema(AUDIT)

    def run(batches):
        names, done = [f.name for f in arrow], []
        for conv, own in _conversations(batches):
            done.append((conv, *_audit(own)))
            if len(done) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], arrow)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], arrow)

    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, AUDIT)


def _conversations(batches) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(conv_id, its rows) for rows that come sorted; the rows are read as they are asked for."""
    from itertools import groupby

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _audit(rows) -> tuple:
    codes, seen = bytearray(), set()
    first = last = None
    numbers = blank = duplicate = truncated = illegal = 0
    before = ""
    for _, turn, role, _, digest, is_blank, is_cut in rows:
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        repeated = (role, digest) in seen
        seen.add((role, digest))
        blank, duplicate = blank + is_blank, duplicate + (repeated and not is_blank)
        unusable = is_blank or repeated
        truncated += is_cut and not unusable
        initial = role[:1]
        illegal += bool(codes) and before + initial not in ("su", "ua", "au")
        before = initial
        codes.append((UNUSABLE if unusable else CUT_OFF if is_cut else SOUND) + max(0, ROLES.find(initial or "?")))
    gaps = 0 if first is None else last - first + 1 - numbers
    return gaps, blank, duplicate, truncated, illegal, *repair(bytes(codes))


def _repaired(rows) -> Iterator[tuple[int | None, str, str]]:
    """(turn, role, text) of a conversation after its edits, which stand in its first row."""
    edits = next(rows)[-1]
    last = 0
    for edit in edits:
        if edit == "I":
            turn, role, text = None, SPELLED[NEXT[last]], ""
        else:
            _, _, turn, role, _, _, text = next(rows)
            if edit == "D":
                continue
            if edit == "R":
                role = SPELLED[NEXT[last]]
        last = ROLES.index(role[0])
        yield turn, role, text


def _with_edits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    rows, order = _in_order(turns, "text")
    edits = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.lit("").alias("start"), F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"))
    both = edits.unionByName(rows.withColumn("kind", F.lit(1)))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *order[1:])


def repaired_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of ``audit_conversations``: (conv_id, place, turn, role, text).

    Inserted turns have an empty text and no number. Each conversation is read as a stream and never held.
    """
    arrow = arrow_schema(REPAIRED)

    def run(batches):
        names, done = [f.name for f in arrow], []
        for conv, own in _conversations(batches):
            for place, found in enumerate(_repaired(own)):
                done.append((conv, place, *found))
                if len(done) == BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], arrow)
                    done = []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], arrow)

    return _with_edits(turns, audits).mapInArrow(run, REPAIRED)


def repaired_checksums(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of each repaired conversation, written as ``role:text`` lines."""
    kind = "conv_id long, repaired_sha256 string"
    arrow = arrow_schema(kind)

    def run(batches):
        found = {"conv_id": [], "repaired_sha256": []}
        for conv, own in _conversations(batches):
            checksum = hashlib.sha256()
            for place, (_, role, text) in enumerate(_repaired(own)):
                checksum.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            found["conv_id"].append(conv)
            found["repaired_sha256"].append(checksum.hexdigest())
        yield pa.RecordBatch.from_pydict(found, arrow)

    return _with_edits(turns, audits).mapInArrow(run, kind)


def audited_with_checksums(turns: DataFrame) -> DataFrame:
    """The audit of every conversation and the checksum of its repaired text."""
    audits = stored(audit_conversations(turns), "conversation-audits")
    sums = repaired_checksums(turns, audits).withColumnRenamed("conv_id", "_repaired_id")
    return (audits.join(sums, audits["conv_id"].eqNullSafe(sums["_repaired_id"])).drop("_repaired_id"))
