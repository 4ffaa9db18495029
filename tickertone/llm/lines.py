"""Removal of lines that repeat across a corpus, exactly or up to a few edits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.common import arrow_schema, map_rows, stored, texts
from tickertone.llm.components import connected_components

MAX_EDITS = 2  # characters in short lines, words in long ones
EDITED_SHARE = 20  # long lines may differ in one of so many characters
LONG = 60  # characters from which words are compared; there one changed word can be within EDITED_SHARE
LEAST_CHARACTERS = 20
BROADCAST_LINES = 1_000_000
POSTING = "key long, code long"


def code_of(text: str, seed: int = 0) -> int:
    """Signed 64-bit hash."""
    h = xxhash.xxh3_64_intdigest(text, seed)
    return h - (1 << 64) if h >> 63 else h


def lines_of(text: str) -> list[str]:
    return [line.strip() for line in text.split("\n")]


def allowed_edits(length: int) -> int:
    """The most characters in which two lines may differ, by the length of the longer one."""
    return max(MAX_EDITS, length // EDITED_SHARE)


def spellings(line: str, max_edits: int) -> list[tuple[int, list[str] | str]]:
    """The symbols that a line is indexed by, with a number for their kind: characters (0), or words (1) of long lines.

    Counted in words, one edit may change a whole word, so as few edits do for lines of any length.
    Lines without spaces, as in Chinese, and those about as long as LONG are indexed by characters too.
    """
    words = line.split(" ") if len(line) >= LONG else []
    found: list = [(1, words)] if len(words) > max_edits else []
    if not found or len(line) <= LONG + max_edits or len(words) * EDITED_SHARE < len(line):
        found.append((0, line))
    return found


def segments(length: int, max_edits: int) -> list[tuple[int, int]]:
    """(start, end) of the ``max_edits + 1`` nearly equal segments of a line of that many symbols."""
    parts = max_edits + 1
    cuts = [length * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def line_keys(line: str, max_edits: int) -> list[tuple[int, bool]]:
    """Index keys of a line: its own segments (True) and the parts that can equal a segment of a similar line.

    A key is the hash of a part with the length of the line that it is a
    segment of and the segment's number. Within ``max_edits`` edits of a line, some
    segment of the shorter one stays whole, and it can only have moved by as many
    symbols as edits remain on either side.
    """
    found = {}
    for kind, symbols in spellings(line, max_edits):
        for length in range(max(1, len(symbols) - max_edits), len(symbols) + 1):
            longer = len(symbols) - length
            for n, (start, end) in enumerate(segments(length, max_edits)):
                left, right = n, max_edits - n
                for at in range(max(start - left, start + longer - right, 0), min(start + left, start + longer + right) + 1):
                    part = symbols[at:at + end - start]
                    if len(part) == end - start:
                        key = code_of(" ".join(part) if kind else part, (length * (max_edits + 1) + n) * 2 + kind)
                        found[key] = found.get(key, False) or (not longer and at == start)
    return list(found.items())


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` edits turn ``a`` into ``b``.

    Equal ends go first. Then each character of ``b`` updates the differences between neighbouring cells of
    the table of distances, held as the bits of two numbers, until the diagonal band that ``most`` edits
    can reach is left.
    """
    if abs(len(a) - len(b)) > most:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:  # the longest common start
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    low, high = 0, min(len(a), len(b))
    while low < high:  # and end
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[len(a) - middle:] == b[len(b) - middle:] else (low, middle - 1)
    a, b = a[:len(a) - low], b[:len(b) - low]
    if not a or not b:
        return max(len(a), len(b)) <= most
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    whole, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = whole, 0, len(a)  # where a cell is one more or one less than the cell above it
    for j, c in enumerate(b, 1):
        same = places.get(c, 0)
        level = ((same & up) + up ^ up) | same | down
        right_up, right_down = down | ~(level | up) & whole, up & level
        distance += bool(right_up & last) - bool(right_down & last)
        if distance - (len(b) - j) > most:
            return False
        right_up, right_down = (right_up << 1 | 1) & whole, right_down << 1 & whole
        steep = same | down
        up, down = right_down | ~(steep | right_up) & whole, right_up & steep
    return distance <= most


def similar_in_group(codes: list[int], lines: list[str], max_edits: int) -> list[tuple[int, int]]:
    """Edges from each line to the smallest code of the lines it is connected with, within one posting list."""
    group = list(range(len(codes)))
    members = [[i] for i in group]
    words = [set(line.split(" ")) if len(line) >= LONG else None for line in lines]
    for i, line in enumerate(lines):
        for j in range(i + 1, len(lines)):
            if group[i] == group[j]:
                continue
            # Each changed word takes at most one word from either side.
            if words[i] and words[j] and (len(words[i] - words[j]) > max_edits or len(words[j] - words[i]) > max_edits):
                continue
            if within_edits(line, lines[j], allowed_edits(max(len(line), len(lines[j])))):
                small, large = sorted((group[i], group[j]), key=lambda g: len(members[g]))
                for k in members[small]:
                    group[k] = large
                members[large] += members[small]
    least = {g: min(codes[k] for k in members[g]) for g in set(group)}
    return [(code, least[g]) for g, code in zip(group, codes) if code != least[g]]


def _shared_keys(postings: DataFrame) -> DataFrame:
    """Postings of the keys that two or more lines share, one of them as its own segment."""
    arrow = arrow_schema(POSTING)

    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        key, code = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("key", "code"))
        order = np.lexsort((code, key))
        key, code = key[order], code[order]
        own, key = key & 1, key >> 1
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        counts = np.diff(np.append(starts, len(key)))
        # codes are sorted within an own/other half only, so compare their range over the whole list
        several = np.maximum.reduceat(code, starts) != np.minimum.reduceat(code, starts)
        chosen = np.repeat(several & (np.maximum.reduceat(own, starts) == 1), counts)
        yield pa.RecordBatch.from_arrays([pa.array(key[chosen]), pa.array(code[chosen])], schema=arrow)

    return postings.repartition(F.shiftright("key", 1)).mapInArrow(run, POSTING).distinct()


def similar_lines(docs: DataFrame, max_edits: int = MAX_EDITS, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Edges (a, b) that connect the codes of similar lines of at least ``least_characters``.

    Lines are similar when they differ in at most ``allowed_edits`` characters and these lie in at most
    ``max_edits`` places: characters of short lines, or words of long ones.
    """
    whole = docs.select(F.col("text").cast("string"))

    def long_lines(batch):
        return {line for text in texts(batch) for line in lines_of(text) if len(line) >= least_characters}

    def post(batch):
        keys, codes = [], []
        for line in long_lines(batch):
            found = line_keys(line, max_edits)
            keys += [key & ~1 | own for key, own in found]
            codes += [code_of(line)] * len(found)
        return {"key": np.array(keys, np.int64), "code": np.array(codes, np.int64)}

    def spell(batch):
        lines = list(long_lines(batch))
        return {"code": [code_of(line) for line in lines], "line": lines}

    shared = stored(_shared_keys(map_rows(whole, POSTING, post)), "line-keys")
    wanted = shared.select("code").distinct()
    if shared.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    lines = map_rows(whole, "code long, line string", spell).join(wanted, "code", "left_semi").dropDuplicates(["code"])
    groups = (shared.join(lines, "code").groupBy("key")
              .agg(F.collect_list("code").alias("codes"), F.collect_list("line").alias("lines")))

    def verify(batch):
        edges = [e for codes, own in zip(batch.column("codes").to_pylist(), batch.column("lines").to_pylist())
                 for e in similar_in_group(codes, own, max_edits)]
        return {"a": [e[0] for e in edges], "b": [e[1] for e in edges]}

    return map_rows(groups.select("codes", "lines"), "a long, b long", verify).distinct()


def held_by_tasks(table: DataFrame) -> DataFrame:
    """``table``, sent whole to every task where it is small, so that frequent keys of the other side stay spread."""
    return F.broadcast(table) if table.count() <= BROADCAST_LINES else table


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, repeats) of the documents with lines that stand earlier in the corpus.

    ``repeats`` has for each such line: its number ``line``, its class ``class_id``, where the class stands first
    (``first_doc_id``, ``first_line``), and ``links``, the number of other places of the class. Lines are
    compared without white space at their ends; empty ones don't count. Similar lines form one
    class, over chains of similar lines too. Documents with the same doc_id count as one; rows
    without a doc_id neither lose lines nor cause others to.
    """
    known = docs.where("doc_id is not null")

    def place(batch):
        found = [(doc, n, code_of(line)) for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch))
                 for n, line in enumerate(lines_of(text)) if line]
        return dict(zip(("doc_id", "line", "code"), zip(*found))) if found else None

    places = stored(map_rows(known.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                             "doc_id long, line int, code long", place), "line-places")
    groups = held_by_tasks(stored(connected_components(similar_lines(known, max_edits)), "line-classes"))
    classed = places.join(groups, places["code"] == groups["node"], "left").select(
        F.coalesce("component", "code").alias("class_id"), "doc_id", "line")
    first = stored(classed.groupBy("class_id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1"), "first-lines")
    repeat = F.struct("line", "class_id", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"),
                      (F.col("n") - 1).alias("links"))
    return (classed.join(held_by_tasks(first), "class_id").where(F.struct("doc_id", "line") > F.col("first"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set(repeat)).alias("repeats")))


def without_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` tells; other columns stay as they are.

    A document of which every line goes is dropped, as all its text stands elsewhere; texts that were empty before stay.
    """
    repeated = stored(repeated_lines(docs, max_edits), "repeated-lines").select(
        F.col("doc_id").alias("_repeats_in"), F.col("repeats.line").alias("_repeated_lines"))
    if repeated.agg(F.coalesce(F.sum(F.size("_repeated_lines")), F.lit(0))).first()[0] <= BROADCAST_LINES:
        repeated = F.broadcast(repeated)
    kept = F.filter(F.split("text", "\n"), lambda line, n: ~F.array_contains("_repeated_lines", n))
    text = F.when(F.col("_repeated_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return (docs.join(repeated, docs["doc_id"] == repeated["_repeats_in"], "left").withColumn("text", text)
            .where("_repeated_lines is null or trim(both '\n\t ' from text) <> ''")
            .drop("_repeats_in", "_repeated_lines"))
