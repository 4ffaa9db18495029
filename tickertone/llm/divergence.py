"""Audit of how the word use of sources differs, within each language."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.common import arrow_schema, map_rows, raw_texts, stored

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
HELD_TERMS = 500_000  # counts that a task holds before it hands them on
CHUNK = 1 << 20  # pairs of a node and an ancestor that are computed at once

# Terms are runs of ASCII letters and bytes of other characters; A-Z are lower-cased, all else separates.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def term_counts(docs: DataFrame, numbers: dict[tuple[str, str], int]) -> DataFrame:
    """(lang, number, term, n, docs): occurrences and documents by source, added up within each task first."""
    kind = "lang string, number int, term string, n long, docs long"
    arrow = arrow_schema(kind)
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches):
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            for key, text in zip(keys, raw_texts(batch)):
                if key not in held:
                    held[key] = Counter(), Counter()
                counts, documents = held[key]
                words = text.translate(LETTERS).split()
                size -= len(documents)
                counts.update(words)
                documents.update(set(words))
                size += len(documents)
                if size > HELD_TERMS:
                    yield from rows(held)
                    held, size = {}, 0
        yield from rows(held)

    def rows(held):
        for key, (counts, documents) in held.items():
            n = len(counts)
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.array([key[0]] * n, pa.string()), pa.array([shared.value[key]] * n, pa.int32()), terms,
                pa.array(counts.values(), pa.int64()), pa.array([documents[t] for t in counts], pa.int64())], schema=arrow)

    return (docs.mapInArrow(run, kind).groupBy("lang", "number", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def scaled_share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)) in whole numbers."""
    whole = "decimal(19,0)"
    parts = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast(whole)
    return F.call_function("div", parts, (total + terms).cast(whole)) + 1


def scaled_shares(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``scaled_share`` for arrays, with ``size`` for total and terms: a long division in steps of 1000 keeps it exact."""
    share, left = np.divmod(count + 1, size)
    for _ in range(3):
        more, left = np.divmod(left * 1000, size)
        share = share * 1000 + more
    return share + 1


def gap(p, q):
    """Squared distance of two shares over the second, rounded down; for columns of whole numbers as for arrays."""
    return (p - q) * (p - q) // q


def gap_of(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


class TermTree:
    """A frequent-pattern tree of term rows, read in the order of its paths.

    A path is a term's sources in order, each with the term's count there. Terms whose rows begin alike
    run through the same nodes, and a node knows how many terms do. As equal beginnings lie together,
    levels of the tree are found by comparing neighbouring rows, and no nodes are linked.
    """

    def __init__(self, starts: np.ndarray, source: np.ndarray, count: np.ndarray, times: np.ndarray):
        lengths = np.diff(starts)
        same = np.zeros(len(lengths), np.int64)  # how many items a row begins with that the row before has too
        open_ = np.arange(1, len(lengths))
        depth = 0
        while len(open_):
            open_ = open_[(lengths[open_] > depth) & (lengths[open_ - 1] > depth)]
            a, b = starts[open_] + depth, starts[open_ - 1] + depth
            open_ = open_[(source[a] == source[b]) & (count[a] == count[b])]
            depth += 1
            same[open_] = depth
        at, terms = [], []
        for depth in range(int(lengths.max(initial=0))):
            rows = np.flatnonzero(lengths > depth)
            new = np.flatnonzero(same[rows] <= depth)
            at.append(starts[rows[new]] + depth)
            terms.append(np.add.reduceat(times[rows], new))
        self.source, self.count = source, count
        self.level = np.repeat(np.arange(len(at)), [len(a) for a in at])
        self.at, self.terms = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (at, terms))

    def ancestors(self):
        """(node, position of an ancestor) for all nodes, each with each ancestor once, in chunks."""
        ends = np.cumsum(self.level)
        first = 0
        while first < len(ends):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + CHUNK, "right")))
            levels = self.level[first:last]
            node = np.repeat(np.arange(first, last), levels)
            steps = np.arange(len(node)) - np.repeat(np.cumsum(levels) - levels, levels)
            yield node, self.at[node] - self.level[node] + steps
            first = last


def pair_corrections(tree: TermTree, size: np.ndarray, first: np.ndarray, end: np.ndarray):
    """What the tree's terms change in the distance of two sources, against terms that neither has.

    By source, ``size`` is what shares are divided by, and the sources of its language are those
    from ``first`` to ``end``. Yields (source, other, change) arrays.
    """
    absent = scaled_shares(np.zeros_like(size), size)
    every = scaled_shares(tree.count, size[tree.source])
    source, share = tree.source[tree.at], every[tree.at]
    # A term that one of two sources has: the same for all terms with an equal share in a source.
    order = np.lexsort((share, source))
    source_, share_, terms_ = source[order], share[order], tree.terms[order]
    if not len(order):
        return
    new = np.flatnonzero(np.append(True, (source_[1:] != source_[:-1]) | (share_[1:] != share_[:-1])))
    source_, share_, terms_ = source_[new], share_[new], np.add.reduceat(terms_, new)
    others = end[source_] - first[source_]
    for rows in np.array_split(np.arange(len(source_)), max(1, int(others.sum()) // CHUNK)):
        n = others[rows]
        own = np.repeat(rows, n)
        other = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n) + first[source_[own]]
        own, other = own[other != source_[own]], other[other != source_[own]]
        s, p, p0, q0 = source_[own], share_[own], absent[source_[own]], absent[other]
        yield s, other, terms_[own] * (gap(p, q0) - gap(p0, q0))
        yield other, s, terms_[own] * (gap(q0, p) - gap(q0, p0))
    # A term that both have: once for each node and ancestor, whatever the number of terms that pass them.
    for node, above in tree.ancestors():
        s, p, r, q = source[node], share[node], tree.source[above], every[above]
        p0, q0, n = absent[s], absent[r], tree.terms[node]
        yield s, r, n * (gap(p, q) - gap(p, q0) - gap(p0, q) + gap(p0, q0))
        yield r, s, n * (gap(q, p) - gap(q, p0) - gap(q0, p) + gap(q0, p0))


def added_up(parts, sources: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums by pair (source * sources + other) of many (source, other, change) arrays."""
    keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for source, other, change in parts:
        keys, sums = np.append(keys, source * sources + other), np.append(sums, change)
        order = np.argsort(keys, kind="stable")
        keys, sums = keys[order], sums[order]
        if len(keys):
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, sums = keys[new], np.add.reduceat(sums, new)
    return keys, sums


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the word use of each source apart, largest first.

    Part ``pair`` holds the distance to every other source of the language, part ``term`` the TOP_TERMS
    terms that the source uses more than its language does, with their share of that distance. Terms in at
    least LEAST_DOCUMENTS documents of a language count, with one occurrence added to each, and all numbers
    are whole. Null texts, languages and sources count as empty ones, and repeated rows as further documents.

    The result has a row for every pair of sources of a language, so the table of sources is small
    enough to be held by every task; term counts stay distributed.
    """
    spark = docs.sparkSession
    known = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sources = sorted(tuple(r) for r in known.select("lang", "source").distinct().collect())
    counts = term_counts(known, {key: i for i, key in enumerate(sources)})
    kept = stored(counts.groupBy("lang", "term")
                  .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                       F.array_sort(F.collect_list(F.struct("number", "n"))).alias("path"))
                  .where(F.col("docs") >= LEAST_DOCUMENTS).select("lang", "term", "lang_n", "path"), "kept-terms")

    langs = {r[0]: r[1:] for r in kept.groupBy("lang").agg(F.count("*"), F.sum("lang_n")).collect()}
    totals = dict(kept.select(F.inline("path")).groupBy("number").agg(F.sum("n")).collect())
    rows = [(i, lang, source, totals.get(i, 0), *langs.get(lang, (0, 0))) for i, (lang, source) in enumerate(sources)]
    table = spark.createDataFrame(rows, "number int, lang string, source string, total long, terms long, lang_total long")

    shares = (kept.select("term", "lang_n", F.inline("path")).join(F.broadcast(table), "number")
              .select("lang", "source", "term", scaled_share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                      scaled_share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")))
    telling = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           gap_of("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
            .unionByName(source_distances(kept, table, rows).withColumn("rank", F.row_number().over(order))))


def source_distances(kept: DataFrame, table: DataFrame, rows: list[tuple]) -> DataFrame:
    """(lang, source, part, item, value): the distance of every source to every other of its language over all kept terms."""
    langs = [row[1] for row in rows]
    size = np.array([max(1, total + terms) for _, _, _, total, terms, _ in rows], np.int64)
    first = np.array([bisect_left(langs, lang) for lang in langs], np.int64)
    end = np.array([bisect_right(langs, lang) for lang in langs], np.int64)
    shared = table.sparkSession.sparkContext.broadcast((size, first, end))

    def columns(batch):
        path = batch.column("path")
        items = path.flatten()
        starts = path.offsets.to_numpy().astype(np.int64)
        tree = TermTree(starts - starts[0], items.field(0).to_numpy().astype(np.int64), items.field(1).to_numpy(),
                        batch.column("times").to_numpy())
        keys, sums = added_up(pair_corrections(tree, *shared.value), len(size))
        return {"a": keys // len(size), "b": keys % len(size), "change": sums}

    paths = kept.groupBy("path").agg(F.count("*").alias("times")).repartitionByRange("path").sortWithinPartitions("path")
    changes = map_rows(paths, "a int, b int, change long", columns).groupBy("a", "b").agg(F.sum("change").alias("change"))
    base = table.select("lang", "number", "source", "terms", F.when(F.col("terms") > 0, scaled_share(
        F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1).alias("absent"))
    other = base.select("lang", *[F.col(c).alias(f"other_{c}") for c in ("number", "source", "absent")])
    return (base.join(other, "lang").where("number <> other_number")
            .join(changes, (F.col("number") == F.col("a")) & (F.col("other_number") == F.col("b")), "left")
            .select("lang", "source", F.lit("pair").alias("part"), F.col("other_source").alias("item"),
                    (F.col("terms") * gap_of("absent", "other_absent") + F.coalesce("change", F.lit(0))).alias("value")))
