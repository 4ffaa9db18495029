"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.common import map_rows, raw_texts, stored
from tickertone.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
# Any five of the eight byte positions contain exactly one of these fourteen
# sets of four (positions as 3-bit numbers that cancel out under XOR).
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased text's word shingles, repeats included; 0 for no words.

    A bit is set when more than half of the shingles' XXH64 values have it set.
    A text with fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row of ``docs``."""
    def columns(batch):
        prints = np.array([fingerprint(t, shingle_words) for t in raw_texts(batch)], np.uint64)
        return {"doc_id": batch.column("doc_id"), "fingerprint": prints.view(np.int64)}

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                    "doc_id long, fingerprint long", columns)


def position_keys(fingerprint: str = "fingerprint"):
    """One index key per position set: the set's number and the four bytes that stand there."""
    f = F.col(fingerprint)
    keys = []
    for n, positions in enumerate(POSITION_SETS):
        key = F.lit(n)
        for p in positions:
            key = F.shiftleft(key.cast("long"), 8).bitwiseOR(F.shiftrightunsigned(f, 8 * p).bitwiseAND(F.lit(255)))
        keys.append(key)
    return F.array(*keys)


def link_stars(values: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Edges (value, smallest value of its group) that join the fingerprints within ``max_bits`` of each other.

    Every pair of the posting list is counted byte by byte; pairs with the
    guaranteed number of equal bytes are verified bit by bit.
    """
    n = len(values)
    parent = np.arange(n)
    if n == 2:
        bits = int(values[0] ^ values[1]) & (2 ** 64 - 1)
        return [(int(values.max()), int(values.min()))] if bits.bit_count() <= max_bits else []
    u = values.view(np.uint64)
    for i in range(n):
        apart = np.flatnonzero(parent[i + 1:] != parent[i]) + i + 1
        if not len(apart):
            continue
        differing = u[apart] ^ u[i]
        equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        near = equal_bytes >= 8 - max_bits
        near[near] = np.bitwise_count(differing[near]) <= max_bits
        if near.any():
            joined = np.unique(np.append(parent[apart[near]], parent[i]))
            parent[np.isin(parent, joined)] = joined[0]
    least = {}
    for root in np.unique(parent):
        members = values[parent == root]
        least.update((int(v), int(members.min())) for v in members if v != members.min())
    return list(least.items())


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect distinct fingerprints at ``max_bits`` (at most 3) differing bits or fewer.

    Two fingerprints that differ in at most three bits agree in at least five of
    their eight bytes, so they share one key of the inverted index over byte
    positions. Each posting list gives at most one edge per fingerprint, not its pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees links of at most 3 bits")
    postings = distinct.select("fingerprint", F.explode(position_keys()).alias("key"))
    shared = (postings.groupBy("key").agg(F.collect_list("fingerprint").alias("prints"))
              .where(F.size("prints") > 1))

    def columns(batch):
        edges = [e for v in batch.column("prints").to_pylist() for e in link_stars(np.array(v, np.int64), max_bits)]
        return {"a": [e[0] for e in edges], "b": [e[1] for e in edges]}

    return map_rows(shared.select("prints"), "a long, b long", columns).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links. Null and empty
    texts have fingerprint 0 and link like any other. A null doc_id keeps its
    row and never gives a component its id; repeated rows stay repeated. Other
    columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Columns stay as they are. Rows without a doc_id stay, as they cannot be told apart.
    """
    later = (near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id")
             .select(F.col("doc_id").alias("later_id")).distinct())
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")
