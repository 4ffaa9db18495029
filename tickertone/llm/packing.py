"""Packing of tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickertone.llm.common import Remembered, map_rows, stored, texts

CAPACITY = 2048
END_OF_DOCUMENT = 0
GROUP_PIECES = 50_000
EXCHANGES = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, spread int"
PLACED = f"{PIECES}, sequence_id long, offset long, free int, bins long, bound long"
# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOUBLE_SPACE = re.compile(r"\s\s")


class TokenIds:
    """Token ids of texts as little-endian 32-bit integers, remembering the ids of words already seen.

    The byte-level tokenizer never joins characters across a single space, so a
    text is the sum of its words with the space before them. Texts with runs of
    white space or special tokens are encoded as a whole. Beside the tokenizer's JSON file
    stands its vocabulary as a rank file, from which single words are encoded faster.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path.removesuffix(".json") + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words = Remembered(self.encode_word)

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_word(self, word: str) -> bytes:
        return array("I", self.plain.encode_ordinary(word)).tobytes()

    def of_text(self, text: str) -> bytes:
        if DOUBLE_SPACE.search(text) or any(s in text for s in self.special):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.words[first] + b"".join([self.words[" " + w] for w in rest])


@cache
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32 of the ids) of one document; the first piece takes the remainder."""
    total = len(ids) // 4
    ends = range(total % capacity or capacity, total + 1, capacity) if total > capacity else [total]
    pieces, start = [], 0
    for n, end in enumerate(ends):
        pieces.append((n, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
        start = end
    return pieces


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces to pack: each document's ids and the end id, cut only where longer than ``capacity``."""
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def columns(batch, tokens):
        rows = [(doc, *piece) for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch))
                for piece in cut(tokens.of_text(text) + end, capacity)]
        doc, piece, start, length, crc = zip(*rows)
        spread = (np.array(crc, np.int64) * 31 + np.arange(len(crc)) * 7919) & 0x7FFFFFFF
        return {"doc_id": doc, "piece": piece, "start": start, "length": length, "ids_crc32": crc, "spread": spread}

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), PIECES, columns,
                    lambda: token_ids(tokenizer_path))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset in it, free room of that bin) of every length; the longest go first, each where it leaves least room."""
    bins, offsets, room = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit r is set while some bin has r free tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = filled >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            b = by_room[free].pop()
            if not by_room[free]:
                filled ^= 1 << free
        else:
            free, b = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i], room[b] = b, capacity - free, free - n
        if not by_room[free - n]:
            filled |= 1 << (free - n)
        by_room[free - n].append(b)
    return bins, offsets, np.array(room, np.int64)[bins]


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can undercut, from two families of dual feasible functions.

    Such a function maps lengths so that whatever fits into one bin still sums
    to at most one bin; the mapped total then bounds the number of bins.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    total = int((count * size).sum())
    best = -(-total // capacity)
    above, below = count[::-1].cumsum()[::-1], (count * size).cumsum()
    for small in range(1, capacity // 2 + 1):  # lengths over capacity - small fill a bin, those under small count nothing
        large = int(above[capacity - small + 1])
        middle = int(below[capacity - small] - below[small - 1])
        best = max(best, large + -(-middle // capacity))
    for k in range(1, 33):  # lengths round down to k-ths of a bin, except exact multiples of 1 / (k + 1)
        parts, rest = np.divmod((k + 1) * size, capacity)
        scaled = np.where(rest == 0, size * k, parts * capacity)
        best = max(best, -(-int((count * scaled).sum()) // (k * capacity)))
    return best


def _fill(pieces: DataFrame, capacity: int, group_pieces: int, turn: int) -> DataFrame:
    groups = max(1, -(-pieces.count() // group_pieces))
    group = F.pmod(F.xxhash64("spread", F.lit(turn)), F.lit(groups)).alias("part")

    def fill(key, part: pd.DataFrame) -> pd.DataFrame:
        lengths = part["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        return part.drop(columns="part").assign(
            sequence_id=(turn << 58) + (int(key[0]) << 24) + bins, offset=offsets, free=free,
            bins=bins.max() + 1, bound=least_bins(lengths, capacity))

    return stored(pieces.select("*", group).groupBy("part").applyInPandas(fill, PLACED), "packing")


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
         exchanges: int = EXCHANGES) -> DataFrame:
    """Every piece with its sequence and its place there.

    Groups of about ``group_pieces`` pieces are packed best-fit decreasing. A group
    that meets its lower bound is final. The others pool the pieces of their
    sequences with free room, deal them into new groups and pack again, as long as
    that saves sequences. An empty input gives an empty result.
    """
    placed = _fill(pieces, capacity, group_pieces, 0)
    unsettled = "bins > bound and free > 0"
    for turn in range(1, exchanges + 1):
        pool = placed.where(unsettled)
        groups, before = pool.agg(F.count_distinct(F.shiftright("sequence_id", 24)),
                                  F.count_if(F.col("offset") == 0)).first()
        if groups < 2:
            break
        again = _fill(pool.select(*[f.split()[0] for f in PIECES.split(", ")]), capacity, group_pieces, turn)
        if again.where("offset = 0").count() >= before:
            break
        placed = placed.where(f"not ({unsettled})").union(again)
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: where it was cut, a checksum of its ids, its sequence and offset.

    Null and empty texts are one end id. Rows with a null or repeated doc_id are packed like others.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_path, capacity), "pieces")
    return pack(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
