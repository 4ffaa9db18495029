"""Verdicts on web addresses from a large list of rules, held as one sorted array of digests."""

from __future__ import annotations

import os
import re
import string
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.common import map_rows
from tickertone.session import run_folder

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Words of host names that get an address blocked when no rule fits it.
BLOCKED_WORDS = ("adult", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn", "viagra", "xxx")

WORD_MARK = "?"  # stands in no host, so words, hosts and rules share the array without mixing


def host_of(url: str = "url"):
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; empty without one."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str = "url"):
    """What follows the host up to a question mark or hash; may be empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def digest(entry: str) -> int:
    return xxhash.xxh64_intdigest(entry.encode("utf-8", "surrogatepass"))


def build_url_list(spark: SparkSession, rules: Iterable[tuple[str, str]], words: Iterable[str] = BLOCKED_WORDS) -> str:
    """Write the array to the shared work folder, hand it to all executors, and return its name there.

    A rule is a host, a slash and the start of a path (``example.org/blog/``) with its verdict, ``allow``
    or ``block``; the last of several equal rules counts.
    """
    verdicts = {WORD_MARK + word.lower(): ("block", []) for word in words}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        if not host or not slash or verdict not in ("allow", "block"):
            raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
        host = host.lower()
        verdicts[f"{host}/{path}"] = (verdict, [])
        lengths = verdicts.setdefault(host, (None, []))[1]
        if len(path) + 1 not in lengths:
            lengths.append(len(path) + 1)
    rows = sorted((digest(entry), entry, *found) for entry, found in verdicts.items())
    columns = [*zip(*rows)] or [()] * 4
    table = pa.table({"digest": pa.array(columns[0], pa.uint64()), "entry": pa.array(columns[1], pa.string()),
                      "verdict": pa.array(columns[2], pa.string()), "lengths": pa.array(columns[3], pa.list_(pa.int32()))})
    name = f"urls-{uuid.uuid4().hex}.arrow"
    files, folder = fs.FileSystem.from_uri(run_folder(spark, "url-list"))
    files.create_dir(folder)
    with files.open_output_stream(f"{folder}/{name}") as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table, max_chunksize=max(1, len(table)))
    spark.sparkContext.addFile(run_file(files, f"{folder}/{name}", spark))
    return name


def run_file(files: fs.FileSystem, path: str, spark: SparkSession) -> str:
    """The file's address as Spark reads it: its path on a local disk, or else with the work folder's scheme."""
    if isinstance(files, fs.LocalFileSystem):
        return path
    root = spark.sparkContext.getCheckpointDir()
    return root[:root.index("/", root.index("://") + 3)] + os.path.join("/", path)


class UrlList:
    """The array, mapped into memory: all Python workers of an executor share its pages."""

    def __init__(self, path: str):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all().combine_chunks()
        self.entries, self.verdicts, self.lengths = (_whole(table[c]) for c in ("entry", "verdict", "lengths"))
        self.digests = _whole(table["digest"]).to_numpy()
        self.longest = pc.max(pc.utf8_length(self.entries)).as_py() or 0

    def find(self, texts: list[str]) -> np.ndarray:
        """The array's row of each text, or -1: a binary search for the digests, then the stored texts are compared."""
        wanted = np.fromiter(map(digest, texts), np.uint64, len(texts))
        at, end = np.searchsorted(self.digests, wanted), np.searchsorted(self.digests, wanted, "right")
        found, asked = np.full(len(texts), -1), pa.array(texts, pa.string())
        left = np.flatnonzero(at < end)
        while len(left):  # once, unless different texts share a digest
            same = pc.equal(self.entries.take(pa.array(at[left])), asked.take(pa.array(left))).to_numpy(zero_copy_only=False)
            found[left[same]] = at[left[same]]
            at[left] += 1
            left = left[~same & (at[left] < end[left])]
        return found

    def host_ends(self, host: str) -> list[str]:
        """The host and the domains above it, as far as they are short enough to be in the list."""
        ends, at = [], max(0, len(host) - self.longest)
        if at:
            at = host.find(".", at - 1) + 1
            if not at:
                return ends
        while True:
            ends.append(host[at:])
            at = host.find(".", at) + 1
            if not at:
                return ends
        return ends

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list, list, list]:
        """Rule, verdict and blocked word of each address."""
        known = dict.fromkeys(hosts)
        ends = [(host, end) for host in known for end in self.host_ends(host)]
        lengths: dict[str, list] = {}
        for i, row in zip(range(len(ends)), self.find([end for _, end in ends]).tolist()):
            if row >= 0:
                lengths.setdefault(ends[i][0], []).append((ends[i][1], self.lengths[row].as_py()))
        words = [(host, word) for host in known for word in re.split(r"[^a-z0-9]+", host) if len(word) < self.longest]
        blocked = {host: word for (host, word), row in zip(words, self.find([WORD_MARK + w for _, w in words]).tolist())
                   if row >= 0}
        tried = [(i, end + path[:n], len(end)) for i, (host, path) in enumerate(zip(hosts, paths))
                 for end, own in lengths.get(host, ()) for n in own if n <= len(path)]
        best: dict[int, tuple] = {}
        for (i, rule, n), row in zip(tried, self.find([t[1] for t in tried]).tolist()):
            if row >= 0:
                best[i] = max(best.get(i, (0,)), (len(rule), n, rule, row))
        rules = [best[i][2] if i in best else None for i in range(len(hosts))]
        verdicts = [self.verdicts[best[i][3]].as_py() if i in best else "block" if host in blocked else "allow"
                    for i, host in enumerate(hosts)]
        return rules, verdicts, [None if i in best else blocked.get(host) for i, host in enumerate(hosts)]


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks else pa.array([], column.type)


def judge_urls(pages: DataFrame, url_list: str) -> DataFrame:
    """(page_id, host, path, rule, verdict, word) of every row of ``pages`` (page_id, url).

    A rule fits its host and all subdomains when the path starts with the rule's. The longest rule
    wins, of equally long ones that with the longer host. Where none fits, an address is blocked for a listed ``word`` in its
    host and allowed otherwise. A port counts as part of the host. Null addresses and those without ``://`` have an
    empty host and path and are allowed. Repeated rows stay, and other columns are not read.
    """
    def columns(batch, known):
        hosts, paths = (batch.column(c).to_pylist() for c in ("host", "path"))
        return dict(zip(("rule", "verdict", "word"), known.judge(hosts, paths)),
                    **{c: batch.column(c) for c in ("page_id", "host", "path")})

    return map_rows(pages.select(F.col("page_id").cast("long"), host_of().alias("host"), path_of().alias("path")),
                    "page_id long, host string, path string, rule string, verdict string, word string", columns,
                    lambda: UrlList(SparkFiles.get(url_list)))
