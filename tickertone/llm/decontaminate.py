"""Documents that contain benchmark items, literally or paraphrased, found by latent semantic search."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.common import arrow_schema, map_rows, stored, texts

TERMS = 1 << 15
RANK = 16
EXTRA = 8
SKETCH = 112
ROUNDS = 3
CHUNK = 8_000  # steps that a task multiplies at once, about
PIECE = 4_000  # steps of a text that are kept together
BLOCKS = 64
STEP = 16  # words; the passages that the latent space is learned from are two steps long
LEAST_COSINE = 0.25
COMMON = 0.8
COMMON_WITH_ANSWER = 0.6
ANSWER_WORDS = 5
BLOCK_ITEMS = 2_000
BAND_ITEMS = 100
PART = 1 << 16  # words that are searched at once, about
CHARACTERS = 1 << 18  # of the texts whose words are numbered at once, about
FACTOR = 0x9E3779B97F4A7C15
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "“”‘’«»„…–—¿¡"


def tokens_of(text: str) -> list[str]:
    return text.lower().split()


def plain(token: str) -> str:
    return token.strip(PUNCTUATION)


def term(token: str) -> int:
    """The hashed number of a word; 0 for tokens of punctuation alone."""
    word, code = plain(token), 0
    for character in reversed(word):
        code = (code * FACTOR + ord(character)) % (1 << 64)
    return int(hashed(np.array([code], np.uint64))[0]) if word else 0


def hashed(codes: np.ndarray) -> np.ndarray:
    mixed = (codes ^ codes >> np.uint64(32)) * np.uint64(FACTOR) >> np.uint64(33)
    return (mixed % np.uint64(TERMS - 1)).astype(np.int16) + np.int16(1)


def in_parts(text: str) -> Iterator[str]:
    """The text, cut at white space when it is much longer than CHARACTERS."""
    at = 0
    while len(text) - at > CHARACTERS and (space := re.compile(r"\s").search(text, at + CHARACTERS)):
        yield text[at:space.start()]
        at = space.end()
    yield text[at:]


class Numbering:
    """Finds the ``term`` of every word of many texts with array operations over their characters.

    A word's code is a polynomial in FACTOR of its characters, so it is a difference of two running sums.
    """

    def __init__(self):
        self.kinds = np.zeros(0x110000, np.uint8)  # 1 for white space, 2 for punctuation
        self.kinds[[i for i in range(0x3001) if chr(i).isspace()]] = 1
        self.kinds[[*map(ord, PUNCTUATION)]] = 2
        self.powers = self.inverses = np.ones(0, np.uint64)

    def of(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's words, in order."""
        parts = [(i, part) for i, text in enumerate(texts) for part in in_parts(text.lower())]
        groups = np.cumsum([len(part) for _, part in parts]) // CHARACTERS
        bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(parts)]
        found = [self.numbers([part for _, part in parts[a:b]]) for a, b in zip(bounds, bounds[1:])]
        words = np.bincount([i for i, _ in parts], np.concatenate([n for _, n in found]), len(texts)).astype(np.int64)
        return np.split(np.concatenate([n for n, _ in found]), np.cumsum(words)[:-1])

    def numbers(self, lowered: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of some texts in lower case, and how many words each text has."""
        codes = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        if len(codes) > len(self.powers):
            self.powers, self.inverses = (
                np.multiply.accumulate(np.append(np.uint64(1), np.full(len(codes), f % (1 << 64), np.uint64)))
                for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
        kind = self.kinds.take(codes)
        space = kind == 1
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        first, end = edges[::2].copy(), edges[1::2].copy()
        words = np.diff(np.searchsorted(first, np.cumsum([len(t) + 1 for t in lowered])), prepend=0)
        marked = np.flatnonzero((kind.take(first) == 2) | (kind.take(end - 1) == 2))
        inner = np.append(np.flatnonzero(kind == 0), 0)
        a, b = (np.searchsorted(inner[:-1], e[marked]) for e in (first, end))
        first[marked] = inner[a]
        end[marked] = np.where(a < b, inner[b - 1] + 1, inner[a])
        sums = np.append(np.uint64(0), np.cumsum(codes * self.powers[:len(codes)], dtype=np.uint64))
        numbers = hashed((sums[end] - sums[first]) * self.inverses[first])
        numbers[first == end] = 0
        return numbers, words


def without_repeats(numbers: np.ndarray) -> np.ndarray:
    """The numbers with 0 for those that repeat the one before, which count nothing."""
    counted = numbers.copy()
    counted[1:][numbers[1:] == numbers[:-1]] = 0
    return counted


def last_seen(numbers: np.ndarray) -> np.ndarray:
    """For every place, the place before it with the same number, or -1."""
    order = np.argsort(numbers, kind="stable")
    found = np.full(len(numbers), -1)
    same = numbers[order[1:]] == numbers[order[:-1]]
    found[order[1:][same]] = order[:-1][same]
    return found


def item_step(words: int) -> int:
    """The power of two nearest to a quarter of an item's words: passages of four such steps are about as long as it."""
    return 1 << max(0, round(np.log2(words / 4)))


def step_sums(terms: np.ndarray, numbers: np.ndarray, size: int) -> np.ndarray:
    """Summed vectors of every ``size`` successive terms; the last ones may be fewer."""
    padded = np.zeros(-(-len(numbers) // size) * size, np.int64)
    padded[:len(numbers)] = numbers
    total = terms[padded[::size]]
    for i in range(1, size):
        total += terms[padded[i::size]]
    return total


def halved(steps: np.ndarray) -> np.ndarray:
    """Sums of every two successive steps."""
    pairs = steps[::2].copy()
    pairs[:len(steps) // 2] += steps[1::2]
    return pairs


def passage_sums(steps: np.ndarray) -> np.ndarray:
    """Sums of every four successive steps, or of all when there are no more."""
    if len(steps) <= 4:
        return steps.sum(0, keepdims=True)
    pairs = steps[:-1] + steps[1:]
    return pairs[:-2] + pairs[2:]


@dataclass
class LatentSpace:
    """A vector for each term: its place on the strongest latent directions, and a random sketch of the rest.

    Both are weighted by the term's inverse passage frequency. The sketch keeps rare words telling, which
    the latent directions alone would lose.
    """

    terms: np.ndarray

    def place(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def numbered(rows: DataFrame) -> DataFrame:
    """Term numbers of all texts as 16-bit integers, each text in pieces of whole steps that share one step with the next."""
    def columns(batch, numbering):
        pieces = []
        for numbers in map(without_repeats, numbering.of(texts(batch))):
            steps = max(1, -(-len(numbers) // STEP))
            padded = np.zeros(steps * STEP, np.int16)
            padded[:len(numbers)] = numbers
            pieces += [padded[at * STEP:(at + PIECE) * STEP].tobytes() for at in range(0, max(1, steps - 1), PIECE - 1)]
        return {"terms": pieces}

    return map_rows(rows.select(F.col("text").cast("string")), "terms binary", columns, Numbering)


@dataclass
class Passages:
    """Some pieces of texts: passage i is steps i and i + 1 of a piece, or its only step.

    A term counts once in a passage. ``first`` and ``second`` tell for each place whether its term counts in the passage
    that starts with its step, and in the one that ends with it. Where ``second`` holds, so does ``first``, unless
    the step is the last of its piece.
    """

    terms: np.ndarray
    first: np.ndarray
    second: np.ndarray
    starts: np.ndarray  # steps that a passage starts with

    @classmethod
    def of(cls, pieces: list[bytes]) -> Passages:
        terms = np.frombuffer(b"".join(pieces), np.int16)
        steps = np.array([len(p) for p in pieces]) // (2 * STEP)
        ends = np.cumsum(steps)
        alone = steps == 1
        starts, follows = np.ones(ends[-1], bool), np.ones(ends[-1], bool)
        starts[ends[~alone] - 1] = False
        follows[ends - steps] = False
        begin = np.repeat(np.arange(ends[-1]) * STEP, STEP)
        seen = last_seen(terms)
        known = terms > 0
        return cls(terms, known & (seen < begin) & np.repeat(starts, STEP),
                   known & (seen < begin - STEP) & np.repeat(follows, STEP), starts)

    def counts(self) -> np.ndarray:
        """How many passages have each term."""
        return np.bincount(self.terms[self.first], minlength=TERMS) + np.bincount(self.terms[self.second], minlength=TERMS)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For every step, the summed values of the terms of the passage that starts with it. Term 0 has the value 0."""
        total = step_sums(values, np.where(self.first, self.terms, 0), STEP)
        total[:-1] += step_sums(values, np.where(self.second, self.terms, 0), STEP)[1:]
        return total

    def add_to_terms(self, out: np.ndarray, vectors: np.ndarray) -> None:
        """Adds the vector of every passage to the rows of its terms."""
        before = np.roll(vectors, 1, axis=0)
        choice = np.concatenate([vectors, before, vectors + before]).T.astype(np.float64, order="C")
        kind = self.first + 2 * self.second
        places = np.flatnonzero(kind)
        found = self.terms[places].astype(np.int64)
        chosen = places // STEP + (kind[places] - 1) * len(vectors)
        for i, column in enumerate(choice):
            out[:, i] += np.bincount(found, column.take(chosen), TERMS)


def passages(batches) -> Iterator[Passages]:
    """The passages of numbered texts, about CHUNK steps at a time."""
    pieces, size = [], 0
    for batch in batches:
        for piece in batch.column("terms").to_pylist():
            pieces.append(piece)
            size += len(piece)
            if size >= 2 * STEP * CHUNK:
                yield Passages.of(pieces)
                pieces, size = [], 0
    if pieces:
        yield Passages.of(pieces)


def passage_frequencies(rows: DataFrame) -> tuple[int, np.ndarray]:
    """The number of passages of all texts, and of those with each term. Takes texts or what ``numbered`` made of them."""
    rows = rows if "terms" in rows.columns else numbered(rows)
    kind = "term int, n long"
    arrow = arrow_schema(kind)

    def count(batches):
        counts = np.zeros(TERMS + 1, np.int64)  # the first is for any passage
        for part in passages(batches):
            counts[0] += part.starts.sum()
            counts[1:] += part.counts()
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, TERMS), pa.int32()), pa.array(counts)], schema=arrow)

    counted = rows.mapInArrow(count, kind).groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(TERMS + 1)
    seen[counted["term"].to_numpy(np.int64) + 1] = counted["n"]
    return int(seen[0]), seen[1:]


def fit_latent_space(docs: DataFrame, items: DataFrame | list[str], rank: int = RANK) -> LatentSpace:
    """Randomized singular value decomposition of the TF-IDF passages of all ``docs`` and of the items.

    Words are looked up once; later rounds read their numbers. The passages stay distributed: each round multiplies the
    passage matrix and its transpose with a thin basis inside the tasks, and only sums of the size of the basis leave them.
    The directions are the best ones within the bases of all rounds together (a block Krylov method).
    """
    spark = docs.sparkSession
    if isinstance(items, list):
        items = spark.createDataFrame([(t,) for t in items], "text string")
    rows = stored(numbered(docs.select(F.col("text").cast("string")).union(items.select("text"))), "passage-terms")
    total, seen = passage_frequencies(rows)
    idf = np.log((total + 1) / (seen + 1)) + 0.1
    idf[0] = 0

    def multiplied(basis: np.ndarray) -> np.ndarray:
        """Transposed matrix times matrix times basis, summed over the tasks."""
        # The last column gives the squared length of each passage.
        shared = spark.sparkContext.broadcast(np.hstack([basis * idf[:, None], idf[:, None] ** 2]).astype(np.float32))
        kind = "part int, block binary"
        arrow = arrow_schema(kind)

        def product(batches):
            weighted = shared.value
            out = np.zeros((TERMS, weighted.shape[1] - 1), order="F")
            for part in passages(batches):
                sums = part.sums(weighted)
                part.add_to_terms(out, sums[:, :-1] / np.maximum(sums[:, -1:], 1e-9))
            blocks = [b.tobytes() for b in np.split(out, BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], schema=arrow)

        def add(part: pd.DataFrame) -> pd.DataFrame:
            total = np.sum([np.frombuffer(b) for b in part["block"]], axis=0)
            return pd.DataFrame({"part": part["part"][:1], "block": [total.tobytes()]})

        blocks = rows.mapInArrow(product, kind).groupBy("part").applyInPandas(add, kind).toPandas()
        total = np.zeros((BLOCKS, basis.size // BLOCKS))
        for part, block in zip(blocks["part"], blocks["block"]):
            total[part] = np.frombuffer(block)
        return total.reshape(basis.shape) * idf[:, None]

    bases, images = [np.random.default_rng(5).standard_normal((TERMS, rank + EXTRA))], []
    for _ in range(ROUNDS):
        images.append(multiplied(bases[-1]))
        bases.append(np.linalg.qr(images[-1])[0])
    basis, mix = np.linalg.qr(np.hstack(bases[:-1]))
    squares, turn = np.linalg.eigh(basis.T @ np.hstack(images) @ np.linalg.pinv(mix))
    latent = basis @ turn[:, np.argsort(-squares)[:rank]]
    sketch = np.random.default_rng(6).standard_normal((TERMS, SKETCH)) / np.sqrt(SKETCH)
    sketch -= latent @ (latent.T @ sketch)
    return LatentSpace((np.hstack([latent, sketch]) * idf[:, None]).astype(np.float32))


class Item:
    """A benchmark item's words, as bit masks for the longest common subsequence."""

    def __init__(self, item_id: int, text: str):
        self.item_id, self.words = item_id, [w for w in map(plain, tokens_of(text)) if w]
        self.places: dict[str, int] = {}
        for i, word in enumerate(self.words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def common(self, words: list[str]) -> tuple[float, bool]:
        """Share of the item's words that occur in ``words`` in order, and whether its last words, the answer, all do."""
        whole = (1 << len(self.words)) - 1
        open_ = whole
        for word in words:
            hit = open_ & self.places.get(word, 0)
            open_ = (open_ + hit | open_ - hit) & whole
        matched = whole & ~open_
        answer = min(ANSWER_WORDS, len(self.words))
        return matched.bit_count() / len(self.words), matched >> (len(self.words) - answer) == (1 << answer) - 1


class Band:
    """Items of about the same length, whose passages are made of equal steps: latent places and the terms of each."""

    def __init__(self, step: int, items: list[Item], space: LatentSpace):
        self.step, self.items = step, items
        numbers = [np.fromiter(map(term, i.words), np.int64, len(i.words)) for i in items]
        self.places = space.place(np.array([space.terms[without_repeats(n)].sum(0) for n in numbers])).T
        self.lengths = np.array([len(n) for n in numbers])
        own = np.unique(np.concatenate(numbers))
        self.slot = np.zeros(TERMS, np.int64)  # where a term's row in ``times`` starts; 0 for terms of no item
        self.slot[own] = np.arange(1, len(own) + 1) * len(items)
        self.times = np.zeros((len(own) + 1) * len(items), np.int32)  # how often each term stands in each item
        for i, n in enumerate(numbers):
            np.add.at(self.times, self.slot[n] + i, 1)
        self.row = (self.slot // len(items)).astype(np.int32)
        self.rows = self.times.reshape(-1, len(items)).astype(np.float32)

    def around(self, passage: np.ndarray, item: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of what is compared with an item: the passage, and the item's length before and after it."""
        margin = self.lengths[item]
        return np.maximum(0, passage * self.step - margin), np.minimum(words, (passage + 4) * self.step + margin)

    def possible(self, slots: np.ndarray, seen: np.ndarray, passage: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Numbers of the passages around which enough of the item's terms occur at all, in any order."""
        first, end = self.around(passage, item, len(slots))
        sizes = end - first
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(first - starts, sizes)
        found = self.times.take(slots.take(at) + np.repeat(item, sizes))
        found[seen.take(at) >= np.repeat(first, sizes)] = 0
        return np.flatnonzero(np.add.reduceat(found, starts) >= COMMON_WITH_ANSWER * self.lengths[item])

    def inside(self, numbers: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) where enough of the item's terms stand in two successive tiles of the text.

        ``numbers`` are the terms of texts of these ``lengths``. A tile is as long as the widest that ``around`` gives, so
        all that ``possible`` accepts lies in two of them.
        """
        tile = 4 * self.step + 2 * int(self.lengths.max())
        tiles = -(-lengths // tile)
        first = np.cumsum(tiles) - tiles
        starts = np.cumsum(lengths) - lengths
        tile_of = (np.arange(len(numbers), dtype=np.int32) - np.repeat((starts - first * tile).astype(np.int32), lengths)) // np.int32(tile)
        seen = np.zeros((tiles.sum() + 1, len(self.rows)), np.float32)
        seen[tile_of, self.row.take(numbers)] = 1
        both = np.maximum(seen[:-1], seen[1:])
        last = (first + tiles - 1)[tiles > 0]
        both[last] = seen[last]
        found, item = np.nonzero(both @ self.rows >= COMMON_WITH_ANSWER * self.lengths)
        pairs = np.unique((np.searchsorted(first, found, "right") - 1) * len(self.items) + item)
        return zip(*(part.tolist() for part in np.divmod(pairs, len(self.items))))


class ItemSearch:
    """Finds the passages of texts that come near an item in latent space, and checks their words."""

    def __init__(self, space: LatentSpace, items: list[tuple[int, str]]):
        self.space, self.numbering = space, Numbering()
        by_step: dict[int, list[Item]] = {}
        for item in (Item(*i) for i in items):
            if item.words:
                by_step.setdefault(item_step(len(item.words)), []).append(item)
        self.bands = [Band(step, own[at:at + BAND_ITEMS], space)
                      for step, own in sorted(by_step.items()) for at in range(0, len(own), BAND_ITEMS)]
        self.overlap = 8 * max((b.step + max(b.lengths) for b in self.bands), default=0)

    def near(self, numbers: np.ndarray, own: dict[int, list[int]]):
        """(item, first word, end, cosine) around the passages that come near an item and share enough of its terms.

        ``own`` has the items to look for, by the number of their band.
        """
        seen, sums, step = last_seen(numbers), None, 0
        for band, items in ((self.bands[b], np.array(own[b])) for b in sorted(own)):
            if sums is None:
                sums, step = step_sums(self.space.terms, without_repeats(numbers), band.step), band.step
            while step < band.step:
                sums, step = halved(sums), 2 * step
            passages = passage_sums(sums)
            size = np.maximum(np.sqrt(np.einsum("ij,ij->i", passages, passages)), 1e-12)
            cosine = passages @ band.places[:, items] / size[:, None]
            passage, column = np.nonzero(cosine >= LEAST_COSINE)
            if len(passage):
                chosen = band.possible(band.slot[numbers], seen, passage, items[column])
                passage, column = passage[chosen], column[chosen]
                near, item = cosine[passage, column], items[column]
                first, end = band.around(passage, item, len(numbers))
                yield from zip([band.items[i] for i in item], first.tolist(), end.tolist(), near.tolist())

    def parts(self, texts: list[str]) -> Iterator[list[tuple[int, int, np.ndarray]]]:
        """(text, first word, term numbers) of overlapping parts of all texts, about PART words at a time."""
        parts, size = [], 0
        for i, numbers in enumerate(self.numbering.of(texts)):
            for at in range(0, max(1, len(numbers) - self.overlap), PART):
                parts.append((i, at, numbers[at:at + PART + self.overlap]))
                size += len(parts[-1][2])
                if size >= PART:
                    yield parts
                    parts, size = [], 0
        if size:
            yield parts

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, float, float, bool]]:
        """(text, item, cosine, common share, answer) of each item's best passage in a text, where both checks hold."""
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for parts in self.parts(texts) if self.bands else ():
            numbers, lengths = np.concatenate([n for *_, n in parts]), np.array([len(n) for *_, n in parts])
            own: dict[int, dict[int, list[int]]] = {}
            for b, band in enumerate(self.bands):
                for part, item in band.inside(numbers, lengths):
                    own.setdefault(part, {}).setdefault(b, []).append(item)
            for part, items in own.items():
                text, at, numbers = parts[part]
                words = None
                for item, first, end, cosine in self.near(numbers, items):
                    words = words or tokens_of(texts[text])[at:at + len(numbers)]
                    share, answer = item.common([*map(plain, words[first:end])])
                    if share >= COMMON or share >= COMMON_WITH_ANSWER and answer:
                        found = (cosine, share, answer)
                        key = (text, item.item_id)
                        best[key] = max(best.get(key, found), found, key=lambda f: f[1:])
        return ((*key, *found) for key, found in best.items())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common, answer) of each document that contains a benchmark item.

    Passages near an item in latent space are candidates. They count when COMMON of the item's words
    follow each other there in its order, or COMMON_WITH_ANSWER of them with the item's last words. The latent
    space is learned from all texts and all items, and all texts are searched whole. Items are searched in blocks of
    bounded size. Null and empty texts match nothing, nor do items without an id. Repeated documents give repeated rows.
    """
    items = benchmark.where("item_id is not null and trim(text) <> ''").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    space, found = fit_latent_space(docs, items), None
    for block in range(blocks):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        part = _search(docs, space, own)
        found = part if found is None else found.union(part)
    return found


def _search(docs: DataFrame, space: LatentSpace, items: list[tuple[int, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((space, items))

    def columns(batch, search):
        docs = batch.column("doc_id").to_pylist()
        rows = [(docs[i], *found) for i, *found in search.search(texts(batch))]
        return dict(zip(("doc_id", "item_id", "cosine", "common", "answer"), zip(*rows))) if rows else None

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                    "doc_id long, item_id long, cosine double, common double, answer boolean", columns,
                    lambda: ItemSearch(*shared.value))
