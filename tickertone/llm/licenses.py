"""License notices in documents: fixed phrases, and passages that contain most of a template's words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.common import map_rows, raw_texts

CONTAINMENT = 0.8
# Phrases that name a license on their own.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening or granting sentences of public license notices.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction",
    "apache-2": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                "with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under the Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License",
}
# ASCII other than letters and digits separates words; other bytes belong to them.
SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(SEPARATORS).split()


def word_places(spaced: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which the phrase starts; ``spaced`` has one space around every word."""
    places, at = [], spaced.find(phrase)
    word, last = 0, 0
    while at >= 0:
        word += spaced.count(b" ", last, at)
        places.append(word)
        last, at = at, spaced.find(phrase, at + 1)
    return places


def template_frequencies(docs: DataFrame, templates: dict[str, str]) -> dict[bytes, int]:
    """How many documents hold each word of the templates: the global order of the join."""
    known = {w for t in templates.values() for w in words_of(t.encode())}

    def columns(batch):
        counts = Counter(w for t in raw_texts(batch) for w in known.intersection(words_of(t)))
        return {"word": list(counts), "n": list(counts.values())}

    counted = map_rows(docs.select(F.col("text").cast("string")), "word binary, n long", columns)
    found = {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: found.get(w, 0) for w in known}


class TemplateIndex:
    """Finds passages that contain at least a share of a template's distinct words.

    A template's words are ordered from the globally rarest. A passage that misses
    few enough of them must hold one of the first few, so only those are indexed.
    """

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], share: float):
        self.order, self.needed, self.span = {}, {}, {}
        self.prefixes: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        for label, text in templates.items():
            words = words_of(text.encode())
            order = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            self.order[label], self.needed[label] = order, math.ceil(share * len(order) - 1e-9)
            self.span[label] = len(words)
            for position, word in enumerate(order[:len(order) - self.needed[label] + 1]):
                self.prefixes[word].append((label, position))

    def containments(self, words: list[bytes]) -> dict[str, float]:
        """The best containment of each template that some block of ``words`` reaches.

        Blocks are twice as long as the template and overlap by half, so that every passage of its length lies in one.
        """
        best: dict[str, float] = {}
        rare = self.prefixes.keys() & set(words)
        if not rare:
            return best
        blocks: dict[tuple[str, int], int] = {}
        for place, word in enumerate(words):
            for label, position in self.prefixes[word] if word in rare else ():
                block = place // self.span[label]
                for b in (block - 1, block):
                    if b >= 0:
                        blocks[label, b] = min(blocks.get((label, b), position), position)
        for (label, b), position in blocks.items():
            order, span = self.order[label], self.span[label]
            block = set(words[b * span:(b + 2) * span])
            if len(block) < self.needed[label] or len(order) - position < self.needed[label]:
                continue  # too short, or the first shared word stands too late in the order
            share = len(block.intersection(order)) / len(order)
            if share * len(order) >= self.needed[label]:
                best[label] = max(best.get(label, 0.0), share)
        return best


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  share: float = CONTAINMENT) -> DataFrame:
    """One row per document with its license phrases and labels.

    n_base counts the phrases' places, first_word and last_word are the smallest and
    largest of them (null without any), base_labels are the phrases' labels, and labels adds those of templates
    of which some passage contains ``share`` of the words. score is 1 for a phrase, else
    the best containment, else 0. Null and empty texts have no words and no labels.
    """
    frequency = template_frequencies(docs, templates)
    spelled = {b" " + b" ".join(words_of(p.encode())) + b" ": label for p, label in phrases.items()}

    def scan(index: TemplateIndex, text: bytes) -> tuple:
        words = words_of(text)
        spaced = b" " + b" ".join(words) + b" "
        places = {p: word_places(spaced, p) for p in spelled if p in spaced}
        starts = reduce(list.__add__, places.values(), [])
        base = {spelled[p] for p in places}
        found = index.containments(words)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | set(found))),
                1.0 if base else max(found.values(), default=0.0))

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def columns(batch, index):
        return {"doc_id": batch.column("doc_id"),
                **dict(zip(names, zip(*(scan(index, t) for t in raw_texts(batch)))))}

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                    "base_labels string, labels string, score double", columns,
                    lambda: TemplateIndex(templates, frequency, share))
