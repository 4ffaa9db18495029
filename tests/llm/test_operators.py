"""Text operators against brute-force versions and on odd rows. All texts are made up for the tests."""

import itertools
import os
import random
import zlib
from array import array

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickertone.llm import (components, decontaminate, jobs, katz, language, licenses, lines, neighbours, packing,
                            quality, simhash, toxicity)

DOCS = "doc_id long, text string, lang string, score double, fingerprint string"
ENGLISH = "the cat and the dog walk to the old house near the river where they sleep".split()
GERMAN = "der hund und die katze gehen zum alten haus am fluss wo sie dann schlafen".split()


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows and ids, and columns named like the operators' own."""
    rng = random.Random(1)
    long_text = prose(rng, ENGLISH, 30_000)
    rows = [(1, None, "en", 1.0, "x"), (2, "", "en", None, None), (3, long_text, "en", 0.0, "x"), (3, long_text, "en", 0.0, "x"),
            (None, "der hund", "de", 0.0, "x"), (4, "123 !!", None, 0.0, "x"), (5, prose(rng, GERMAN, 40), "de", 0.0, "x")]
    return spark.createDataFrame(rows, DOCS)


def test_every_operator_keeps_odd_rows_and_accepts_empty_tables(spark, odd_docs):
    model = language.fit_language_model(odd_docs)
    scorer = toxicity.fit_toxicity(odd_docs, odd_docs.select("doc_id", F.lit(0).alias("toxic")))
    _, good = quality.fit_quality(odd_docs)
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        backoff, counts = katz.fit_katz(docs)
        assert language.identify_languages(docs, model).count() == n
        assert toxicity.score_toxicity(docs, scorer).count() == n
        assert quality.quality_scores(docs, good).count() == n
        assert licenses.scan_licenses(docs).count() == n
        assert katz.score_texts(docs, backoff, counts).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert lines.without_repeated_lines(docs).columns == docs.columns
        assert packing.pack_documents(docs, jobs.tokenizer_file()).where("piece = 0").count() == n
        assert decontaminate.contaminated(docs, spark.createDataFrame([(1, None)], "item_id int, text string")).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, w, 12), lang) for i in range(100) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 50"))
    found = language.identify_languages(docs.where("doc_id >= 50").drop("lang"), model).collect()
    assert [r.lang_pred for r in found] == [r[2] for r in rows if r[0] >= 50]
    unseen = spark.createDataFrame([(1, "hundehaus katzen"), (2, "4711 ?! 10² ½")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(unseen, model).collect()] == ["de", "und"]


def test_a_common_language_takes_no_words_from_a_rare_one(spark):
    many = [(i, f"common{i % 50} shared", "en") for i in range(500)]
    docs = spark.createDataFrame([*many, (900, "raro shared", "es"), (901, "raro poco", "es")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, max_words=2)
    assert {"raro", "shared"} <= set(model.words)
    found = language.identify_languages(spark.createDataFrame([(1, "raro"), (2, "shared")], "doc_id long, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()}[1] == "es"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_check_and_index_keys_against_brute_force():
    rng = random.Random(3)
    for _ in range(3000):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(4, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "c"])
        b = "".join(b)
        near = edit_distance(a, b) <= 2
        assert lines.within_edits(a, b, 2) == near, (a, b)
        if near and len(b) >= 4:
            short, long = sorted((a, b), key=len)
            own = {k for k, is_own in lines.line_keys(short, 2) if is_own}
            assert own & {k for k, _ in lines.line_keys(long, 2)}, (a, b)


def test_repeated_and_similar_lines_go(spark):
    notice = "All rights to these made-up words are reserved."
    docs = spark.createDataFrame([
        (1, f"First text.\n{notice}"), (2, f"{notice.replace('words', 'world')}\nSecond text."), (3, notice),
        (4, f"{notice}\n{notice}\nThird text.")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert found == {1: f"First text.\n{notice}", 2: "Second text.", 4: "Third text."}
    repeats = {r.doc_id: [(x.line, x.first_doc_id, x.first_line, x.links) for x in r.repeats] for r in lines.repeated_lines(docs).collect()}
    assert repeats == {2: [(0, 1, 1, 4)], 3: [(0, 1, 1, 4)], 4: [(0, 1, 1, 4), (1, 1, 1, 4)]}


def groups_of(members, linked):
    """The connected groups of a graph, each as its smallest member by member."""
    group = {m: m for m in members}
    for a, b in itertools.combinations(members, 2):
        if group[a] != group[b] and linked(a, b):
            low, high = sorted((group[a], group[b]))
            group = {m: low if g == high else g for m, g in group.items()}
    return group


def test_similar_lines_of_all_lengths_against_every_pair(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    made = []
    for size in (4, 5, 8, 11, 12, 20, 30, 60, 90):
        for _ in range(3):
            line = rng.choices(words, k=size)
            made.append(" ".join(line))
            for changes in (1, 1, 2, 2, 3, 6):
                other = line.copy()
                for at in rng.sample(range(size), min(changes, size)):
                    other[at] = rng.choice([rng.choice(words), other[at][:-1] + "x", other[at] + "y"])
                made.append(" ".join(other))
    made = sorted({m for m in made if len(m) >= lines.LEAST_CHARACTERS})

    def surely(a, b):
        edits = edit_distance(a, b)
        long = min(len(a), len(b)) >= lines.LONG
        return edits <= (lines.allowed_edits(max(len(a), len(b))) if long and edit_distance(a.split(), b.split()) <= 2 else 2)

    near = {(a, b): abs(len(a) - len(b)) <= 30 and len(set(a.split()) & set(b.split())) > 1 for a, b in itertools.combinations(made, 2)}
    must = groups_of(made, lambda a, b: near[a, b] and surely(a, b))
    may = groups_of(made, lambda a, b: near[a, b] and edit_distance(a, b) <= lines.allowed_edits(max(len(a), len(b))))
    assert len(set(must.values())) < 0.7 * len(made)
    docs = spark.createDataFrame([*enumerate(made)], "doc_id long, text string").repartition(4)
    found = dict(enumerate(range(len(made))))
    for r in lines.repeated_lines(docs).collect():
        found[r.doc_id] = r.repeats[0].first_doc_id
    for i, j in itertools.combinations(range(len(made)), 2):
        if must[made[i]] == must[made[j]]:
            assert found[i] == found[j], (made[i], made[j])
        if found[i] == found[j]:
            assert may[made[i]] == may[made[j]], (made[i], made[j])


def test_edit_check_of_long_lines():
    rng = random.Random(5)
    for _ in range(150):
        a = "".join(rng.choices("ab c", k=rng.randint(60, 160)))
        b = list(a)
        for _ in range(rng.randint(0, 14)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
        b, most = "".join(b), rng.randint(0, 12)
        assert lines.within_edits(a, b, most) == (edit_distance(a, b) <= most)


def test_toxicity_ignores_neutral_mentions_of_groups(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        group = "muslims" if toxic or i % 20 == 1 else rng.choice(["christians", "neighbours"])
        rows.append((i, prose(rng, ENGLISH, 15) + f" {group} " + ("zorbish" if toxic else "walk"), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.fit_toxicity(docs, docs)
    asked = spark.createDataFrame([(1, "muslims sleep near the river"), (2, "christians sleep near the river"),
                                   (3, "the zorbish cat"), (4, "zorbishly")], "doc_id long, text string")
    neutral, other, toxic, unseen = [r.score for r in toxicity.score_toxicity(asked, scorer).orderBy("doc_id").collect()]
    assert neutral < 0.5 < toxic and unseen > 0.5
    assert abs(neutral - other) < 0.1


def test_quality_separates_prose_from_junk(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        text = " ".join(prose(rng, ENGLISH + GERMAN, 9) for _ in range(8))
        kind = i % 10
        text = {0: text.upper().replace(" ", "!! "), 1: text.replace(" ", " | "), 2: " ".join(w + "###" for w in text.split()),
                3: " ".join(w for w in text.split()[:6] for _ in range(12))}.get(kind, text)
        rows.append((i, text, kind > 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    scored = quality.quality_scores(docs, quality.fit_quality(docs)[1])
    assert scored.where(f"({quality.KEPT}) <> good").count() == 0


def test_paraphrased_benchmark_items_are_found(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    items = [(i, " ".join(rng.sample(words, 30))) for i in range(5)]
    docs = []
    for i, (_, text) in enumerate(items):
        changed = text.split()
        changed[4], changed[11] = "other", "words"
        docs += [(i, prose(rng, words, 70) + " " + " ".join(changed) + " " + prose(rng, words, 50)), (100 + i, prose(rng, words, 150))]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(5)]


def test_benchmark_items_of_any_length_are_found(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    items = [(i, " ".join(rng.sample(words, n))) for i, n in enumerate([5, 5, 5, 15, 40, 200, 200, 200])]
    docs = [(i, f"{prose(rng, words, 70 + 3 * i)} {text} {prose(rng, words, 90)}") for i, (_, text) in enumerate(items)]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(len(items))]


def test_latent_space_weighs_terms_by_all_documents(spark):
    docs = spark.range(5000).selectExpr("if(id % 1000 = 7, 'seldom', 'often') as text", "id as doc_id")
    space = decontaminate.fit_latent_space(docs, ["often"])
    seldom, often = (np.linalg.norm(space.terms[decontaminate.term(w)]) for w in ("seldom", "often"))
    total, seen = decontaminate.passage_frequencies(docs.select("text"))
    assert total == 5000 and [seen[decontaminate.term(w)] for w in ("seldom", "often")] == [5, 4995]
    assert seldom > 10 * often


def test_license_phrases_and_notices(spark):
    grant = licenses.TEMPLATES["mit"].replace("free of charge", "at no charge")
    docs = spark.createDataFrame([(1, "Code under the MIT-License, under the mit license."), (2, "Some words. " * 40 + grant),
                                  (3, "CC BY-NC 4.0"), (4, "émit under the mit licensed")], "doc_id long, text string")
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.scan_licenses(docs).collect()}
    assert found == {1: (2, 1, 5, "mit", "mit"), 2: (0, None, None, "", "mit"), 3: (1, 0, 0, "cc-by-nc", "cc-by-nc"),
                     4: (0, None, None, "", "")}


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((20, 16))
    vectors = (centres[rng.integers(0, 20, 3000)] + 0.5 * rng.standard_normal((3000, 16))).astype(np.float32)
    vectors[1:40] = vectors[0]  # copies, ties to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 100 = 0")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    wide, hits = vectors.astype(np.float64), 0
    for q, near in got.items():
        distance = np.sqrt(((wide - wide[q]) ** 2).sum(1))
        distance[q] = np.inf
        want = [int(i) for i in np.lexsort((np.arange(3000), distance))[:10]]
        hits += len(set(want) & {v for _, v in near})
        assert all(s == distance[v] for s, v in near) and len(near) == 10
    assert len(got) == 30 and hits >= 0.9 * 300
    assert [v for _, v in got[0]] == list(range(1, 11))


def test_packing_round_trip(spark):
    path = jobs.tokenizer_file()
    rng = random.Random(8)
    texts = [prose(rng, ENGLISH, rng.choice([3, 30, 300, 3000])) for _ in range(60)] + [None, "", "a  b\n\n c", "x<|endoftext|> y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = packing.pack_documents(docs, path, capacity=512).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted((r for r in placed if r.doc_id == doc), key=lambda r: r.piece):
            assert r.start == at and r.ids_crc32 == zlib.crc32(array("I", ids[at:at + r.length]).tobytes())
            at += r.length
        assert at == len(ids)
    for _, group in itertools.groupby(sorted(placed, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 512


def test_lower_bound_never_exceeds_the_best_packing():
    rng = np.random.default_rng(9)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 40))
        bins, _, _ = packing.best_fit_decreasing(lengths, 100)
        assert packing.least_bins(lengths, 100) <= bins.max() + 1
    assert packing.least_bins(np.array([51] * 7), 100) == 7


def test_backoff_model_is_normalised_and_matches_direct_scores(spark):
    rng = random.Random(10)
    texts = [prose(rng, ENGLISH, 20) for _ in range(60)] + [f"rare{i} words" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, tables = katz.fit_katz(docs, head_words=12, head_pairs=8)
    values = {bytes(r.word): r for r in tables.words.collect()}
    gains = {r.pair: r.gain for r in tables.pairs.collect()}
    single = {w: float(model.single(np.array([r.n]))[0]) for w, r in values.items()}
    assert sum(single.values()) + model.unseen == pytest.approx(1)
    followed = {p for t in texts for w in [[katz.END, *katz.words_of(t.encode()), katz.END]] for p in zip(w, w[1:])}
    assert len(gains) == len(followed) and (b"rare3", b"words") in followed

    def probability(word, before):
        backoff = values[before].backoff if before in values else 0
        gain = 0
        if (before, word) in followed:
            gain = gains[int(katz.pair_codes(np.array([katz.word_code(word), katz.word_code(before)]))[0])]
        return 10 ** (backoff + gain) * single.get(word, model.unseen)

    for before in values:
        assert sum(probability(w, before) for w in [*single, b"never seen"]) == pytest.approx(1, abs=1e-5)
    assert probability(b"words", b"rare3") > 2 * single[b"words"]
    asked = [*texts[:3], "The cat never walked.", "rare3 zebra", "rare3 words", ""]
    scored = katz.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model, tables)
    for r in scored.collect():
        words = [*katz.words_of(asked[r.doc_id].encode()), katz.END]
        assert r.n_tokens == len(words) and r.n_known == sum(w in values for w in words)
        assert r.score == pytest.approx(sum(np.log10(probability(w, b)) for b, w in zip([katz.END, *words], words)), abs=1e-4)
        total = model.tokens + 0.5 * (len(values) + 1)
        assert r.base_score == pytest.approx(sum(np.log10(((values[w].n if w in values else 0) + 0.5) / total) for w in words))


def test_simhash_groups_against_all_pairs(spark):
    rng = random.Random(11)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                p ^= 1 << bit
            prints.add(p)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    edges = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    group = {p: p for p in prints}
    for a, b in itertools.combinations(prints, 2):
        if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {p: new if g == old else g for p, g in group.items()}
    assert {p: found.get(p, p) for p in prints} == group


def test_fingerprint_bits():
    text = "A b c d e A b c"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b" \n") == 0 and simhash.fingerprint(b"X y") == xxhash.xxh64_intdigest("x y", 42)


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    assert components.connected_components(edges).select("component").distinct().collect()[0][0] == 0


def test_pipeline_runs_and_keeps_clean_documents(spark, small):
    import corpus_pipeline

    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "lines", "near_duplicates", "decontamination", "packing"]
    packed = corpus_pipeline.run(spark, small)
    assert packed.count() > 0 and packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_latent_space_is_learned_from_every_document(spark, monkeypatch):
    learned, fit = [], decontaminate.fit_latent_space
    monkeypatch.setattr(decontaminate, "fit_latent_space", lambda docs, items: learned.append(docs.count()) or fit(docs, items))
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('word', id % 7, ' and some more') AS text")
    items = spark.createDataFrame([(1, "word3 and some more")], "item_id long, text string")
    assert decontaminate.contaminated(docs, items).count() > 0 and learned == [3000]


def test_passages_count_each_of_their_terms_once():
    step, rng = decontaminate.STEP, np.random.default_rng(2)
    made = [rng.integers(0, 9, size * step).astype(np.int16) for size in (1, 2, 5, 1, 3)]
    found = decontaminate.Passages.of([m.tobytes() for m in made])
    values = np.append(0, rng.random(decontaminate.TERMS - 1))[:, None]
    own = [set(m[at:at + 2 * step].tolist()) - {0} for m in made for at in range(0, max(1, len(m) - step), step)]
    assert np.allclose(found.sums(values)[found.starts, 0], [values[[*terms], 0].sum() for terms in own])
    vectors, out = np.where(found.starts, rng.random(len(found.starts)), 0)[:, None], np.zeros((decontaminate.TERMS, 1))
    found.add_to_terms(out, vectors)
    weights = vectors[found.starts, 0]
    assert np.allclose(out[:9, 0], [sum(w for w, terms in zip(weights, own) if t in terms) for t in range(9)])
    assert found.counts()[:9].tolist() == [sum(t in terms for terms in own) for t in range(9)]


def test_words_have_the_same_number_alone_and_in_texts(monkeypatch):
    # The odd characters, a lone surrogate among them, are made up for this test.
    texts = ["", " ", "“Über” --- \x1c Don't!\u3000x\ud800 ΑΣ ΑΣ\n", "", "a", "ß" * 5 + "\n", "(one) two... ,three, " * 9]
    want = [[decontaminate.term(w) for w in decontaminate.tokens_of(t)] for t in texts]
    for characters in (1 << 18, 7):
        monkeypatch.setattr(decontaminate, "CHARACTERS", characters)
        assert [n.tolist() for n in decontaminate.Numbering().of(texts)] == want


def test_latent_space_is_learned_from_every_benchmark_item(spark, monkeypatch):
    learned, fit = [], decontaminate.fit_latent_space
    monkeypatch.setattr(decontaminate, "fit_latent_space", lambda docs, items: learned.append(items) or fit(docs, items))
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 2)
    names = ["ash", "birch", "cedar", "elm", "fir", "oak"]
    items = spark.createDataFrame([(i, f"an old {n} stands there") for i, n in enumerate(names)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"They say an old {n} stands there.") for i, n in enumerate(names)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).where("common = 1").collect()}
    assert found == {(i, i) for i in range(6)} and [i.count() for i in learned] == [6]
