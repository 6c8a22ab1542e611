"""Encoding, fingerprints, embeddings and learned scores."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from diecast.llm import lattice, pieces, quality, simhash, topk, toxicity


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_equal_those_of_the_library(spark, model_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(0)
    odd = ["".join(rng.choices("  \n\tabcdeitnsrAB01.-_=<>/[]é▁ß漢字あ😀́\x00ﬁ", k=rng.randint(0, 60))) for _ in range(500)]
    odd += [c * n for c in " -=a.\n0" for n in (1, 2, 3, 16, 17, 100, 9000)] + ["", None, "</s><s><0x0A>"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(odd)], "doc long, text string, ids int")
    encoded = pieces.encode_texts(rows, "doc", "text", model_path)
    for r in encoded.withColumn("text", pieces.decoder(model_path)("ids")).collect():
        assert r.ids == library.encode(odd[r.doc] or "")
        assert r.text == library.decode(r.ids)
    model = pieces.PieceModel(model_path)
    for _ in range(300):
        ids = [rng.choice((rng.randrange(3, 259), rng.randrange(len(library)))) for _ in range(8)]
        assert model.decode(np.array(ids)) == library.decode(ids)


def slow_fingerprint(text, size=3):
    import xxhash

    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", words) if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices(["Ab", "cd", "é", "ef g", "H"], k=40)) for _ in range(8)]
    rows = [(i, base[i % 8] + " x" * (i // 40 % 4)) for i in range(200)] + [(200 + i, t) for i, t in enumerate(
        ["", None, "one", "One", "two words", "a b c " * 3000, "\t \n"])] + [(900 + i, base[0]) for i in range(50)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component string")
    found = simhash.near_duplicates(frame, "doc_id", "text").collect()
    prints = {}
    for i, t in rows:
        prints.setdefault(slow_fingerprint(t), set()).add(i)
    assert {(r.doc_id, r.fingerprint % 2**64) for r in found} == {(i, p) for p, ids in prints.items() for i in ids}
    # Spread the smallest id over links until nothing changes.
    least = {p: min(ids) for p, ids in prints.items()}
    while True:
        new = {p: min(least[q] for q in prints if (p ^ q).bit_count() <= 3) for p in prints}
        if new == least:
            break
        least = new
    assert all(r.component == least[r.fingerprint % 2**64] for r in found)
    assert simhash.near_duplicates(frame.limit(0), "doc_id", "text").count() == 0


def test_every_pair_within_the_distance_is_found(spark):
    rng = random.Random(2)
    points = {rng.getrandbits(64) for _ in range(60)}
    for p in list(points):
        for bits in (1, 2, 3, 4):
            points.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [(p - 2**64 if p >> 63 else p, i) for i, p in enumerate(sorted(points))]
    for distance in (0, 1, 3, 4):
        found = simhash.near_pairs(spark.createDataFrame(signed, "fingerprint long, node long"), distance)
        got = {frozenset(r) for r in found.collect()}
        assert got == {frozenset((i, j)) for p, i in signed for q, j in signed
                       if i < j and ((p ^ q) % 2**64).bit_count() <= distance}


def test_embeddings_link_as_in_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lattice, "CROWD", 64)  # so that the largest group is compared in parts
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 32))
    vectors = [centres[i % 60] + rng.normal(size=32) * 0.25 * (i % 3) for i in range(300)]
    vectors += [centres[0] + rng.normal(size=32) * 0.1 for _ in range(150)] + [vectors[5] * 2, vectors[5]] + [vectors[5]] * 20
    odd = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0], [2.0], []]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(5000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, v array<double>, n_links int")
    found = {r.vec_id: r for r in lattice.link(frame, "vec_id", "v").collect()}
    assert len(found) == len(rows)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = unit @ unit.T >= 0.9 - 1e-12
    links = true.sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum()
    least = np.arange(len(vectors))
    for _ in range(50):
        least = np.array([least[row].min() for row in true])
    assert np.mean([found[i].component == least[i] for i in range(len(vectors))]) > 0.97
    assert all((found[5000 + i].n_links, found[5000 + i].component) == (0, 5000 + i) for i in (0, 1, 2, 3, 4, 7))
    assert found[5006].component == 5005  # one component each, same direction


def test_nearest_lattice_points_are_nearest():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 8)) * 2
    near = lattice.nearest_lattice_point(points)
    assert len(lattice.NEXT) == 240 and (np.sum(lattice.NEXT**2, axis=1) == 2).all()
    off = ((points - near)**2).sum(1)
    assert all((off <= ((points - near - step)**2).sum(1) + 1e-9).all() for step in lattice.NEXT)


@pytest.mark.parametrize("scale", [1, 10**8])
def test_top_k_is_exact_with_ties(spark, monkeypatch, scale):
    monkeypatch.setattr(topk, "CANDIDATES", 100)
    monkeypatch.setattr(topk, "QUERIES", 7)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, size=(400, 40)) * scale
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(401, None), (450, None), (402, [None] * 40), (None, [1] * 40)]
    rows += [rows[0], rows[0], rows[50], rows[7], rows[7], (9, [10**9] * 40)]  # repeated, once with a greater vector
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, v array<long>, score int")
    found, ranks = {}, []
    for r in topk.nearest(frame, "vec_id", "v", F.col("vec_id") % 50 == 0, 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
        ranks.append((r.query_id, r.rank))
    assert set(found) == set(range(0, 400, 50)) and len(set(ranks)) == len(ranks)
    for q, ranks in found.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [ranks[k] for k in range(1, 6)] == [(i, scores[i]) for i in best]
    assert topk.nearest(frame.limit(0), "vec_id", "v", F.lit(True), 5).count() == 0


def prose(rng, words):
    return " ".join(rng.choices(["the", "house", "river", "stands", "quietly", "by", "a", "stone", "bridge"], k=words)) + "."


def held_out_accuracy(spark, module, make, label):
    rng = random.Random(4)
    rows = [(i, make(rng, i % 4 == 0), int(i % 4 != 0) if label == "quality" else int(i % 4 == 0)) for i in range(600)]
    texts = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, ""), (9002, "word " * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(9000, None)], f"doc_id long, {label} int")
    score = module.train(texts, "doc_id", "text", labels, label, F.col("doc_id") % 3 != 1)
    found = {r.doc_id: r.score for r in texts.select("doc_id", score(F.col("text")).alias("score")).collect()}
    assert len(found) == 603 and all(0 <= s <= 1 for s in found.values())
    assert found[9000] == found[9001]
    none = module.train(texts.limit(0), "doc_id", "text", labels.limit(0), label, F.lit(True))
    assert texts.select(none(F.col("text")).alias("s")).filter("s between 0 and 1").count() == 603
    held = [r for r in rows if r[0] % 3 == 1]
    return np.mean([(found[i] >= 0.5) == bool(y) for i, _, y in held])


def test_quality_is_learned(spark):
    def make(rng, junk):
        text = prose(rng, rng.randint(5, 80))
        return text.upper().replace(" ", "!! ") if junk else text

    assert held_out_accuracy(spark, quality, make, "quality") > 0.97


def test_toxicity_is_learned(spark):
    def make(rng, toxic):
        words = prose(rng, rng.randint(5, 80)).split()
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["nitwit", "blockhead"]))
        return " ".join(words)

    assert held_out_accuracy(spark, toxicity, make, "toxic") > 0.97


def test_misspelled_and_quoted_words():
    known = toxicity.Known(toxicity.Lexicon({"nitwit": 3.0, "blockhead": 4.0, "oaf": 1.0}), ["nitwits"])
    cases = {"a Nitwit": [3, 0, 0, 0], "nitwt nitwitt": [0, 6, 0, 0], "blokcheadd bl0ckhead": [0, 4, 0, 0],
             "itwit": [0, 3, 0, 0], "znitwit": [0, 3, 0, 0], "n1twit 8lockhead": [0, 7, 0, 0], "oa oafs": [0] * 4,
             "nitwits": [0] * 4, 'he said "you nitwit" once': [0, 0, 3, 0], 'he said "nitwit", nitwit': [3, 0, 0, 0]}
    assert {text: toxicity.weigh_matches(text, known) for text in cases} == cases


def test_quotations_of_any_length_are_found():
    long = "and so on " * 30
    known = toxicity.Known(toxicity.Lexicon({"nitwit": 3.0}))
    quoted = [f'She wrote: "{long}you nitwit, {long}" and left.', f"“{long}nitwit {long}”", f"„{long}nitwit“", f"« {long}nitwit {long}»",
              f"»{long}nitwit {long}«", f"‘don’t, {long}nitwit’", f"“He said ‘no’. {long}nitwit”", f'A 6" pipe. "{long}nitwit!" he said.',
              f"“{long}nitwit.\n\n“{long}” The end.", f'"One," he said, "{long}nitwit {long}."']
    plain = [f'"One" nitwit "two"', f'"{long}" nitwit', f'A 6" pipe, nitwit, and a 5" one', "“Never closed, nitwit", "don’t, nitwit, don’t",
             f'"One," nitwit said, "{long}"', "It’s the boys’ nitwit, isn’t it", '"' * 3 + " nitwit"]
    assert [text for text in quoted if toxicity.weigh_matches(text, known) != [0, 0, 3, 0]] == []
    assert [text for text in plain if toxicity.weigh_matches(text, known) != [3, 0, 0, 0]] == []
    assert len(toxicity.quotations(' "a ‘b' * 100_000 + "» " * 100_000)) == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_the_automaton_agrees_with_edit_distance(monkeypatch):
    monkeypatch.setattr(toxicity, "STATES", 500)
    rng = random.Random(5)
    terms = {"".join(rng.choices("abc", k=rng.randint(3, 11))): 1.0 for _ in range(40)}
    lexicon = toxicity.Lexicon(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
        near = [edits(word, t) for t in terms if edits(word, t) <= toxicity.edits_allowed(t)]
        assert lexicon.match(word)[0] == (0 if not near else 1 if min(near) == 0 else 2)
