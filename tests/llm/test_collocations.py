"""Collocations against counting every phrase on its own, in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from diecast.llm.collocations import collocations


def plain(rows, least, best):
    counts, words_in = defaultdict(Counter), Counter()
    for text, part in rows:
        part = part if part is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[part] += len(words)
            for size in range(1, 6):
                counts[part].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for part, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p)}
        rows = []
        for phrase, a in candidates.items():
            if (phrase, a) not in inside:
                score, cut = min((1000 * a * words_in[part] // (f[phrase[:k]] * f[phrase[k:]]), k)
                                 for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        found += [(part, rank, text.decode(), -a, l, r, words_in[part], -score)
                  for rank, (score, a, text, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(found)


def test_scores_equal_those_of_separate_counts(spark):
    draw = random.Random(6)
    words = ["New", "york", "the", "of", "É", "é", "🙂", "x\x1cy", "a", "a"]
    def text():
        parts = draw.choices([*words, "new york stock exchange is", "a a a"], k=draw.choice([0, 1, 3, 60]))
        return "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "!"]) for w in parts)
    rows = [(text(), draw.choice(["en", "en", "en", "fr", "und", None])) for _ in range(300)]
    rows += [(None, "en"), ("", "de"), (". . ,", "de"), ("lone", "it")] + [("every row counts", "en")] * 5
    texts = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, w1 string, a int")
    for least, best in ((4, 1000), (2, 7)):
        got = collocations(texts.repartition(4), "text", "lang", least, best).collect()
        assert sorted(map(tuple, got)) == plain(rows, least, best)
        assert len(got) > 10


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string"), "text", "lang").collect() == []
