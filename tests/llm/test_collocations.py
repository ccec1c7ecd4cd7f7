"""Phrase mining against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tickerlens.llm.collocations import collocations


def brute_force(rows, top, least):
    """All phrases of all texts, counted and ranked in plain Python."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        dropped = {p[i:i + k] for p, n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * n >= 80 * f[p[i:i + k]]}
        rated = []
        for p, a in frequent.items():
            if p not in dropped:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


def invented(seed: int, n: int):
    """Made up: texts in two languages and none, with fixed phrases among words of uneven frequency."""
    rng = random.Random(seed)
    words = [f"{c}{i}" for c in "abÉ" for i in range(25)]
    phrases = [" ".join(rng.choices(words, k=rng.randrange(2, 6))) for _ in range(40)]
    for _ in range(n):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else words[int(len(words) * rng.random() ** 3)] for _ in range(rng.randrange(60))]
        yield "".join(p.upper() if rng.random() < 0.1 and "É" not in p else p for part in parts for p in (part, rng.choice([" "] * 9 + [", ", ".\n", "\t"]))), rng.choice(["en", "de", None])


@pytest.mark.parametrize("top, least", [(20, 5), (150, 3), (100_000, 4)])
def test_phrases_match_brute_force(spark, top, least):
    rows = [*invented(top, 500), (None, "en"), ("", None), ("a b", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(tuple(r) for r in collocations(docs, top, least).collect()) == brute_force(rows, top, least)


def test_odd_and_empty_tables(spark, odd_docs):
    assert [(r.lang, r.phrase, r.a) for r in collocations(odd_docs, least=19_000).collect()] == [("en", "y y y y", 19_997)]
    assert collocations(odd_docs.where("false")).count() == 0
