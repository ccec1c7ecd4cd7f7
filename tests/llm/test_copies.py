"""Exact and near copies, repeated passages and lines against brute force."""

import random
import re
from itertools import combinations

import numpy as np

from tickerlens.llm.components import components
from tickerlens.llm.exact import exact_copies, without_exact_copies
from tickerlens.llm.fingerprints import alike_documents, fingerprinted, likeness
from tickerlens.llm.near import COORDINATES, common_counts, near_copies, suspects, without_near_copies
from tickerlens.llm.passages import without_repeated_passages

WORDS = [f"w{i}" for i in range(400)]


def edited_texts(seed: int, groups: int, copies: int, words: int = 60) -> list[str]:
    """Texts in groups that differ in a few words."""
    rng, texts = random.Random(seed), []
    for _ in range(groups):
        base = [rng.choice(WORDS) for _ in range(words)]
        for _ in range(copies):
            changed = [rng.choice(WORDS) if rng.random() < 0.015 else w for w in base]
            texts.append(" ".join(changed))
    return texts


def smallest_reachable(n: int, links) -> list[int]:
    low = list(range(n))
    for _ in range(n):
        before = list(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low
    return low


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def shingles(text: str, size: int) -> frozenset:
    words = text.lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 120), rng.randrange(50, 120)) for _ in range(50)]
    low = smallest_reachable(120, links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: low[i] for i in {x for a, b in links if a != b for x in (a, b)}}


def test_exact_copies_match_brute_force(spark):
    texts = ["a b c", "ab c", "abc", "", " ", "ab" * 9, "ab " * 9, "ab" * 8 + "ba", "b" * 17, "ab" * 10]
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies(documents(spark, texts), block_chars=4).collect()}
    bare = [re.sub(r"\s", "", t) for t in texts]
    groups = {b: [i for i, x in enumerate(bare) if x == b] for b in bare}
    assert found == {i: (max(groups[b], key=lambda j: (len(texts[j]), -j)), len(groups[b])) for i, b in enumerate(bare)}


def test_near_copies_match_brute_force(spark):
    texts = edited_texts(1, groups=12, copies=9)
    sets = [shingles(t, 4) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = smallest_reachable(len(texts), links)
    assert 0 < len(set(low)) < len(texts)
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in near_copies(documents(spark, texts), words=4).collect()}
    assert found == {i: (low[i], len(sets[i])) for i in range(len(texts))}


def test_unrelated_texts_with_close_coordinates_are_no_suspects(spark):
    # Made up: coordinates of 2,000 unrelated texts that differ only in their upper 32 bits.
    rows = [(i, [(i * COORDINATES + j) << 32 | j % 3 for j in range(COORDINATES)]) for i in range(2000)]
    assert suspects(spark.createDataFrame(rows, "node long, signature array<long>")).count() == 0


def test_common_counts_do_not_depend_on_the_column_width():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, n).astype(np.uint64)) for n in (0, 5, 30, 50)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert common_counts(sets, columns=7).tolist() == common_counts(sets).tolist() == want


def test_alike_documents_match_brute_force_on_edited_copies(spark):
    texts = edited_texts(9, groups=10, copies=6)
    sets = [shingles(t, 5) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = smallest_reachable(len(texts), links)
    assert len(set(texts)) > len(set(low))
    found = {r.node: r.component for r in alike_documents(documents(spark, texts)).collect()}
    assert found == {i: low[i] for i in {x for link in links for x in link}}


def test_alike_documents_find_equal_texts(spark):
    texts = edited_texts(2, groups=5, copies=1) * 2 + ["", None]
    found = {r.node: r.component for r in alike_documents(documents(spark, texts)).collect()}
    assert found == {i: i % 5 for i in range(10)}


def test_fingerprint_likeness(spark):
    rows = spark.createDataFrame([("a b c d e f g h", "A b c  d e f g h", "q r s t u v", None)], "a string, b string, c string, d string")
    prints = fingerprinted(rows, {c: f"{c}_print" for c in "abcd"})
    same, other, empty = prints.select(*[likeness(prints.a_print, prints[f"{c}_print"]) for c in "bcd"]).first()
    assert same == 1 and other < 0.1 and empty < 0.1


def test_repeated_passage_is_removed_from_the_later_text_only(spark):
    passage = " ".join(f"Sentence {i} has these seven words here." for i in range(8))
    texts = [f"First text. {passage} Its end.", f"Second text goes on {passage} and ends.", "Its end. Short repeats stay.", None]
    found = {r.doc_id: r for r in without_repeated_passages(documents(spark, texts)).collect()}
    assert found[0].text == texts[0] and found[2].text == texts[2] and found[3].text is None
    (span,) = found[1].removed
    assert texts[1][span.start:span.end].strip() in passage and found[1].n_removed == span.end - span.start > 200
    assert found[1].text == texts[1][:span.start] + texts[1][span.end:]


def test_passages_pasted_into_sentences_are_removed(spark):
    # Made up: passages of 50 to 80 random words without marks, each pasted into the middle of a sentence of two texts.
    rng, texts, passages = random.Random(8), [], []
    some = lambda n: " ".join(f"{rng.choice(WORDS)}{rng.choice('abcdefgh')}" for _ in range(n))
    for _ in range(200):
        passages.append(some(rng.randint(50, 80)))
        texts += [f"{some(30)} {passages[-1]} {some(30)}." for _ in range(2)]
    found = {r.doc_id: r for r in without_repeated_passages(documents(spark, texts)).collect()}
    assert all(found[i].text == texts[i] for i in range(0, len(texts), 2))
    removed = [(p, texts[i][s.start:s.end].strip()) for i, p in zip(range(1, len(texts), 2), passages) for s in found[i].removed]
    assert all(part in p for p, part in removed)
    assert len(removed) >= 0.97 * len(passages)
    assert sum(len(part) for _, part in removed) > 0.75 * sum(map(len, passages))


def test_a_text_that_repeats_itself_keeps_its_first_passage(spark):
    line = " ".join(WORDS[:40]) + ".\n"
    (row,) = without_repeated_passages(documents(spark, [line * 5])).collect()
    # A few words at the end of the last line may stay, as passages end with a unit.
    assert row.text.startswith(line) and len(row.text) < 1.2 * len(line)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
