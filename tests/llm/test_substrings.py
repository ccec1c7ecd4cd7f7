"""Repeated byte strings against brute force."""

import random
import tracemalloc

import numpy as np
import pytest

from tickerlens.llm.substrings import repeated_places, segments, segments_by_part, sorted_suffixes, without_repeated_strings


def brute_force(texts: dict[int, bytes], length: int) -> dict[int, tuple[bytes, list]]:
    """Look up every string of every text among those of all texts with smaller ids."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        strings = [text[i:i + length] for i in range(len(text) - length + 1)]
        gone = np.zeros(len(text) + 1, bool)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i:i + length] = True
        seen.update(strings)
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0))
        out[doc_id] = (bytes(c for c, g in zip(text, gone) if not g), [tuple(x) for x in edges.reshape(-1, 2).tolist()])
    return out


def invented(seed: int, n: int) -> list[str]:
    """Made up: texts that share passages of all lengths, also shifted, edited, periodic and inside characters."""
    rng = random.Random(seed)
    some = lambda k: "".join(rng.choice("abcdé ") for _ in range(k))
    shared, texts = [some(rng.randrange(20, 400)) for _ in range(12)] + ["ab" * 90, "a" * 200, "é" * 70], []
    for _ in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.5 else some(rng.randrange(60)) for _ in range(rng.randrange(6))]
        parts = [p[rng.randrange(len(p) + 1):] if rng.random() < 0.3 else p for p in parts]
        texts.append("".join(parts))
    return texts + ["", some(49), some(50)]


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_strings_match_brute_force(spark, seed):
    texts = invented(seed, 250)
    ids = random.Random(seed).sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in without_repeated_strings(docs).collect()}
    assert found == brute_force({i: t.encode() for i, t in zip(ids, texts)}, 50)


def test_small_buckets_find_the_same(spark):
    docs = spark.createDataFrame(list(enumerate(invented(3, 150))), "doc_id long, text string").repartition(3)
    covered = lambda places: {(r.doc_id, i) for r in places.collect() for i in range(r.start, r.end)}
    assert covered(repeated_places(docs, bucket_bytes=500)) == covered(repeated_places(docs)) != set()


def test_runs_of_many_texts_take_little_memory():
    rng = np.random.default_rng(5)
    data = rng.integers(97, 123, 6 << 20).astype(np.uint8)
    offsets = np.append(np.arange(0, len(data), 3000), len(data))
    whole = segments(data, offsets, 50)
    tracemalloc.start()
    found = segments_by_part(data, offsets, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all((a == b).all() for a, b in zip(found, whole))
    # Found at once, they take more than 40 times the text.
    assert peak < 20 * len(data)


def test_equal_suffixes_stand_together():
    rng = np.random.default_rng(7)
    for letters, n in ((2, 400), (3, 3000), (1, 300), (250, 2000)):
        text = np.concatenate([rng.integers(0, letters, n), np.tile(rng.integers(0, letters, 90), 4)]).astype(np.uint8)
        data, places = text.tobytes(), np.arange(len(text) - 50)
        found, fresh = sorted_suffixes(text, places, 50)
        strings = [data[i:i + 50] for i in found]
        assert sorted(found.tolist()) == places.tolist()
        assert fresh.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]
        assert fresh.sum() == len(set(strings))


def test_odd_and_empty_tables(spark, odd_docs):
    rows = without_repeated_strings(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(r.removed for r in rows)
    assert without_repeated_strings(odd_docs.where("false")).count() == 0
