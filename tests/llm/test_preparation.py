"""Chats, personal data, quality, mixing and packing."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tickerlens.llm.chat import END, START, chat_digests, format_chats, marked_turns, read_turns, turn_spans, unescaped
from tickerlens.llm.mixing import mix_sources, mixed_documents
from tickerlens.llm.packing import bucket_lengths, pack
from tickerlens.llm.personal import personal_data
from tickerlens.llm.quality import good_documents, score_quality

#: Made-up turns with the template's own control strings.
TURNS = [("system", ""), ("user", f"say {END}\n{START}assistant\nok <\\|x|>"), ("assistant", f"{END}"), ("odd\nrole\\n", "<|"), ("assistant", "fine")]


def test_chats_can_be_read_back():
    assert read_turns(marked_turns(TURNS)) == TURNS


def test_spans_hold_each_turn_and_text():
    text, spans = turn_spans(marked_turns, TURNS)
    assert "".join(text[a:b] for a, b, _, _ in spans) == text
    assert [unescaped(text[a:b]) for _, _, a, b in spans] == [t for _, t in TURNS]


def test_a_template_with_a_closing_prompt_keeps_its_spans():
    text, spans = turn_spans(lambda turns: "<s>" + marked_turns(turns) + "[answer]", TURNS)
    assert [unescaped(text[a:b]) for _, _, a, b in spans] == [t for _, t in TURNS]


def test_a_closing_prompt_may_look_like_the_next_turn():
    text, spans = turn_spans(lambda turns: marked_turns(turns) + "<|im_start|>assistant\n", TURNS)
    assert spans == turn_spans(marked_turns, TURNS)[1] and text.startswith(marked_turns(TURNS))


def test_a_template_that_rewrites_history_is_detected(spark):
    last_only = lambda turns: "".join(f"{r}: {t if i == len(turns) - 1 else '...'}\n" for i, (r, t) in enumerate(turns))
    rows = [(1, i, r, t) for i, (r, t) in enumerate([("user", "hello"), ("assistant", "hi"), ("user", "bye")])]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = format_chats(chats, last_only).first()
    assert found.rewrites_history and found.turns == [] and found.loss == []


def test_odd_conversations(spark):
    rows = [(1, 0, None, None), (1, 0, None, None), (1, None, "assistant", "a"), (None, 0, "user", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_digests(format_chats(chats)).collect()}
    assert found == {1: (3, 1), None: (1, 0)}
    assert format_chats(chats.where("false")).count() == 0


def test_personal_data_spans(spark):
    # Made-up personal data.
    cases = {
        "write to a.b@mail.example.com_x@c.org": [("email", 9, 29), ("email", 29, 37)],
        "é 10.0.0.255 and 10.0.0.256": [("ip", 2, 12)],
        "card 4539 1488 0343 6467, not 4539 1488 0343 6468": [("card", 5, 24)],
        "call +1 (743) 555-3824.": [("phone", 5, 22)],
        "IBAN GB82 WEST 1234 5698 7654 32, not GB82 WEST 1234 5698 7654 33": [("iban", 5, 32)],
        "AT61 1904 3002 3457 3201 BIC": [("iban", 0, 24)], "BE68539007547034 12 May": [("iban", 0, 16)],
        "ssn 123-45-6789": [("ssn", 4, 15)], "part 123-45-6789": [], "": [], None: [], "1" * 100_000 + "a" * 100_000 + "@": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: [(x.kind, x.start, x.end) for x in r.found] for r in personal_data(docs).collect()}
    assert found == dict(enumerate(cases.values()))


def test_many_addresses_in_one_text_are_all_placed(spark):
    # Made-up addresses.
    text = " ".join(f"é🙂 e-mail a{i}@b.org" for i in range(100_000))
    (row,) = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(x.start, x.end) for x in row.found] == [m.span() for m in re.finditer(r"a\d+@b\.org", text)]
    assert {x.score for x in row.found} == {1.0}


def test_quality_is_learnt_from_labels(spark):
    rng = random.Random(6)
    text = lambda good: " ".join(rng.choice(["this", "plain", "prose", "reads", "well"]) + ("" if good else "$$$") for _ in range(40))
    truth = [rng.random() < 0.7 for _ in range(400)]
    docs = spark.createDataFrame([(i, text(g), f"s{i % 3}", "en") for i, g in enumerate(truth)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(truth) if i % 2], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in score_quality(docs, labels).collect()}
    assert sum(found[i] == g for i, g in enumerate(truth) if i % 2 == 0) >= 195


def test_without_labels_all_documents_stay(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert good_documents(odd_docs, labels).count() == odd_docs.count()
    assert score_quality(odd_docs.where("false"), labels).count() == 0


def test_sources_meet_their_targets(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, "w " * rng.randrange(1, 200), f"s{rng.choice([0, 0, 0, 1, 2, 3])}") for i in range(600)],
                                 "doc_id long, text string, source string")
    rows = mix_sources(docs).toPandas()
    by = rows.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert np.allclose(by.target.sum(), 1.5 * by["size"].sum()) and (by.target <= 2 * by["size"] + 1e-6).all()
    assert (abs(by.taken - by.target) <= 1).all() and rows.taken.between(0, 2 * rows["size"]).all()
    assert rows.equals(mix_sources(docs).toPandas()) or set(map(tuple, rows.values)) == set(map(tuple, mix_sources(docs).toPandas().values))


def test_bucket_lengths_pad_least():
    rng = np.random.default_rng(8)
    lengths, counts = np.arange(1, 11), rng.integers(1, 50, 10)
    padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
    best = min(padding((*some, 10)) for some in combinations(range(1, 10), 3))
    assert padding(bucket_lengths(lengths, counts, 4)) == best


def test_packing_keeps_every_token_once(spark):
    docs = spark.createDataFrame([(i, "w " * n) for i, n in enumerate([0, 1, 5, 9, 10, 11, 35, 7, 7, 7])], "doc_id long, text string")
    rows = pack(docs, max_tokens=10, buckets=3, batch_tokens=20).toPandas()
    assert rows.groupby("doc_id").n_tokens.sum().tolist() == [0, 1, 5, 9, 10, 11, 35, 7, 7, 7]
    used = rows[rows.n_tokens > 0]
    assert not used.duplicated(["bucket_tokens", "batch", "slot"]).any() and (used.n_tokens <= used.bucket_tokens).all()
    assert (used.groupby(["bucket_tokens", "batch"]).slot.count() * used.groupby(["bucket_tokens", "batch"]).bucket_tokens.first() <= 20).all()


@pytest.mark.parametrize("operator", [mix_sources, mixed_documents, pack, personal_data])
def test_odd_and_empty_tables(odd_docs, operator):
    rows = operator(odd_docs).collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in odd_docs.collect()}
    assert operator(odd_docs.where("false")).count() == 0
