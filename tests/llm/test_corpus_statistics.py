"""Phrase mining, line labels and the source audit against brute force, and the
jobs on whole table folders.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridshare.llm import collocations, divergence, fingerprints, line_labels, queries, top_k, words
from gridshare.llm.line_labels import LineField

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = r"[^\x20\x09-\x0D]+"
# Besides the columns of documents, some with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n long, node string, term string, row string, content double"


def made_up_documents(spark, count=150):
    draw = random.Random(3)
    vocabulary = ["of", "the", "Of", "état", "x-1", "a|b", "#", "new", "York", "city", "12", "ÉTÉ", "zum"]
    texts = []
    for _ in range(count):
        pieces = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 12))) for _ in range(draw.randint(0, 9))]
        texts.append("".join(piece + draw.choice([". ", ",", "\n", "\t \n\n", "!?", "  "]) for piece in pieces))
    texts += ["new York City " * 40, "new york\tcity" * 9, None, "", " \n\t", ".", texts[0], texts[0], "long " * 60_000]
    rows = [(i, text, draw.choice(["en", "de", None, ""]), draw.choice(["a", "b", "é", None]), 1, "n", "t", "r", 0.5)
            for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:5], (None, None, "fr", "alone", 1, "n", "t", "r", 0.5)], SCHEMA)


def phrases_by_hand(rows, least, contained, best):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(found)
            for size in (1, 2, 3):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    for lang, f in counts.items():
        often = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        gone = {part for phrase, a in often.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:])
                if 100 * a >= contained * often[part]}
        ranked = []
        for phrase, a in often.items():
            if phrase not in gone:
                score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return out


@pytest.mark.parametrize("least, best", [(3, 2000), (10, 7)])
def test_phrases(spark, least, best):
    documents = made_up_documents(spark)
    expected = phrases_by_hand([(r.lang, r.text) for r in documents.collect()], least, 50, best)
    got = collocations.mine_phrases(spark, documents, least, 50, best)
    assert len(expected) > 20 and sorted(map(tuple, got.collect())) == sorted(expected)


def test_score_is_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_007, 3_000_000_011, 7_000_000_001
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(F.expr(collocations.SCORE)).first()
    assert row[0] == 1_000_000 * a * a // (left * right)


def audit_by_hand(rows, least, top):
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    for lang, n in documents.items():
        kept = [term for term, docs in n.items() if docs >= least]

        def shares(found):
            size = sum(found[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 1_000_000_000 * (found[term] + 2) // size for term in kept}

        own = {source: counts[of, source] for of, source in counts if of == lang}
        p, q = {source: shares(found) for source, found in own.items()}, shares(sum(own.values(), Counter()))
        price = lambda a, b: (a - b) ** 2 // (a + b)
        for source in own:
            pairs = [(-sum(price(p[source][t], p[other][t]) for t in kept), other.encode()) for other in own if other != source]
            terms = [(-price(p[source][t], q[t]), t.encode()) for t in kept if own[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return out


@pytest.mark.parametrize("least", [2, 10])
def test_source_audit(spark, monkeypatch, least):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 4)  # several blocks of terms
    documents = made_up_documents(spark)
    expected = audit_by_hand([(r.lang, r.source, r.text) for r in documents.collect()], least, 3)
    assert sorted(map(tuple, divergence.audit_sources(spark, documents, least, 3).collect())) == sorted(expected)


def test_rows_are_summed_as_they_come():
    import pyarrow as pa
    batches = [pa.record_batch({"k": ["a", None, "b", "a"], "n": [i, 1, 1, 1]}) for i in range(9)]
    found = words.summed(iter(batches), ["k"], ["n"], held=5)
    assert dict(zip(found["k"].to_pylist(), found["n"].to_pylist())) == {"a": 36 + 9, None: 9, "b": 9}
    assert words.summed(iter([]), ["k"], ["n"]) is None
    key = np.array([5, 5, 7])
    assert sorted(words.grouped((key, 2**40), (key, 2**40))[1]) == [1, 2]  # sizes beyond 64 bits


def rules_by_hand(text):
    text = text or ""
    found = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = Counter(zip(found, found[1:], found[2:]))
    again = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(found) < 50 or 2 * len(again) > len(found))


def test_line_rules(spark):
    got = line_labels.judge_documents(None, made_up_documents(spark))
    texts = {r.doc_id: r.text for r in made_up_documents(spark).collect()}
    rows = got.select("row.doc_id", *line_labels.RULES, "base_failed", "kept").collect()
    assert len(rows) == len(texts) + 5
    for row in rows:
        assert tuple(row)[1:7] == rules_by_hand(texts[row.doc_id]) and row.kept == (not row.base_failed)


def test_viterbi_finds_the_best_labels():
    draw = np.random.default_rng(1)
    field = LineField(draw.standard_normal(3), draw.standard_normal((2, 2)))
    sizes = [0, 1, 5, 8, 5, 0, 2]
    firsts = np.r_[0, np.cumsum(sizes)]
    features = draw.standard_normal((firsts[-1], 3))
    got = field.labels(features, firsts)

    def total(own, labels):
        return own @ labels + sum(field.follows[a, b] for a, b in zip(labels, labels[1:]))

    for low, high in zip(firsts, firsts[1:]):
        own = features[low:high] @ field.weights
        every = [np.array([code >> i & 1 for i in range(high - low)]) for code in range(2 ** (high - low))]
        assert np.isclose(total(own, got[low:high].astype(int)), max(total(own, labels) for labels in every))


def test_trained_field_tells_lines_apart_on_held_out_documents(spark):
    draw = random.Random(8)
    good = lambda: " ".join("".join(draw.choices("abcdeinorst", k=draw.randint(2, 9))) for _ in range(12)) + "."
    bad = lambda: " | ".join("".join(draw.choices("abcdeinorst", k=draw.randint(2, 9))) for _ in range(12))
    texts = [("\n".join((good if i % 2 else bad)() for _ in range(10)), i % 2) for i in range(240)]
    documents = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(texts[:160])], "doc_id long, quality int")
    field = line_labels.fit_line_field(documents, labels)
    kept = {r.doc_id: r.kept for r in line_labels.judge_documents(field, documents).select("row.doc_id", "kept").collect()}
    assert [kept[i] for i in range(160, 240)] == [bool(i % 2) for i in range(160, 240)]
    mixed = "\n".join([good(), good(), bad(), good(), good(), good()])
    one = line_labels.judge_documents(field, spark.createDataFrame([(1, mixed)], "doc_id long, text string")).first()
    assert one.kept and one.content > 0.5


def test_scores_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    documents = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang")
    quality = queries.score_quality(spark, root).where("held_out").join(labels.where("quality IS NOT NULL"), "doc_id")
    assert quality.where("predicted = quality").count() >= 0.9 * quality.count() > 0
    found = queries.identify_languages(spark, root).where("held_out AND accepted").join(documents.where("lang IS NOT NULL"), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count() > 0


def test_documents_are_compared_with_edited_copies_and_the_next_one(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices("abcdé ", k=draw.randint(0, 900))) for _ in range(120)] + ["", None, "x" * 3_000_000, "x" * 3_000_000]
    rows = spark.createDataFrame([(7 * i, text, "r") for i, text in enumerate(texts)], "doc_id long, text string, part string")
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark, rows.repartition(5)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, following, row = text or "", texts[i - 1] or "", got[7 * i]
        third = len(text) // 3
        changed = text[:len(text) - third] + following[:third]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert row.near_edited == 1 or changed != text
        assert 0 <= row.near_next <= 1 and (row.fingerprint == got[7 * ((i - 1) % len(texts))].fingerprint) >= (text == following)


def test_queries_are_searched_in_slices(monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES", 3)
    vectors = np.random.default_rng(2).integers(-9, 9, (50, 32))
    ids = np.arange(50)
    best = top_k.search(vectors[:11], ids[:11], vectors, ids, np.eye(32), 4)
    for i in range(11):
        scores = vectors @ vectors[i]
        assert list(best.ids[i]) == sorted(set(ids) - {i}, key=lambda j: (-scores[j], j))[:4]
