"""The text operators against brute force, on small rows made up for the tests:
NULL ids and texts, empty and repeated rows, and columns with clashing names."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from gridshare.llm import (fingerprints, language, mixing, packing, quality, simhash_dedup, substring_dedup,
                           suffix_array_dedup, top_k)
from gridshare.llm.repeats import readable
from gridshare.llm.scratch import Scratch
from gridshare.llm.text import blocks

SCHEMA = "doc_id long, text string, lang string, source string, key string, region long, row string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts, first=0):
    rows = [(first + i, text, "en", f"s{i % 3}", "k", 1, "r", 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé—") for _ in range(draw.randint(1, 7)))
    passage = " ".join(word() for _ in range(120))
    texts = [" ".join(word() for _ in range(draw.randint(1, 200))) for _ in range(25)]
    texts += [f"{texts[i]} {passage[i * 9:]} {texts[i + 1]}" for i in range(8)]
    return [*texts, texts[3], texts[30], "again and " * 200, passage + "\n" + passage, "", None, " \t\n", "x", "x"]


def covered(units, length, seen):
    gone = [False] * len(units)
    for i in range(len(units) - length + 1):
        if seen[units[i:i + length]] > 1:
            gone[i:i + length] = [True] * length
    return gone


@pytest.mark.parametrize("group_limit", [20_000, 1])
def test_repeated_bytes(spark, group_limit):
    texts = made_up_texts()
    units = [(text or "").encode() for text in texts]
    seen = Counter(u[i:i + 150] for u in units for i in range(len(u) - 149))
    got = suffix_array_dedup.remove_repeated_bytes(spark, frame(spark, texts), 150, group_limit=group_limit).collect()
    assert len(got) == len(texts)
    for row in got:
        unit = units[row["row"].doc_id]
        gone = covered(unit, 150, seen)
        assert bytes(row.kept) == bytes(b for b, g in zip(unit, gone) if not g)
        assert (row.total, row.removed) == (len(unit), sum(gone))
        assert [i for span in row.spans or [] for i in range(span.start, span.stop)] == [i for i, g in enumerate(gone) if g]


@pytest.mark.parametrize("group_size", [200_000, 1])
def test_repeated_words(spark, group_size):
    texts = made_up_texts()
    units = [tuple(WORD.findall(text or "")) for text in texts]
    seen = Counter(u[i:i + 25] for u in units for i in range(len(u) - 24))
    got = substring_dedup.remove_repeated_words(spark, frame(spark, texts), 25, group_size).collect()
    assert len(got) == len(texts)
    for row in got:
        unit = units[row["row"].doc_id]
        gone = covered(unit, 25, seen)
        assert bytes(row.kept).decode() == " ".join(w for w, g in zip(unit, gone) if not g)


def test_repeated_rows_and_null_ids_are_copies(spark):
    text = "".join(random.Random(1).choice("abcdef ") for _ in range(300))
    rows = frame(spark, [text]).unionByName(frame(spark, [text])).withColumn("doc_id", F.lit(None).cast("long"))
    assert [r.removed for r in suffix_array_dedup.remove_repeated_bytes(spark, rows, 150).collect()] == [300, 300]
    assert suffix_array_dedup.remove_repeated_bytes(spark, rows.limit(0), 150).collect() == []


def test_tasks_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("long "), 20_000).alias("text"))
    got = Scratch(spark, "batches").put(texts.mapInArrow(sizes, "bytes long")).agg(F.max("bytes"), F.sum("bytes")).first()
    assert got[0] < 5_000_000 and got[1] >= 30_000_000


def test_blocks_hold_every_row_once_and_split_no_group():
    rows = pa.RecordBatch.from_pydict({"text": ["ab", None, "", "abcdef", "a", "b", "c"]})
    parts = [block.column("text").to_pylist() for block in blocks(rows, "text", 3)]
    assert parts == [["ab", None, ""], ["abcdef"], ["a", "b", "c"]]
    assert [len(block) for block in blocks(rows, "text", 3, np.array([0, 4, 6, 7]))] == [4, 3]
    assert not list(blocks(rows.slice(0, 0), "text"))


def test_readable_keeps_all_but_split_characters(spark):
    kept = spark.createDataFrame([(b"a\xc3\xa9\xef\xbf\xbd",), (b"\xa9b\xe2\x80",), (b"",), (None,)], "kept binary")
    assert [row[0] for row in kept.select(readable(F.col("kept"))).collect()] == ["aé\ufffd", "b", "", None]


def test_readable_drops_the_bytes_that_python_ignores(spark):
    # Made-up texts that are damaged on purpose: pieces of characters in any order.
    draw = random.Random(8)
    letters = "aé—\ufffd\u07ff\u0800\ud7ff\ue000\U00010000\U0010ffff\n$".encode()
    kept = [b"".join(letters[a:a + draw.randint(0, 4)] for a in draw.choices(range(len(letters)), k=12)) for _ in range(500)]
    kept += [bytes(draw.choices(range(256), k=30)) for _ in range(500)]
    rows = spark.createDataFrame([(bytearray(raw),) for raw in kept], "kept binary")
    got = {bytes(row.kept): row.text for row in rows.select("kept", readable(F.col("kept")).alias("text")).collect()}
    assert got == {raw: raw.decode("utf-8", "ignore") for raw in kept}


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_known_languages, corpus_pipeline.drop_repeated_passages])
def test_pipeline_tasks_need_one_python_process(spark, capsys, stage):
    documents = frame(spark, made_up_texts()).withColumn("n_chars", F.length("text"))
    stage(spark, documents, "").explain()
    assert len(re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out)) == 1


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = made_up_texts() + ["a\n\nB  c<|endoftext|> d'll 12%", "word " * 300]
    rows = packing.pack_documents(spark, frame(spark, texts), path, 64, with_ids=True).collect()
    pieces = sorted(rows, key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(texts):
        own = [r for r in pieces if r.doc_id == i]
        assert [t for r in own for t in r.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in own[1:])
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in own)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * sum(ends.values()) / 64


def test_plan_is_as_good_as_single_pieces_allow():
    plan = packing.plan_sequences({60: 3, 40: 5, 20: 2, 10: 4}, 100)
    assert max(sequence for _, _, sequence, _ in plan) <= 4


def test_fingerprints_follow_edits(spark):
    texts = [t for t in made_up_texts()]
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark, frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own, after = text or "", texts[i - 1] or ""
        changed = own[:len(own) - len(own) // 3] + after[:len(own) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[3].fingerprint == got[33].fingerprint != got[4].fingerprint
    one = fingerprints.fingerprint_documents(spark, frame(spark, ["alone"])).collect()
    assert len(one) == 1 and one[0].near_next == 1


def test_simhash_groups(spark):
    texts = made_up_texts() + ["The same words again", "the SAME words again"]
    marks = []
    for text in texts:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 3) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicate_groups(spark, frame(spark, texts)).collect()}
    assert got == {i: (f"{mark:016x}", group[i]) for i, mark in enumerate(marks)}


def test_near_duplicates_go_however_files_are_split(spark, scratch):
    draw = random.Random(6)
    texts = [" ".join(str(draw.random()) for _ in range(5 + i % 40)) for i in range(200)]
    path = os.path.join(scratch, "split-documents")
    frame(spark, texts + texts[:50]).repartition(12, "doc_id").write.parquet(path)
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "2")
        kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(path), "")
        spark.conf.set(setting, "12")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        assert sorted(row.text for row in kept.collect()) == sorted(texts)
    finally:
        spark.conf.unset(setting)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_ring_keys_find_every_near_pair():
    draw = random.Random(2)
    prints = [draw.getrandbits(64) for _ in range(200)]
    for max_bits in range(8):
        for x in prints:
            y = x
            for bit in draw.sample(range(64), max_bits):
                y ^= 1 << bit
            turned = [simhash_dedup.rotated(np.array([x, y], np.uint64), np.full(2, start)) for start in range(8)]
            assert any(int(turned[start][0]) & mask == int(turned[start][1]) & mask
                       for start, mask in simhash_dedup.ring_keys(max_bits))


def test_top_products(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-50, 50, (300, 20))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (None, [1] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {tuple(r) for r in top_k.top_products(spark, table, table.where("vec_id % 10 = 0"), 5).collect()}
    want = set()
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert got == want
    assert top_k.top_products(spark, table.limit(0), table, 5).collect() == []


def test_squares_are_summed_to_one_matrix(spark):
    vectors = np.random.default_rng(4).integers(-50, 50, (500, 6))
    table = spark.createDataFrame([(v.tolist(),) for v in vectors], "vector array<long>").repartition(9)
    rows = sorted(top_k.squares(table, 6).collect())
    assert [row.at for row in rows] == list(range(6))
    assert np.array_equal([row.row for row in rows], vectors.T @ vectors)


def test_mixing_reaches_targets(spark):
    texts = ["w " * (1 + i % 7) for i in range(900)] + [None, ""]
    docs = frame(spark, texts).withColumn("source", F.when(F.col("doc_id") % 10 == 0, "a").when(F.col("doc_id") % 3 > 0, "b"))
    mix = mixing.mix_sources(spark, docs, [5, 2, 1]).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
    rows = mix.collect()
    assert len(rows) == len(texts) and sorted(rows) == sorted(mix.collect())
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size == 2 * sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 7
    assert {r.target for r in rows if r.source == "a"} == {2.0 * sum(r["size"] for r in rows if r.source == "a")}
    assert mixing.mixed_documents(mixing.mix_sources(spark, docs, [1])).columns == docs.columns


def test_texts_of_no_learned_language_are_rejected(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 1
    model = language.fit_languages(docs.where(~held_out & (F.col("lang") != "es")))
    clean = docs.where(held_out).join(labels.where("quality = 1"), "doc_id").where("length(text) >= 100")
    texts = clean.select("lang", F.explode(F.array("text", F.substring("text", 1, 30))).alias("text"))
    draw = random.Random(8)  # random letters, made up for the test
    letters = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(words))
               for words in (10, 30, 300) for _ in range(60)]
    texts = texts.unionByName(spark.createDataFrame([("none", text) for text in letters], "lang string, text string"))
    got = texts.select("lang", F.length("text").alias("size"), language.language_of(model, F.col("text")).accepted.alias("accepted")).toPandas()
    kept = got.groupby(["lang", got["size"] > 30]).accepted.mean()
    assert all(kept[lang, long] > 0.98 for lang in ("de", "en", "fr") for long in (False, True))
    assert kept["es", True] < 0.02 and kept["none", True] < 0.02
