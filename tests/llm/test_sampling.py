"""Infilling, mixing and importance sampling, against plain Python versions."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import SCHEMA, documents, odd_texts, words
from pyspark.sql import functions as F

from cabflow.llm import importance, infilling, mixing


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("density", [0.0001, 0.3, 0.9999, 1.0])
def test_boundary_sets_select_like_a_list(density):
    member = np.random.default_rng(3).random(200_000) < density
    member[[0, 65_535, 65_536, -1]] = True
    places, chosen = np.flatnonzero(member), infilling.BoundarySet(member)
    for k in [0, 1, len(places) - 1, *random.Random(1).sample(range(len(places)), min(300, len(places)))]:
        assert chosen.select(k) == places[k]


def test_each_kind_of_container_is_used():
    kinds = [infilling.container(np.arange(65_536) % step == 0) for step in (1, 3, 5000)]
    assert [type(k) for k in kinds] == [infilling.RunContainer, infilling.BitmapContainer, infilling.ArrayContainer]


def test_texts_are_cut_at_characters_and_can_be_restored(spark):
    texts = odd_texts() + ["with <S> mark", "é" * 70_000 + "x", "ab\n" * 400_000, "a$1\\ b\n", *(f"{i} né <P" for i in range(40))]
    docs = documents(spark, texts)
    found = infilling.fill_in_middle(docs).withColumn("text", infilling.restored(F.col("output"), F.col("form"))).collect()
    expected = []
    for r in docs.collect():
        text, h = r.text or "", digest(f"1:{'' if r.doc_id is None else r.doc_id}")
        h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        out = (f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}" if h4 % 100 < 20 else f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        form = "spm" if h4 % 100 < 20 else "psm"
        if not text or h3 % 100 >= 90 or "<S>" in text:
            a, b, form, out = None, None, "plain", text
        expected.append((len(text), form, a, None if a is None else b - a, out, text))
    assert Counter((r.n, r.form, r.prefix_units, r.middle_units, r.output, r.text) for r in found) == Counter(expected)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_texts_can_be_cut_between_words(spark):
    docs = spark.createDataFrame([(i, "  one two  three\nfour ") for i in range(30)], "doc_id bigint, text string")
    for r in infilling.fill_in_middle(docs, unit="word", percent=100, suffix_first_percent=0).collect():
        parts = re.fullmatch(r"(?s)<P>(.*)<S>(.*)<M>(.*)", r.output).groups()
        assert r.n == 5 and parts[0] + parts[2] + parts[1] == "  one two  three\nfour "
        assert all(re.fullmatch(r"(?s)(\s*|.*\s)", p) for p in parts)


def test_registered_infilling_returns_digests(spark, scratch_dir):
    docs = spark.createDataFrame([(i, f"text é {i}") for i in range(20)] + [(20, None)], "doc_id bigint, text string")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = infilling.document_infilling(spark, scratch_dir).collect()
    assert {r.doc_id: r.restored_sha256 for r in found} == {r.doc_id: digest(r.text) for r in docs.collect()}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_targets_stop_at_the_limit_and_share_the_rest():
    # By hand: the source of 10 stops at 30; the others share 1,180 by 2 and 3.
    assert mixing.share_words([10, 600, 600], [5, 2, 3], 3) == pytest.approx([30, 472, 708])
    assert mixing.share_words([0, 5], [1, 1], 3) == [0, 5] and mixing.share_words([], [], 3) == []


def test_slots_of_all_shards_add_up():
    for quotas in (np.array([5, 0, 800, 95]), np.array([3_000_000_000, 7, 1_000_000_000])):
        size = -(-int(quotas.sum()) // 7)
        parts = [mixing.shard_slots(quotas, i, 7, size, 1) for i in range(7)]
        assert (sum(p[0] for p in parts) == quotas).all() and (parts[3][1] == sum(p[0] for p in parts[:3])).all()
        assert all(int(p[0].sum()) == size for p in parts[:6])


def test_permutations_hold_every_number_once():
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        order = mixing.permuted(index, np.full(size, size), np.full(size, 9, dtype=np.uint64))
        assert sorted(order.tolist()) == index.tolist()


def test_a_mix_meets_its_targets_with_real_words(spark):
    rng, rows = random.Random(2), []
    for i in range(120):
        source = None if i % 40 == 0 else "hot" if i % 3 else f"s{i % 4}"
        rows.append((i, " ".join(f"{i}w{k}" for k in range(rng.choice([0, 1, 7, 90, 400]))), "en", source, "x"))
    docs = spark.createDataFrame(rows, SCHEMA)

    def run(table):
        return mixing.mix_sources(spark, table, lambda number, source: 1 + number % 3, block_words=64, shard_blocks=40)

    sized, mix = run(docs)
    sized, mix_rows = {r.doc_id: r for r in sized.collect()}, mix.collect()
    taken, of_source, slots = Counter(), Counter(), defaultdict(list)
    for r in mix_rows:
        taken[r.doc_id] += r.n_words
        of_source[sized[r.doc_id].source] += r.n_words
        slots[r.shard, r.slot].append((r.slot_word, r.doc_id, r.first_word, r.n_words))
    assert all(abs(of_source[r.source] - r.target) <= 0.5 for r in sized.values())
    assert all(taken[i] <= 3 * r.size for i, r in sized.items())
    assert len({r.shard for r in mix_rows}) > 3
    texts = {(r.shard, r.slot): r.text for r in mixing.slot_texts(docs, mix).collect()}
    assert texts == {k: " ".join(f"{d}w{w}" for _, d, first, n in sorted(v) for w in range(first, first + n)) for k, v in slots.items()}
    again = run(docs.repartition(5))[1].drop("row")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mix.drop("row").collect()))


def test_mixes_of_odd_and_empty_tables(spark):
    docs = documents(spark, odd_texts())
    sized, mix = mixing.mix_sources(spark, docs, lambda number, source: 1.0)
    assert sized.count() == docs.count() and mix.agg(F.sum("n_words")).first()[0] > 0
    sized, mix = mixing.mix_sources(spark, docs.limit(0), lambda number, source: 1.0)
    assert sized.count() == mix.count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, order):
    found = WORD.findall(lower(text))
    return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % 500 for n in range(1, order + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_importance_equals_direct_counts(spark, order):
    rng = random.Random(4)
    lines = [" ".join(words(rng, rng.randint(0, 9))) for _ in range(12)]
    texts = odd_texts() + ["\n".join(rng.choices(lines, k=rng.randint(1, 15))) for _ in range(60)] + ["\n\nA b\n\n- \nC\n", "x" * 90 + " " + "é" * 60]
    docs, target = documents(spark, texts), spark.createDataFrame([(t,) for t in lines[:5] + ["A\nB", None, ""]], "text string")
    corpus, wanted, expected, able = Counter(), Counter(), [], []
    for r in docs.collect():
        corpus.update(runs(r.text, order)[1])
    for r in target.collect():
        wanted.update(runs(r.text, order)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (wanted.total() + 500)))) for b in range(500)]
    for r in docs.collect():
        n, found = runs(r.text, order)
        weight, score = sum(gain[b] for b in found) // len(found) if found else 0, None
        if r.doc_id is not None:
            score = weight + math.floor(-1000 * math.log(-math.log((int(digest(f"7:{r.doc_id}")[:8], 16) + 0.5) / 2**32)))
        expected.append([r.doc_id, n, len(found), weight, score, None])
        if n >= 20:
            able.append(expected[-1])
    able.sort(key=lambda r: (r[4] is None, -(r[4] or 0), r[0] or 0))
    for rank, row in enumerate(able[:len(able) // 2], 1):
        row[5] = rank
    found = importance.importance_sample(spark, docs, target, percent=50, order=order, buckets=500)
    found = found.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def test_importance_of_empty_tables(spark):
    docs = documents(spark, ["a b c", ""])
    assert importance.importance_sample(spark, docs.limit(0), docs).count() == 0
    assert importance.importance_sample(spark, docs, docs.limit(0), min_words=1, percent=100).where("rank is not null").count() == 2


def test_registered_sampling_queries(spark, scratch_dir):
    texts = [" ".join(f"w{i * k % 17}" for k in range(25)) for i in range(8)]
    spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id bigint, text string, source string").write.parquet(
        os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, "w0 w1")], "item_id bigint, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    assert sorted(r["rank"] for r in importance.document_importance(spark, scratch_dir).collect() if r["rank"]) == [1, 2]
    mixed = mixing.document_mix(spark, scratch_dir).collect()
    assert len(mixed) == 8 and abs(sum(r.taken for r in mixed) - 200) <= 2
