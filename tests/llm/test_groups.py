"""Operators that compare texts with each other, the encodings and the whole pipeline."""

import os
import random
import re

import numpy as np
import sentencepiece
import xxhash
from corpus import documents, odd_texts, words

import corpus_pipeline
from cabflow.llm import lines, near_duplicates, subwords
from cabflow.llm.components import component_roots


def roots_of(nodes, linked):
    root = {x: x for x in nodes}
    for a, b in linked:
        low, high = sorted((root[a], root[b]))
        root = {x: low if r == high else r for x, r in root.items()}
    return root


def test_component_roots_equal_a_direct_merge(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(50)] + [(100 + i, 101 + i) for i in range(20)] + [(200, 201 + i) for i in range(30)]
    found = {r.node: r.root for r in component_roots(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert found == {k: v for k, v in roots_of({x for link in links for x in link}, links).items() if k in nodes}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    base = words(rng, 400)
    texts = odd_texts() + [" ".join(base[:i] + ["changed"] + base[i:]) for i in range(0, 400, 20)]
    docs = documents(spark, texts)

    def direct(text):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.text: direct(r.text) for r in docs.collect()}
    values = sorted(set(prints.values()))
    root = roots_of(values, [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])
    smallest = {}
    for r in docs.where("doc_id is not null").collect():
        key = root[prints[r.text]]
        smallest[key] = min(smallest.get(key, r.doc_id), r.doc_id)
    expected = sorted((str(r.doc_id), prints[r.text], smallest[root[prints[r.text]]]) for r in docs.collect())
    found = near_duplicates.find_near_duplicates(spark, docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in found) == expected
    kept = near_duplicates.drop_near_duplicates(spark, docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values()) and kept.columns == docs.columns


def test_repeated_lines_stay_in_the_first_document_only(spark):
    rng = random.Random(3)
    pool = [" ".join(words(rng, 6)) for _ in range(12)] + ["short", "", "  ", "ééééé ééééé"]
    texts = ["\n".join(rng.choice([str.upper, str, lambda x: f" {x}\t"])(rng.choice(pool)) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    docs = documents(spark, texts)
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    owner = {}
    for r in docs.where("doc_id is not null").orderBy("doc_id").collect():
        for line in (r.text or "").split("\n"):
            owner.setdefault(key(line), r.doc_id)
    expected = []
    for r in docs.collect():
        own = (r.text or "").split("\n")
        kept = [x for x in own if r.doc_id is None or len(key(x)) < 10 or owner[key(x)] == r.doc_id]
        expected.append((str(r.doc_id), None if r.text is None else "\n".join(kept), len(own), len(own) - len(kept)))
    found = lines.dedupe_lines(spark, docs, counts=True).collect()
    assert sorted(map(str, ((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in found))) == sorted(map(str, expected))
    assert lines.dedupe_lines(spark, docs.limit(0)).count() == 0


def test_encodings_differ_and_decode_to_the_text(spark):
    docs = documents(spark, odd_texts() + ["a  b\n c ", "€中▁ 漢字", "\U0001f600 ok"])
    encoded = subwords.encode_texts(docs, subwords.default_model_file(), samples=3)
    rows = subwords.decode_texts(encoded, subwords.default_model_file()).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id for r in rows} == set(texts) and all(r.text == texts[r.doc_id] and 0 < r.inclusion <= 1 for r in rows)
    distinct = {(r.doc_id, r.sample, tuple(r.pieces or ())) for r in rows}
    assert len({(i, p) for i, _, p in distinct}) == len(distinct)
    library = sentencepiece.SentencePieceProcessor(model_file=subwords.default_model_file())
    assert all(library.decode(r.pieces) == r.text for r in rows if r.text and "▁" not in r.text)


def test_every_document_is_decoded_and_compared(spark, scratch_dir):
    docs = documents(spark, odd_texts() + ["a  b\n c ", "€中▁ 漢字"])
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = subwords.document_encodings(spark, scratch_dir).collect()
    assert {r.doc_id for r in rows} == set(texts) and all(r.restored and r.text == texts[r.doc_id] for r in rows)
    pieces = subwords.Pieces(subwords.default_model_file())
    half = pieces.byte_id[[32, 0xC3]]
    assert pieces.decode(np.concatenate((half, half[:1])), np.array([0, 2, 2, 3])).to_pylist() == ["\ufffd", "", ""]


def test_samples_follow_the_probabilities_without_replacement():
    pieces, n = subwords.Pieces(subwords.default_model_file()), 20000
    data = np.frombuffer(b"the cat" * n, dtype=np.uint8)
    rounds = list(subwords._encode_slice(subwords.KnownWords(pieces), data, np.arange(n + 1) * 7, subwords.ta.mix(np.arange(n, dtype=np.uint64)), 2))
    paths = [[tuple(x) for x in np.split(r[2], np.cumsum(r[3])[:-1])] for r in rounds]
    p = dict(zip(paths[0], np.exp(rounds[0][4]))) | dict(zip(paths[1], np.exp(rounds[1][4])))
    for path, share in p.items():
        assert abs(paths[0].count(path) / n - share) < 0.015
        second = sum(q * share / (1 - q) for other, q in p.items() if other != path)
        assert abs(paths[1].count(path) / n - second) < 0.02


def test_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    rng = random.Random(7)
    item = " ".join(words(rng, 40))
    texts = [" ".join(words(rng, 150)) for _ in range(60)]
    texts += [texts[0], f"{' '.join(words(rng, 80))} {item} {' '.join(words(rng, 80))}", "too short"]
    documents(spark, texts).where("doc_id is not null").write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    # The copy lost its only line to the first document, so its encoding is empty.
    assert sorted(r.doc_id for r in found if r.pieces) == sorted([*range(60)] * 2)
    assert {r.doc_id for r in found if not r.pieces} == {60}
    assert all(r.restored and r.text == ("" if r.doc_id == 60 else texts[r.doc_id]) for r in found)
