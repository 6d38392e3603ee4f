"""Spelling variants, token alignment and vector groups against brute force.

All words, texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from evtally.llm import queries
from evtally.llm.alignment import align_tokenizers, default_vocabularies, shared_ends
from evtally.llm.spelling import spelling_variants
from evtally.llm.vector_groups import needed_collisions, vector_groups


def _variants(spark, texts):
    rows = spelling_variants(spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")).collect()
    return {r["word"]: tuple(r)[1:] for r in rows}


def test_variants_lead_to_their_root(spark):
    texts = ["Harbours " * 400, "harbour " * 40 + "harbuor harbor", "harbou harbou " * 2, None, "", "ÀLLEGRO àllegro", "Àllegro1àllegro"]
    found = _variants(spark, texts)
    assert found["harbour"] == ("harbours", "harbours", 40, 1, 400)
    assert found["harbours"] == (None, "harbours", 400, 1, None)
    assert "harbou" not in found and "harbuor" not in found  # too short, too rare
    assert found["Àllegro"] == (None, "Àllegro", 2, 1, None) and found["àllegro"][2] == 2  # only A to Z lose their case


def test_every_single_edit_is_found(spark):
    word = "abcdefghij"
    edits = [word[:k] + word[k + 1 :] for k in range(10)] + [f"{word[:k]}z{word[k:]}" for k in range(11)] + [f"{word[:k]}z{word[k + 1:]}" for k in range(10)]
    found = _variants(spark, [" ".join([word] * 20 + edits * 2)])
    assert found[word][3] == len(set(edits))
    assert {found[e][0] for e in edits} == {word}
    assert _variants(spark, []) == {}


def test_ties_are_broken_in_code_point_order(spark):
    found = _variants(spark, ["winterly winterlz " * 20 + "winterla " * 2])
    assert found["winterla"] == ("winterly", "winterly", 2, 2, 20)


def test_shared_ends_equal_the_intersection():
    random = np.random.default_rng(4)
    for n in (1, 2, 7, 300):
        for share in (0.05, 0.5, 1):
            a, b = (np.append(np.flatnonzero(random.random(n) < share), n) for _ in range(2))
            assert shared_ends(a, b).tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_alignment_equals_brute_force(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_path, b_path = default_vocabularies()
    first, second = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    texts = ["naive cafés  and\ttabs", "naive cafés", "a\n", " lead", "<|endoftext|> <s>", "a" * 700, "中文 😀", None, "", "x▁y", "naive cafés"]
    groups, counts = [], Counter()
    for text in texts:
        found = []
        if text and "▁" not in text:
            # Every token here is whole ASCII or starts at a byte that the offsets of both sides name.
            a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
            a_bytes = [len(_token_bytes(first.id_to_token(k))) for k in a]
            b_bytes = [1 if second.is_byte(k) else len(second.id_to_piece(k).replace("▁", " ").encode()) for k in b]
            a_end, b_end = np.cumsum(a_bytes).tolist(), np.cumsum(b_bytes).tolist()
            start = 0
            for end in sorted(set(a_end) & set(b_end)):
                found.append(([k for k, e in zip(a, a_end) if start < e <= end], [k for k, e in zip(b, b_end) if start < e <= end]))
                start = end
        groups.append(found)
        counts.update({(x, y) for xs, ys in found for x in xs for y in ys})
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(highest.get(x, 0), n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = align_tokenizers(docs, a_path, b_path, frequent_pairs=3).orderBy("doc_id").collect()
    for row, found in zip(rows, groups, strict=True):
        links = [counts[x, y] for xs, ys in found for x in xs for y in ys]
        best = sum(counts[x, y] == highest[x] for xs, ys in found for x in xs for y in ys)
        listed = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in found)
        digest = hashlib.sha256(listed.encode()).hexdigest() if found else ""
        tokens = sum(len(xs) for xs, _ in found), sum(len(ys) for _, ys in found)
        assert tuple(row)[1:] == (*tokens, len(found), len(links), best, sum(links), digest)


def _token_bytes(token: str) -> bytes:
    """A byte-level token's bytes: bytes without a visible character have one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b < 256)]
    return bytes(hidden[ord(c) - 256] if ord(c) >= 256 else ord(c) for c in token)


def _vectors(spark):
    random = np.random.default_rng(6)
    far = random.normal(size=(300, 32))
    crowd = random.normal(size=32) + random.normal(size=(500, 32)) * 0.08
    pairs = far[:40] + random.normal(size=(40, 32)) * 0.3  # cosines around the threshold
    rows = [v.tolist() for v in (*far, *crowd, *pairs, *far[:3])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 5]
    return list(enumerate(rows)), spark.createDataFrame([(k, v, "clash") for k, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, node string")


def test_vector_groups_equal_brute_force(spark):
    rows, table = _vectors(spark)
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_groups(table).collect()}
    expected = linked.sum(axis=1) - 1
    assert len(found) == len(rows) + 6
    assert all(found[k] == (0, k) for k in range(len(rows), len(rows) + 6))
    got = np.array([found[k][0] for k, _ in rows])
    assert (got <= expected).all() and got.sum() >= 0.98 * expected.sum()
    assert (got[300:800] >= 499).all() and len({found[k][1] for k in range(300, 800)}) == 1
    assert vector_groups(table.limit(0)).count() == 0


def test_needed_collisions_fall_with_the_distance():
    assert needed_collisions(0.1, 0.99) > needed_collisions(0.4, 0.99) > needed_collisions(1.4, 0.99)


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [f"word{k % 7} some plain text of no meaning number {k} " * 3 for k in range(60)] + [None, ""]
    docs = [(k, t, "en", None if k % 5 == 0 else f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    vectors = np.random.default_rng(3).normal(size=(120, 16)).astype(np.float32)
    spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, texts, vectors.astype(float)


def test_nearest_embeddings_of_a_folder(spark, small_tables):
    folder, _, vectors = small_tables
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    rows = queries.nearest_embeddings(spark, folder).collect()
    assert {r["query_id"] for r in rows} == {0, 50, 100} and len(rows) == 15
    for r in rows:
        assert r["score"] == pytest.approx(unit[r["query_id"]] @ unit[r["vec_id"]]) and r["vec_id"] != r["query_id"]


def test_packed_documents_of_a_folder(spark, small_tables):
    from tokenizers import Tokenizer

    folder, texts, _ = small_tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.packed_documents(spark, folder).collect()
    for r in rows:
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (r["length"], r["ids_crc32"]) == (len(ids), crc32(np.array(ids, "<u4").tobytes()))
    assert len(rows) == len(texts)


def test_source_mix_of_a_folder(spark, small_tables):
    folder, texts, _ = small_tables
    rows = queries.source_mix(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len((t or "").split()) for k, t in enumerate(texts)}
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.05)
