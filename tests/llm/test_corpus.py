"""Corpus operators against brute force, on texts that the tests make up."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from evtally.llm import packing
from evtally.llm.language import fit_language_model, identify_language
from evtally.llm.mixing import mix_sources
from evtally.llm.neighbours import nearest_neighbours
from evtally.llm.packing import TextEncoder, best_two_fit, pack_documents
from evtally.llm.quality import judge_quality, text_statistics
from evtally.llm.secrets import SecretTagger, find_secrets, fit_secret_tagger, secret_spans, without_secrets
from evtally.llm.shingles import hash_words
from evtally.llm.similar import PASSES, _shared_shingles, similar_groups
from evtally.llm.tagging import token_starts, tokens
from evtally.llm.toxicity import fit_toxicity_model, toxicity_score
from evtally.sources.storage import Stages

DOCUMENT = "doc_id long, text string, lang string, source string, key string"
ODD = [None, "", " \n\t", "x", "word " * 30000, "é😀\x00", "a\r\n\r\nb"]


def _prose(rnd: random.Random, words: int, syllables: str = "ka lo mi ten sur va po ri den al") -> str:
    return " ".join("".join(rnd.choices(syllables.split(), k=rnd.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rnd = random.Random(8)
    rows = [(k, _prose(rnd, rnd.randint(60, 200)), "xa", f"s{k % 3}", "clash") for k in range(150)]
    rows += [(150 + k, _prose(rnd, 120, "schu ber ge wen tz ung ein ach"), "xb", None, None) for k in range(60)]
    for k in range(60):  # near copies of one text, and exact ones
        words = rows[0][1].split()
        if k % 2:
            words[rnd.randrange(len(words))] = f"new{k}"
        rows.append((300 + k, " ".join(words), "xa", "s0", None))
    rows += [(500 + k, text, None if k % 2 else "xa", "s1", None) for k, text in enumerate(ODD)]
    return spark.createDataFrame(rows, DOCUMENT)


def _linked(rows, size, percent):
    sets = {}
    for key, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    groups = {k: k for k in sets}

    def root(k):
        while groups[k] != k:
            k = groups[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                groups[max(x, y)] = min(x, y)
    return {k: (len(s), root(k)) for k, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_groups_equal_brute_force(corpus, size, percent):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(corpus, size=size, percent=percent).collect()}
    assert got == _linked(corpus.select("doc_id", "text").collect(), size, percent)


@pytest.mark.parametrize("percent", [85, 60])
def test_cut_and_extended_copies_are_linked(spark, percent):
    rnd = random.Random(5)
    rows = []
    for k in range(0, 600, 10):  # a text, and longer ones that hold it, in both orders of their keys
        words = _prose(rnd, rnd.randint(5, 120)).split()
        more = _prose(rnd, max(1, len(words) * (100 - percent) // 110)).split()
        copies = [words, more + words, words + more, words[: len(words) // 2] + more + words[len(words) // 2 :]]
        rows += [(k + j, " ".join(c)) for j, c in enumerate(copies if k % 20 else copies[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, percent=percent).collect()}
    assert got == _linked(rows, 4, percent)


def test_compared_texts_are_joined_without_another_shuffle(spark, monkeypatch):
    rnd = random.Random(8)
    words = [_prose(rnd, 80).split() for _ in range(6)]
    rows = [(k, " ".join(w)) for k, w in enumerate(words)] + [(k + 10, " ".join(w[1:])) for k, w in enumerate(words[:3])]
    rows += [(20, None), (21, ""), (22, rows[5][1]), (22, rows[5][1])]
    held, plans, store_by = [], [], Stages.store_by

    def spy(self, df, column, purpose):
        stored = store_by(self, df, column, purpose)
        held.extend(r["key"] for r in stored.select("key").collect())
        joined = spark.range(30).hint("merge").join(stored, F.col("id") == F.col(column))
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
        return stored

    monkeypatch.setattr(Stages, "store_by", spy)
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == sorted((k, 5 if k == 22 else k - 10 if 10 <= k < 20 else k) for k, _ in rows)
    assert sorted(held) == [0, 1, 2, 10, 11, 12]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("similar_texts")]


def test_shingles_meet_in_parts(spark, monkeypatch):
    rnd = random.Random(3)
    nodes = [(k, 20, [rnd.randrange(-1000, 1000) for _ in range(20)]) for k in range(60)]
    holders = defaultdict(list)
    for key, _, rare in nodes:
        for shingle in rare:
            holders[shingle].append(key)
    expected = sorted((s, k, min(keys)) for s, keys in holders.items() if len(keys) > 1 for k in keys)
    stored = []
    store = Stages.store
    monkeypatch.setattr(Stages, "store", lambda self, df, purpose: stored.append({r["shingle"] for r in df.collect()}) or store(self, df, purpose))
    with Stages(spark) as stages:
        shared = _shared_shingles(spark.createDataFrame(nodes, "key long, n int, rare array<bigint>"), stages)
        assert sorted((r["shingle"], r["key"], r["leader"]["key"]) for r in shared.collect()) == expected
    *parts, whole = stored
    assert len(parts) == PASSES and set().union(*parts) == whole
    assert sum(map(len, parts)) == len(whole) and max(map(len, parts)) < len(whole) / 2


def test_text_statistics_equal_brute_force(corpus):
    rows = corpus.select("text", text_statistics(F.col("text")).alias("s")).collect()
    for text, s in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {p for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(s) == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_rejects_junk_and_keeps_the_rest(spark):
    rnd = random.Random(2)
    rows = [(k, _prose(rnd, 150), "xa", "s", None) for k in range(120)]
    rows += [(200 + k, _prose(rnd, 150).replace(" ", "*** "), "xa", "s", None) for k in range(20)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert all(kept[k] == (k < 200) for k in kept) and len(kept) == 140


def test_small_groups_are_judged_by_larger_ones(spark):
    rnd = random.Random(7)
    junk = [_prose(rnd, 150).replace(" ", "*** ") for _ in range(30)]
    rows = [(k, _prose(rnd, 150), "xa", "large", None) for k in range(120)]
    rows += [(200 + k, text, "xa", "small", None) for k, text in enumerate(junk[:20])]
    rows += [(300 + k, text, None, "other", None) for k, text in enumerate(junk[20:])]
    rows += [(400 + k, _prose(rnd, 150), None, None, None) for k in range(3)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert {k for k, stays in kept.items() if not stays} == {*range(200, 220), *range(300, 310)}
    few = judge_quality(spark.createDataFrame(rows[:5], DOCUMENT)).collect()
    assert len(few) == 5 and all(r["kept"] for r in few)
    assert judge_quality(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_languages_of_held_out_texts(corpus):
    model = fit_language_model(corpus.where("doc_id % 3 > 0"))
    rows = corpus.where("doc_id % 3 = 0 and doc_id < 500").select("lang", "text", identify_language(F.col("text"), model).alias("f")).collect()
    assert all(r["f"]["language"] == r["lang"] and r["f"]["accepted"] for r in rows)
    none = fit_language_model(corpus.limit(0))
    assert {r[0] for r in corpus.select(identify_language(F.col("text"), none)["language"]).collect()} == {"und"}


def test_texts_of_other_languages_are_rejected(spark):
    rnd = random.Random(12)
    learned = {"xa": "ka lo mi ten sur va po ri den al", "xb": "schu ber ge wen tz ung ein ach"}
    rows = [(k, _prose(rnd, rnd.randint(20, 200), learned[name]), name) for k in range(300) for name in [("xa", "xb")[k % 2]]]
    near = "ka lo mi fro gni spe dul bho cri wex"  # shares a third of its syllables with xa
    rows.append((999, _prose(rnd, 80, near), "xa"))  # a wrong label
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    sizes = (10, 20, 50, 150, 1000)
    texts = [(name, _prose(rnd, n, syllables)) for name, syllables in [*learned.items(), ("near", near)] for n in sizes for _ in range(20)]
    found = spark.createDataFrame(texts, "lang string, text string").select("lang", identify_language(F.col("text"), model).alias("f")).collect()
    right = [r["f"]["accepted"] and r["f"]["language"] == r["lang"] for r in found if r["lang"] != "near"]
    assert np.mean(right) >= 0.98
    assert np.mean([r["f"]["accepted"] for r in found if r["lang"] == "near"]) <= 0.02


def test_toxic_words_are_learnt(spark):
    rnd = random.Random(3)
    texts = [(k, _prose(rnd, 80) + (f" you {rnd.choice(['grubbel', 'snorkwit'])} there" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(labelled.where("doc_id < 300"))
    scored = labelled.where("doc_id >= 300").select("toxic", toxicity_score(F.col("text"), model).alias("p")).collect()
    assert all((r["p"] >= 0.7) == bool(r["toxic"]) for r in scored)
    assert 0 <= spark.createDataFrame([(None,)], "t string").select(toxicity_score(F.col("t"), model)).first()[0] < 0.7
    assert fit_toxicity_model(labelled.limit(0)).bias < 0


def test_mix_meets_its_targets(corpus):
    rows = mix_sources(corpus, slice_rows=50).collect()
    assert len(rows) == corpus.count() and max(r["copies"] for r in rows) <= 2
    taken, target, largest = Counter(), {}, defaultdict(int)
    for r in rows:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for source, words in target.items():
        assert abs(taken[source] - words) <= largest[source], source
    assert mix_sources(corpus.limit(0)).count() == 0


def test_best_two_fit_places_every_piece_once():
    rnd = random.Random(6)
    lengths = [rnd.randint(1, 100) for _ in range(3000)]
    sequence, offset = best_two_fit(lengths, 100)
    used = defaultdict(list)
    for n, s, o in zip(lengths, sequence, offset, strict=True):
        used[s].append((o, o + n))
    for parts in used.values():
        parts.sort()
        assert parts[0][0] == 0 and parts[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(parts, parts[1:], strict=False))
    assert len(used) <= 1.01 * sum(lengths) / 100 + 1


def test_packed_ids_are_those_of_the_tokenizer(spark, corpus):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    special = ["<|endoftext|>", "One.<|endoftext|>Two <|ENDOFTEXT|> <|startoftext|><|endoftext|>", "a <|endoftext| > b"]
    texts = corpus.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(special, 900)), "doc_id long, text string"))
    got = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in pack_documents(texts, path, length=64).collect()}
    wanted = {}
    for doc, text in texts.collect():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 64):
            part = ids[k : k + 64]
            wanted[doc, k // 64] = (k, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert got == wanted
    with pytest.raises(ValueError, match="lower-case"):
        TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_western_texts_are_encoded_together_by_the_model_alone(monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rnd = random.Random(5)
    parts = ["été", "ÜBER", "naïve", "O'Neil's", "we'LL", "it's", "(x-2)", "1,024", "a.b,c...", "'tis", "$$$", "ñandú<|endoftext|>", "ÆØß'd", "é,"]
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " ", "\n"]) for _ in range(rnd.randint(0, 12))) for _ in range(2000)]
    wanted = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    encoder = TextEncoder(path)
    lookups = []
    monkeypatch.setattr(packing, "hash_words", lambda *args: lookups.append(1) or hash_words(*args))
    monkeypatch.setattr(encoder, "tokenizer", None)
    assert list(encoder.encode(texts)) == wanted
    assert len(lookups) <= 1 + sum(map(len, texts)) // 50_000


# The credentials below are made up for the tests.
SECRET = "token = 'q7Zp0Lm4Xk9Tr2Vb8Nc5'"


def test_secret_patterns_and_tags(spark):
    rnd = random.Random(9)

    def code(n):
        return "".join(rnd.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n - 4)) + "7a9Z"

    rows = [(k, f"{_prose(rnd, 20)} {'secret: ' + code(28) if k % 2 else 'order 2024-11-0' + str(k % 9)} {_prose(rnd, 9)}") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = fit_secret_tagger(docs)
    bare = f"the value {code(28)} was sent on 2024-11-05"
    base, spans = find_secrets(bare, tagger)
    assert base == [] and [bare[a:b] for a, _, b in spans] == [bare.split()[2]]
    odd = spark.createDataFrame([(t,) for t in [*ODD, f"é {SECRET}."]], "text string")
    found = odd.select("text", secret_spans(F.col("text"), tagger)["base"].alias("b"), without_secrets(F.col("text"), tagger).alias("c")).collect()
    assert [(x["kind"], x["start"], x["end"]) for x in found[-1]["b"]] == [("assign", 2, 2 + len(SECRET) - 1)]
    assert found[-1]["c"] == "é [SECRET]'." and [r["c"] for r in found[:-1]] == ODD
    assert isinstance(fit_secret_tagger(docs.limit(0)), SecretTagger)


def test_rare_secrets_are_learnt(spark):
    rnd = random.Random(4)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    codes = ["".join(rnd.choices(letters, k=24)) + "7a9Z" for _ in range(41)]
    rows = [(k, f"{_prose(rnd, 12)} order 2024-11-0{k % 9} {_prose(rnd, 5)}") for k in range(8000)]
    rows += [(9000 + k, f"{_prose(rnd, 12)} secret: {code}") for k, code in enumerate(codes[1:])]
    tagger = fit_secret_tagger(spark.createDataFrame(rows, "doc_id long, text string"), max_documents=100)
    bare = f"the value {codes[0]} was sent"
    assert [bare[a:b] for a, _, b in find_secrets(bare, tagger)[1]] == [codes[0]]


def test_any_token_can_be_a_secret(spark):
    """The field learns from keys of digits and letters, and finds other kinds by what is around them."""
    rnd = random.Random(6)
    rows = [(k, f"{_prose(rnd, 30)} token = \"{rnd.getrandbits(160):040x}\" {_prose(rnd, 9)}") for k in range(300)]
    rows += [(1000 + k, f"{_prose(rnd, 30)}, order 2024-11-0{k % 9}. {_prose(rnd, 9).title()}!") for k in range(600)]
    tagger = fit_secret_tagger(spark.createDataFrame(rows, "doc_id long, text string"))
    made_up = {  # credentials invented for this test
        "kalo mi password: Tr0ub4dor&3 today": ["Tr0ub4dor&3"],
        "ten sur passphrase = correcthorsebatterystaple. Va po": ["correcthorsebatterystaple"],
        "ten sur credential: qwhzkrtpvmxbnlsd va": ["qwhzkrtpvmxbnlsd"],
        "The password: please ask the admin.": [],
        "the token was lost on 2024-11-05": [],
    }
    assert {t: [t[a:b] for a, _, b in find_secrets(t, tagger)[1]] for t in made_up} == made_up
    assert [t for _, t in rows[300:] if find_secrets(t, tagger)[1]] == []
    # Cutting the chain where tokens are surely outside gives the tags of the whole chain.
    for text in [*made_up, *[t for _, t in rows[::20]]]:
        words, marks = tokens(text)
        starts = token_starts(words, marks)
        tags = tagger.tags(tagger.scores(text, words, marks))
        begins = [int(starts[k]) for k, tag in enumerate(tags) if tag == 1]
        assert [a for a, _ in tagger.spans(text)] == begins


def test_neighbours_are_found(spark):
    random_vectors = np.random.default_rng(1).normal(size=(1500, 24))
    random_vectors[700:760] = random_vectors[3]  # equal vectors
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] + [1.0] * 23)]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(random_vectors)] + odd, "vec_id long, embedding array<double>")
    rows = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), block_vectors=400).collect()
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        got[r["query_id"]].append(r["vec_id"])
    unit = random_vectors / np.linalg.norm(random_vectors, axis=1)[:, None]
    hits = []
    for q in range(0, 1500, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -9
        best = np.lexsort((np.arange(1500), -near))[:5]
        hits.append(len(set(best.tolist()) & set(got[q])) / 5)
    assert len(got) == 30 and np.mean(hits) >= 0.9
    assert got[700] == [3, 701, 702, 703, 704]
    few = vectors.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6 and nearest_neighbours(few.limit(0), few).count() == 0


def test_language_is_found_once_for_each_text(corpus, capsys):
    found = corpus.withColumn("found", identify_language(F.col("text"), fit_language_model(corpus)))
    found.where("found.accepted").select("doc_id", "found.language").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
