"""Operators compared with plain versions of the same question.

All texts are made up from random syllables for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorwatch.llm import line_rules, mixing, near_texts, near_vectors, packing, personal_data, token_counts, tokens
from sensorwatch.llm.components import connected_components
from tests.conftest import folder_for

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def text(rng, words):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ru", "te", "sho"], k=rng.randint(1, 4))) for _ in range(words))


@needs_tokenizers
def test_units_give_the_tokens_of_whole_texts(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    parts = [*" \n\t\x1c\x85\xa0'sabÀé1٣$#́ΣA", "<|endoftext|>", "<|ENDOFTEXT|>", " the", "'re", *".:İH\u0331"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).collect()}
    assert all(counts[i] == len(plain.encode(t, add_special_tokens=False).ids) for i, t in rows)
    plain = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    for p in packing.pack_documents(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), window=16).collect():
        ids = [*plain.encode(rows[p.doc_id][1], add_special_tokens=False).ids, 1]
        assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())


@needs_tokenizers
def test_units_are_known_after_others_were_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_UNITS", 4)
    encoder = tokens.UnitEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"), packing.id_bytes)
    for parts in ([["one", "two", "one"], ["three"]], [["one"], ["four", "five"]], []):
        known = encoder.learn(parts)
        for unit in {u for part in parts for u in part}:
            assert known[unit] == np.array(encoder.tokenizer.encode(unit, add_special_tokens=False).ids, "<u4").tobytes()


@needs_tokenizers
def test_many_words_are_encoded_as_one_text(monkeypatch):
    encoder = tokens.UnitEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"), packing.id_bytes, words=True)
    texts = []
    encode = encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda part: encode(texts.extend(part) or part))
    rng = random.Random(5)
    units = [*{"".join(rng.choices("aéΣ'1.,\u0301", k=6)) for _ in range(2000)}, "don't", "<|endoftext|>", tokens.DIVIDER, f"a{tokens.DIVIDER}b"]
    known = encoder.learn([units])
    assert len(texts) < len(units) / 10
    for unit in units:
        assert known[unit] == np.array(encoder.tokenizer.encode(unit, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_plan_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 2048, 50_000)
    plan = packing.plan_sequences(np.bincount(lengths, minlength=2049))
    rank = np.zeros(2049, int)
    own = np.array([(rank.__setitem__(n, rank[n] + 1), rank[n] - 1)[1] for n in lengths])
    sequence, offset = plan.place(lengths, own)
    total = np.bincount(sequence, lengths)
    assert total.max() <= 2048 and lengths.sum() / (2048 * len(total)) > 0.98
    order = np.lexsort([offset, sequence])
    ends = (offset + lengths)[order]
    assert all(offset[order][1:][sequence[order][1:] == sequence[order][:-1]] == ends[:-1][sequence[order][1:] == sequence[order][:-1]])


def test_near_texts_match_all_pairs(spark):
    rng = random.Random(4)
    bases = [text(rng, rng.choice([3, 30, 120])) for _ in range(40)]
    rows = []
    for i in range(900):  # most are edited copies of the first text, more than a node holds
        words = bases[2 if i % 3 else i % 40].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "edited%d" % rng.randint(0, 5)
        rows.append((i, " ".join(words)))
    sets = [frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) for w in (t.split() for _, t in rows)]
    roots = list(range(len(rows)))
    linked = np.array([[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets])
    for _ in range(len(rows)):
        new = [min(roots[j] for j in np.flatnonzero(row)) for row in linked]
        if new == roots:
            break
        roots = new
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts.near_text_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, roots, strict=True))}


def test_places_of_many_matches(spark):
    texts = ["é ".join(str(i * 37) for i in range(n)) for n in (0, 1, 127, 128, 129, 700)] + ["no number"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_data.find_spans(F.col("text"), "[0-9]+").alias("spans")).collect()
    assert {r.text: [(s.start, s.end, s.found) for s in r.spans] for r in got} == {t: [(*m.span(), m[0]) for m in re.finditer("[0-9]+", t)] for t in texts}


def test_texts_that_share_an_id_keep_their_own_links(spark):
    a, b, c = ("%s one two three four five six seven" % w for w in "abc")
    rows = [(5, a), (5, b), (2, a), (1, b), (9, c)]
    got = near_texts.near_text_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 2), (5, 1), (5, 2), (9, 9)]


def test_copies_linked_only_with_their_original_are_found(spark):
    rng = random.Random(8)
    base = ["w%d" % rng.randrange(10**9) for _ in range(8 * 17 * 5)]
    rows = [(3000, " ".join(base))]
    for i in range(17**3):  # edits on parabolas: two copies share at most 2 of 8 places, and so under 85 percent
        words = list(base)
        for x in range(8):
            words[5 * (17 * x + (i % 17 + i // 17 % 17 * x + i // 289 * x * x) % 17)] = f"edit{i}x{x}"
        rows.append((i + (i >= 3000), " ".join(words)))
    got = near_texts.near_text_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert got.where("component_id = 0").count() == len(rows)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_close_vectors_share_a_bucket():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(2000, 48))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    away = rng.normal(size=a.shape)
    away -= (away * a).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    met = near_vectors.buckets(a)[:, :, :, None] == near_vectors.buckets(b)[:, :, None, :]
    assert met.any(axis=(1, 2, 3)).mean() > 0.99


def test_exact_personal_data_matches_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(p) < 256 for p in found.split(".")) if kind == "ip" else None, "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(5)
    parts = [*"1204. -+()@aZ_%\né😀", "55", ".com", "4111 1111 1111 1111", "+1 (743) 555-3824", "10.0.0.1", "a.b@c.d"]  # made-up numbers
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(4000)] + [(4000, "1" * 100_000), (4001, "1 2-" * 5000)]
    got = {r.doc_id: r for r in personal_data.report_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, t in rows[:4000]:
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, t) if valid(k, m[0])]
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (t, want, got[i])
        assert set(want) <= set(got[i].spans.split(",")) | {""}


def test_national_phone_numbers_are_found_and_dates_are_not(spark):
    rng = random.Random(12)  # all numbers are made up
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    forms = [lambda: "+1 " + phone(), phone, lambda: f"20{rng.randint(10, 30)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)} 12"]
    rows = [(i, f"{text(rng, 3)} {forms[i % 3]()} {text(rng, 3)}") for i in range(1500)]
    found = {r.doc_id: r.spans for r in personal_data.report_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum("phone" in found[i] for i in range(1, 1500, 3)) > 490
    assert sum(found[i] != "" for i in range(2, 1500, 3)) < 10


def test_redaction_replaces_finds(spark):
    docs = spark.createDataFrame([(1, "é write a.b@c.example or +1 (743) 555-3824!", 0)], "doc_id long, text string, n_chars int")
    assert personal_data.redact(docs).first() == (1, "é write [EMAIL] or [PHONE]!", 27)


def test_budgets_go_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "x", "4", 50)], "domain string, language string, source string, tokens long")
    plan = {r.source: r.budget for r in mixing.source_budgets(supply, {"domain": {"a": 1, "b": 3}}, F.lit(400), 1).collect()}
    assert plan == pytest.approx({"1": 10, "2": 165, "3": 175, "4": 50})  # b can use only 50 of its 300


def test_mixed_sources_meet_their_budgets(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word"), F.lit(10)).alias("text"), F.lit("en").alias("lang"), F.when(F.col("id") < 500, "small").otherwise("src0").alias("source"))
    drawn = {r.source: r["count"] for r in mixing.mix_corpus(docs).groupBy("source").count().collect()}
    assert drawn["small"] == 2000 and abs(drawn["src0"] - 2000) <= 2  # the small one is used up after four epochs


def test_repeated_words_match_marked_windows():
    rng = random.Random(6)
    for _ in range(500):
        words = rng.choices("abc", k=rng.randint(0, 40))
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        marked = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        assert line_rules.repeated_words(words) == len(marked)


def test_lines_of_many_texts_are_removed(spark):
    rng = random.Random(7)
    notice = "all rights reserved by the owner of this page"
    rows = [(i, text(rng, 40) + "\n" + notice if i < 60 else notice + "\n" + text(rng, 3), "h") for i in range(80)] + [(100 + i, "same " + bases, "h") for i, bases in enumerate([text(rng, 30)] * 50)]
    got = {r.doc_id: r for r in line_rules.filter_by_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept and got[i].removed_words == 9 for i in range(60))
    assert not any(got[i].kept for i in range(60, 80))
    assert all(got[i].kept for i in range(100, 150))  # copies of one text are one text


def test_line_limit_does_not_grow_with_the_host(spark):
    rng = random.Random(9)
    rows = [(i, text(rng, 12) + ("\nsubscribe to our letter" if i < 25 else ""), "h") for i in range(4000)]
    got = line_rules.filter_by_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in got.where("removed_words = 4").collect()} == set(range(25))


@needs_tokenizers
def test_rare_languages_are_learned(spark):
    from sensorwatch.llm.language import identify_languages

    rng = random.Random(10)
    words = {"aa": ["the", "and", "with", "house"], "bb": ["und", "nicht", "der", "haus"], "cc": ["les", "avec", "dans", "maison"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(6000) for lang in ["bb" if i % 1000 == 1 else "cc" if i % 1000 == 3 else "aa"]]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), os.path.join(TOKENIZERS, "piece_bpe_32k.model"), train_docs=20)
    assert {r.doc_id: r.lang_pred for r in got.collect()} == {i: lang for i, _, lang in rows}


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    import corpus_pipeline

    words = text(random.Random(11), 204).split()
    edited = ["edited" if i in (50, 90, 130, 170) else w for i, w in enumerate(words)]  # 180 of 220 shingles shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()] == [1]


@needs_tokenizers
def test_held_out_accuracy(spark):
    from sensorwatch.llm.language import document_languages
    from sensorwatch.llm.toxicity import document_toxicity

    folder = folder_for("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count() > 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = document_toxicity(spark, folder).join(labels.withColumnRenamed("toxic", "label"), "doc_id")
    assert judged.where("toxic = (label = 1)").count() > 0.95 * judged.count()
