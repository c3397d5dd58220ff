"""Importance draws, exact copies and prefix tries, compared with plain versions.

All texts, ids and conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorwatch.llm import exact_copies, importance, prefix_trie

SPACES = re.compile(r"[\x20\x09-\x0D]+")
#: Columns whose names the operators also use inside.
CLASHING = ("row", "recipe", "words", "rank", "place", "score", "segment", "kept_id")


def made_texts(n):
    rng = random.Random(11)
    parts = ["ka", "Lo", "mi", "ÑU", "é1", "mi-ka", "a b", "\x1c", "😀", "_", "7"]
    texts = [rng.choice(["", " ", "\n"]) + rng.choice([" ", "\n", "\t \r"]).join(rng.choices(parts, k=rng.choice([0, 1, 25, 400]))) for _ in range(n)]
    copies = [SPACES.sub("  \n", t) for t in rng.choices(texts, k=n)]
    return [*texts, *copies, None, "", "x" * 30_000, "x" * 30_000, "x" * 30_001]


@pytest.fixture(scope="module")
def texts():
    return made_texts(300)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in CLASHING}).repartition(5)


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def plain_draw(texts, target):
    own = {i: plain_features(t) for i, t in texts.items()}
    s, t = (Counter(b for _, buckets in x for b in buckets) for x in (own.values(), map(plain_features, target)))
    big_s, big_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000))))
    found = {}
    for i, (_, buckets) in own.items():
        weight = sum(map(gain, buckets)) // max(1, len(buckets))
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        found[i] = len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((i for i, (n, _) in own.items() if n >= 20), key=lambda i: (-found[i][2], i))
    ranks = {i: r for r, i in enumerate(able[: 25 * len(able) // 100], 1)}
    return {(i, *f, ranks.get(i)) for i, f in found.items()}


def test_draw_matches_a_plain_one(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(importance, "SAMPLES", 3)  # so that these few rows fill many segments
    monkeypatch.setattr(importance, "STRETCH", 50)
    target = spark.createDataFrame([("mi mi ka",), (None,), ("é1 LO é1",)], "text string")
    want = plain_draw({i * 3 - 50: t for i, t in enumerate(texts)}, ["mi mi ka", None, "é1 LO é1"])
    got = [tuple(r) for r in importance.importance_draw(docs, target).collect()]
    assert len(got) == len(want) and set(got) == want
    drawn = importance.resample(docs, target)
    assert set(drawn.columns) == set(docs.columns) and {r.doc_id for r in drawn.collect()} == {w[0] for w in want if w[4]}


def test_draw_of_odd_rows(spark, docs):
    nothing = docs.where("false")
    assert importance.importance_draw(nothing, nothing).count() == 0
    rows = [(None, "a " * 40)] + [(5, "b " * 40)] * 8
    got = importance.importance_draw(spark.createDataFrame(rows, "doc_id long, text string"), nothing, percent=50).collect()
    assert sorted(r.rank or 0 for r in got) == [0] * 5 + [1, 2, 3, 4]
    assert [r.score for r in got if r.doc_id is None] == [None]


def weak_identifier(chunk, seed):
    """Shared by very many chunks until the third seed."""
    return F.when(F.lit(seed) < 2, F.unhex(F.substring(F.md5(chunk), 1, 2))).otherwise(exact_copies.identifier(chunk, seed))


@pytest.mark.parametrize("identify", [exact_copies.identifier, weak_identifier])
def test_copies_are_the_equal_texts(docs, texts, identify):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[SPACES.sub(" ", t or "")].append(i * 3 - 50)
    want = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = [tuple(r) for r in exact_copies.exact_copies(docs, identify).collect()]
    assert len(got) == len(texts) and set(got) == want


def test_copies_of_odd_rows(spark, docs):
    assert exact_copies.exact_copies(docs.where("false")).count() == 0
    rows = [(None, "a b"), (4, "a  b"), (4, "a b"), (4, "c"), (3, "c"), (None, "d"), (None, "d")]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_copies.exact_copies(odd).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got if r.kept) == Counter({(4, 4, 3): 1, (3, 3, 2): 1, (None, None, 2): 1})
    left = exact_copies.drop_exact_copies(odd)
    assert {tuple(r) for r in left.collect()} == {(4, "a  b"), (4, "a b"), (3, "c"), (None, "d")}
    assert exact_copies.drop_exact_copies(docs).columns == docs.columns


def test_a_chunk_boundary_follows_the_words(spark):
    """An insertion at the start changes the first chunk only, and chunks join to the whole text."""
    words = " ".join(str(n) for n in range(3000))
    docs = spark.createDataFrame([(words,), ("one more " + words,), ("y" * 20_000,)], "text string")
    first, second, third = (r[0] for r in docs.select(exact_copies.chunks(exact_copies.words(F.col("text")))).collect())
    assert len(first) > 10 and first[1:] == second[1:] and "".join(first) == words
    assert [len(c) for c in third] == [8192, 8192, 3616]


def test_slots_are_minimal_perfect_and_verified():
    digests = np.random.default_rng(5).integers(-(1 << 62), 1 << 62, (5000, 2))
    digests[:2000, 0] = 77  # half of the digest alone does not tell these apart
    slots = prefix_trie.PrefixSlots(digests[:4000])
    assert sorted(slots.find(digests[:4000])) == list(range(4000))
    assert set(slots.find(digests[4000:])) == {-1}
    with pytest.raises(ValueError, match="one digest"):
        prefix_trie.PrefixSlots(digests[[0, 0]])


def plain_trie(talks):
    members = defaultdict(list)
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    below = {n: [m for m in members if m[: len(n)] == n] for n in members}
    children = Counter(n[:-1] for n in members if n)
    saved = {n: (len(m) - 1) * len(n[-1][1].encode()) if n else 0 for n, m in members.items()}
    ends = {n: ",".join(str(i) for i in sorted(m) if len(talks[i]) == len(n)) for n, m in members.items()}
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], sum(not children[b] for b in below[n]), sum(saved[b] for b in below[n]), hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    }


def test_trie_matches_a_plain_one(spark):
    rng = random.Random(6)
    said = [(r, t) for r in ("user", "assistant") for t in ("", "hello", "¿qué?", "use")]
    talks = {i * 2000 - 9: tuple(rng.choice(said[:3] if d < 4 else said) for d in range(rng.choice([0, 1, 5, 9]))) for i in range(250)}
    talks |= {i: (said[1],) * 6 for i in range(1, 9000, 90)} | {3: (said[2],) * 300}
    rows = spark.createDataFrame(list(talks.items()), "conv_id long, turns array<struct<role: string, text: string>>").withColumns({"depth": F.lit(1), "steps": F.lit("s")})
    got = [tuple(r) for r in prefix_trie.prefix_trie(rows).collect()]
    want = plain_trie(talks)
    assert len(got) == len(want) and set(got) == want


def test_trie_of_odd_rows(spark):
    rows = [(1, None, "u", "b"), (1, 0, None, None), (1, 0, None, None), (2, 5, "u", "b"), (None, 1, "u", "b"), (2, 7, "", "")]
    talks = prefix_trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in talks.collect()} == {1: [("u", "b"), ("", ""), ("", "")], 2: [("u", "b"), ("", "")]}
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in prefix_trie.prefix_trie(talks).collect()}
    assert got == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (2, 0), (1, 3): (1, 0)}
    alone = spark.createDataFrame([(7, None)], "conv_id long, turns array<struct<role: string, text: string>>")
    assert [r.n_leaves for r in prefix_trie.prefix_trie(alone).collect()] == [1]
    assert prefix_trie.prefix_trie(talks.where("false")).count() == 0
