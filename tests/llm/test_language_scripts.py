"""Languages of texts that also hold long runs of other scripts.  Both languages are made up from syllables."""

from __future__ import annotations

import os
import random

import pytest

from sensorwatch.llm import language

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "te"], "bb": ["sch", "en", "ung", "ber", "lo"]}
RUNS = ["ก" * 48, "กขคงจฉชซ" * 9, "漢字仮名交" * 30, "ሀሁሂ" * 16, "𐌀𐌁" * 24]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_unseen_scripts_change_no_prediction(spark):
    rng = random.Random(12)
    text = lambda lang: " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(60) for lang in ["aa", "bb"][i % 2 : i % 2 + 1]]
    mixed = [(1000 + i, f"{run} {text(lang)} {run}", None) for i, run in enumerate(RUNS * 2) for lang in ["aa", "bb"][i % 2 : i % 2 + 1]]
    alone = [(2000 + i, run, None) for i, run in enumerate(RUNS)]
    docs = spark.createDataFrame(rows + mixed + alone, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].lang_pred == ["aa", "bb"][i % 2] for i, *_ in rows + mixed)
    assert all(got[i].score == pytest.approx(0.5) for i, *_ in alone)
