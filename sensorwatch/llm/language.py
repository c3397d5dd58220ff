"""Language identification by pieces of words, over all ways to cut a word.

Every language gets its own probabilities for the pieces of one fixed public
vocabulary.  The likelihood of a word is the sum over all its segmentations
into pieces, found with the forward algorithm; the probabilities are fitted by
expectation-maximisation over the same lattice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.frames import saved
from sensorwatch.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_PIECE = 12
#: Longer runs of letters are scored in parts of this many letters.
LONGEST_WORD = 48
REMEMBERED_WORDS = 700_000
#: Chances are kept times this for each letter of a piece.  All segmentations of a word share the factor, so results
#: stay, but the product over a long word of rare letters does not vanish.
PER_LETTER = 1000.0
#: No piece is less likely than this in any language.
LEAST_CHANCE = 1e-9
#: Texts are split into words in batches of so many characters.
BATCH_CHARS = 1 << 22
ABSENT, UNKNOWN_LETTER = 0, 1


@lru_cache(maxsize=2)
def vocabulary(path: str) -> dict[str, int]:
    """Number of each lower-case letters-only piece of a sentencepiece file, from 2."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size()))
    letters = sorted({p for p in pieces if len(p) <= LONGEST_PIECE and LETTERS.fullmatch(p)})
    return {p: i for i, p in enumerate(letters, 2)}


def kept_chances(seen: np.ndarray, pieces: dict[str, int]) -> np.ndarray:
    """Chances (pieces x languages) from how often each piece was seen, times PER_LETTER for each letter.

    Letters outside the vocabulary, and pieces that no language has, are equally
    likely in all, so an unknown script says nothing about the language.
    """
    chance = np.maximum(seen / seen.sum(axis=0), LEAST_CHANCE)
    shared = (seen == seen.min()).all(axis=1)
    shared[UNKNOWN_LETTER] = True
    chance[shared] = chance[shared].min()
    chance[ABSENT] = 0
    return chance * PER_LETTER ** np.array([0, 1, *map(len, pieces)])[:, None]


def lattice(words: list[str], pieces: dict[str, int]) -> dict[tuple[int, int], np.ndarray]:
    """For words of one length, the piece number of each word's letters i to j."""
    out = {}
    for i in range(len(words[0])):
        for j in range(i + 1, min(len(words[0]), i + LONGEST_PIECE) + 1):
            other = UNKNOWN_LETTER if j == i + 1 else ABSENT
            out[i, j] = np.fromiter((pieces.get(w[i:j], other) for w in words), np.int32, len(words))
    return out


def by_length(words: Iterable[str]) -> dict[int, list[int]]:
    """Positions of the words of each length."""
    out: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        out.setdefault(len(w), []).append(i)
    return out


def forward(edges: dict[tuple[int, int], np.ndarray], length: int, chance: np.ndarray) -> list[np.ndarray]:
    """At each position, the summed probability of all segmentations up to it."""
    at: list = [1.0] + [0.0] * length
    for i, j in sorted(edges, key=lambda e: e[1]):
        at[j] = at[j] + at[i] * chance[edges[i, j]]
    return at


def word_scores(words: list[str], pieces: dict[str, int], chance: np.ndarray) -> np.ndarray:
    """Log likelihood of each word in each language (words x languages), but for what is equal in all."""
    out = np.empty((len(words), chance.shape[1]))
    for length, rows in by_length(words).items():
        out[rows] = np.log(forward(lattice([words[r] for r in rows], pieces), length, chance)[length])
    return out


def expected_pieces(words: list[str], langs: np.ndarray, counts: np.ndarray, pieces: dict[str, int], chance: np.ndarray) -> np.ndarray:
    """How often each piece is expected in each language's words (pieces x languages)."""
    total = np.zeros(chance.size)
    for length, rows in by_length(words).items():
        edges = {e: ids * chance.shape[1] + langs[rows] for e, ids in lattice([words[r] for r in rows], pieces).items()}
        flat = chance.ravel()
        ahead = forward(edges, length, flat)
        behind: list = [0.0] * length + [1.0]
        for i, j in sorted(edges, reverse=True):
            behind[i] = behind[i] + flat[edges[i, j]] * behind[j]
        for (i, j), ids in edges.items():
            total += np.bincount(ids, counts[rows] * ahead[i] * flat[ids] * behind[j] / ahead[length], len(total))
    return total.reshape(chance.shape)


@dataclass
class LanguageModel:
    languages: list[str]
    vocabulary_path: str
    chance: np.ndarray  #: pieces x languages, as from ``kept_chances``


def fit_languages(labelled: DataFrame, vocabulary_path: str, train_docs: int = 625, rounds: int = 2) -> LanguageModel:
    """Piece probabilities of every language of ``labelled`` (``doc_id, text, lang``).

    Learns from about ``train_docs`` documents of each language, or all that it
    has, picked by a hash of their id.
    """
    labelled = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = vocabulary(vocabulary_path)
    if not languages:
        return LanguageModel(languages, vocabulary_path, np.empty((len(pieces) + 2, 0)))
    chance = kept_chances(np.ones((len(pieces) + 2, len(languages))), pieces)
    number = F.array_position(F.lit(languages), F.col("lang")) - 1
    limits = F.lit([int((1 << 40) * min(1.0, train_docs / sizes[lang])) for lang in languages])
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.get(limits, number))
    words = saved(
        picked.select(number.cast("int").alias("lang"), F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .where(F.length("word") <= LONGEST_WORD)
        .groupBy("word", "lang")
        .count(),
        "language-words",
    )
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], chance: np.ndarray = chance) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(chance)
            for b in batches:
                total += expected_pieces(b["word"].to_pylist(), b["lang"].to_numpy(), b["count"].to_numpy().astype(float), vocabulary(vocabulary_path), chance)
            piece, lang = np.nonzero(total > 1e-6)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], ["piece", "lang", "n"])

        sums = words.mapInArrow(expect, "piece bigint, lang bigint, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        seen = np.full_like(chance, 0.01)
        for piece, lang, n in sums.collect():  # the vocabulary's pieces at most
            seen[piece, lang] += n
        chance = kept_chances(seen, pieces)
    return LanguageModel(languages, vocabulary_path, chance)


_scored: dict[bytes, tuple[dict[str, int], np.ndarray]] = {}


def text_scores(texts: pa.Array, model: LanguageModel, name: bytes) -> np.ndarray:
    """Log likelihood of each text in each language; words are scored once and remembered."""
    if name not in _scored:
        _scored.clear()
        _scored[name] = {}, np.empty((REMEMBERED_WORDS, len(model.languages)))
    known, table = _scored[name]
    pieces = vocabulary(model.vocabulary_path)
    out = np.zeros((len(texts), len(model.languages)))

    def flush(batch: list[tuple[int, list[str]]]) -> None:
        distinct = {w for _, words in batch for w in words}
        new = [w for w in distinct if w not in known]
        if len(known) + len(new) > len(table):
            known.clear()
            new = list(distinct)
        table[len(known) : len(known) + len(new)] = word_scores(new, pieces, model.chance)
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        for row, words in batch:
            out[row] += table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)

    batch, held = [], 0
    for row, text in enumerate(t.as_py() or "" for t in texts):
        for start in range(0, len(text), BATCH_CHARS):
            words = LETTERS.findall(text[start : start + BATCH_CHARS].lower())
            if words and len(max(words, key=len)) > LONGEST_WORD:
                words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
            batch.append((row, words))
            held += len(words)
            if held > 200_000:
                flush(batch)
                batch, held = [], 0
    flush(batch)
    return out


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred, score``: the likeliest language and its posterior probability.

    ``und`` with score 0 for a null text, one without letters, and a model without languages.
    """
    name = str(hash((tuple(model.languages), model.chance.tobytes()))).encode()

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = text_scores(texts, model, name)
        best = scores.argmax(axis=1)
        score = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array([model.languages[i] for i in best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def identify_languages(docs: DataFrame, vocabulary_path: str, train_docs: int = 625) -> DataFrame:
    """Language of each document: ``doc_id, held_out, lang_pred, score``.

    Learns from the labelled documents (``lang`` not null) outside the held-out
    quarter, the ids whose crc32 leaves 2 on division by 4.  One row per input
    row; a null id is not held out and not learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.select("doc_id", "text", "lang").where(~held_out), vocabulary_path, train_docs)
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the ``documents`` table, to route texts and audit the given labels."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return identify_languages(read_table(spark, folder, "documents"), path)
