"""Language identification that labels the spans of mixed-language text.

Each word gets a score for every language from the three-letter sequences in it, as
frequent as they are in labelled documents. The script of its letters first narrows the
languages that come into question. The Viterbi algorithm then finds the labelling of all
words with the best total, where every change of language costs a penalty, so a span
needs the evidence of several words. A document's language is the one with most letters.

The scores are learned from a bounded sample of labelled documents
(``SAMPLE_PER_LANGUAGE``); whole texts are labelled.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import SPACE

UNKNOWN = "und"

# Labelled documents that the scores are learned from, per language, and sequences kept.
SAMPLE_PER_LANGUAGE = 2000
KEPT_SEQUENCES = 200_000

SWITCH_PENALTY = 12.0
SMOOTHING = 0.1

# A language comes into question for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
OTHER_SCRIPT = -60.0

REMEMBERED_WORDS = 500_000

# First code point of each range of letters, in order; letters between named ranges share a nameless script.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, ""), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, ""), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""), (0x3040, "Kana"),
    (0x3100, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""), (0xF900, "Han"), (0xFB00, ""),
]
_STARTS = [start for start, _ in SCRIPTS]


def script_of(letter: str) -> str:
    return SCRIPTS[bisect.bisect_right(_STARTS, ord(letter)) - 1][1]


@dataclass
class LanguageModel:
    """Scores of letter sequences by language, and the languages written in each script."""

    languages: list[str]
    scores: dict[str, np.ndarray]
    unseen: np.ndarray
    scripts: dict[str, np.ndarray] = field(default_factory=dict)

    def word(self, word: str) -> tuple[np.ndarray, int]:
        """The word's score in each language, best 0, and its number of letters."""
        letters = "".join(filter(str.isalpha, word.lower()))
        total = np.zeros(len(self.languages), np.float32)
        if not letters:
            return total, 0
        padded = f" {letters} "
        for i in range(len(letters)):
            total += self.scores.get(padded[i : i + 3], self.unseen)
        allowed = self.scripts.get(script_of(letters[len(letters) // 2]))
        if allowed is not None:
            total[~allowed] += OTHER_SCRIPT
        return total - total.max(), len(letters)


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from about ``sample_per_language`` documents of each language, chosen by a hash of the id.

    Rows without text or language are left out.
    """
    rows = labelled.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
        F.xxhash64(F.col(id_col)).alias("draw"),
    ).where("lang is not null and text is not null")
    share = {r["lang"]: sample_per_language / r["count"] for r in labelled.groupBy(F.col(lang_col).cast("string").alias("lang")).count().collect() if r["lang"] is not None}
    if not share:
        return LanguageModel([], {}, np.zeros(0, np.float32))
    drawn = F.lit(False)
    for lang, part in share.items():
        drawn |= (F.col("lang") == lang) & (F.shiftrightunsigned("draw", 1) <= F.lit(int(min(part, 1) * (2**63 - 1))))
    words = rows.where(drawn).select("lang", F.explode(F.split(F.lower("text"), SPACE + "+")).alias("word"))
    words = words.groupBy("lang", "word").count().withColumn("word", F.regexp_replace("word", r"\P{L}+", "")).where("word != ''")
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    places = F.sequence(F.lit(1), F.length("word"))
    grams = words.withColumn("padded", padded).select("lang", "count", F.explode(F.transform(places, lambda i: F.substring("padded", i, 3))).alias("gram"))
    counts = grams.groupBy("gram").pivot("lang", sorted(share)).agg(F.sum("count"))
    most = sum((F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in counts.columns[1:]), F.lit(0))
    found = counts.orderBy(most.desc(), "gram").limit(KEPT_SEQUENCES).collect()
    return _model(sorted(share), {r[0]: np.array([x or 0 for x in r[1:]], np.float64) for r in found})


def _model(languages: list[str], counts: dict[str, np.ndarray]) -> LanguageModel:
    zero = np.zeros(len(languages))
    total = np.log(sum(counts.values(), zero) + SMOOTHING * (len(counts) + 1))
    scores = {g: (np.log(c + SMOOTHING) - total).astype(np.float32) for g, c in counts.items()}
    by_script: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for gram, count in counts.items():
        by_script[script_of(gram[1])] += count
    every = np.maximum(sum(by_script.values(), zero), 1)
    scripts = {s: c >= SCRIPT_SHARE * every for s, c in by_script.items()}
    return LanguageModel(languages, scores, (math.log(SMOOTHING) - total).astype(np.float32), {s: a for s, a in scripts.items() if a.any()})


class _Words(dict):
    """Row of each word met so far in the tables ``scores`` and ``letters``."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1024, len(model.languages)), np.float32)
        self.letters = np.zeros(1024, np.int64)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.letters):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.letters = np.concatenate([self.letters, np.zeros_like(self.letters)])
        self.scores[row], self.letters[row] = self.model.word(word)
        self[word] = row
        return row


def best_labels(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word of many texts at once.

    ``scores`` has a row for each word, text after text. Step t handles word t of all texts
    that are as long, so the number of steps is that of the longest text alone.
    """
    if not scores.size:
        return np.zeros(len(scores), np.int16)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(lengths), scores.shape[1]), np.float64)
    for t in range(steps):
        now = value[: active[t]]
        rows = starts[: active[t]] + t
        if t:
            best = now.argmax(axis=1)[:, None]
            changed = np.take_along_axis(now, best, 1) - penalty
            came_from[rows] = np.where(now >= changed, own, best)
            np.maximum(now, changed, out=now)
        now += scores[rows]
    labels = np.zeros(len(scores), np.int16)
    at = value.argmax(axis=1).astype(np.int16)
    for t in range(steps - 1, -1, -1):
        rows = starts[: active[t]] + t
        labels[rows] = at[: active[t]]
        if t:
            at[: active[t]] = came_from[rows, at[: active[t]]]
    return labels


def label_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``docs``.

    spans lists the runs of words in one language as (lang, first_word, words), words being
    split at white space. lang_pred is the language with most letters and score its share of
    all letters. A text without letters, or null, is ``und`` with score 0 and no spans.
    """
    names = [*model.languages, UNKNOWN]
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(model)
        for whole in batches:
            for first in range(0, len(whole), 2000):
                batch = whole.slice(first, 2000)
                if len(known) > REMEMBERED_WORDS:
                    known = _Words(model)
                texts = [(t.as_py() or "").split() if model.languages else [] for t in batch.column(1)]
                lengths = np.array([len(t) for t in texts])
                rows = np.fromiter((known[w] for t in texts for w in t), np.int64, lengths.sum())
                labels, letters = best_labels(known.scores[rows], lengths, penalty), known.letters[rows]
                predicted, shares, spans, at = [], [], [], 0
                for n in lengths:
                    own, weight = labels[at : at + n], letters[at : at + n]
                    at += n
                    by_label = np.bincount(own, weight, len(names))
                    top, total = int(by_label.argmax()), by_label.sum()
                    predicted.append(names[top] if total else UNKNOWN)
                    shares.append(by_label[top] / total if total else 0.0)
                    cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), n] if total else []
                    spans.append([(names[own[a]], a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(predicted, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, pa.list_(span))],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang string, first_word int, words int>>"
    )
