"""Scoring documents by how much better a target model predicts them than a background model.

Both are word-pair models that back off to single words: the probability of a word after
another mixes how often it followed there with how often it occurs at all. One model
counts the target documents, the other everything. They share one vocabulary and are
matched: the background counts are thinned to the target's number of words, as if so many
words had been drawn from all documents, so neither model knows more rare words and pairs
by its size alone. A document's score is the mean difference of the two losses per word;
the lower, the more it resembles the target.

The counts of words and pairs grow with the corpus and are held by no single task. Blocks
of documents count what they hold and send sorted keys, cut into ranges; each range adds
up its keys over all blocks and answers every block with the totals, in the order in
which that block had sent its keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import SPACE
from linetally.operators.relational import bounded_broadcast

MARKS = b".,;:!?()\"'"

# Stands before the first and after the last word of a text; no word is empty.
EDGE = b""

# How many words' worth of belief the frequency of a word lends to its probability after another.
SMOOTHING = 20.0

# Words of a block, on average: the documents that one task scores at a time.
BLOCK_WORDS = 1_000_000

# Words for each range of keys; a range gets at most one key for each of them, and one for each pair.
RANGE_WORDS = 2_000_000


class _Numbers(dict):
    """The number of each word met so far; marks around a word don't count."""

    def __init__(self):
        super().__init__()
        self.distinct: dict[bytes, int] = {EDGE: 0}

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.distinct.setdefault(word.strip(MARKS) or word, len(self.distinct))
        return number


class Words:
    """The words of several texts, one after another, each text followed by an edge.

    ``word`` numbers them among the ``distinct`` words, ``before`` is the word (or edge)
    before each one, and ``text`` tells its text. ``pair`` numbers the pairs of neighbours
    among the distinct ones, whose words are ``firsts`` and ``seconds``.
    """

    def __init__(self, texts: list[str | None]):
        numbers, parts = _Numbers(), [np.zeros(0, np.int64)]
        for text in texts:
            words = (text or "").encode().lower().split()
            if words:
                words.append(EDGE)
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        self.lengths = np.array([len(part) for part in parts[1:]], np.int64)
        self.word, self.distinct = np.concatenate(parts), list(numbers.distinct)
        self.text = np.repeat(np.arange(len(texts)), self.lengths)
        self.before = np.concatenate([[0], self.word[:-1]])[: len(self.word)]
        pairs, self.pair = np.unique(self.before * len(self.distinct) + self.word, return_inverse=True)
        self.firsts, self.seconds = np.divmod(pairs, len(self.distinct))

    def keys(self) -> np.ndarray:
        """A 64-bit key for each distinct word, then for each distinct pair."""
        import xxhash

        words = np.fromiter(map(xxhash.xxh64_intdigest, self.distinct), np.uint64, len(self.distinct))
        pairs = (words[self.firsts] ^ words[self.firsts] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words[self.seconds]
        return np.concatenate([words, (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)])

    def counts(self, chosen: np.ndarray | None = None) -> np.ndarray:
        """How often each key occurs, in all texts or in the ``chosen`` ones."""
        kept = slice(None) if chosen is None else chosen[self.text]
        sizes = (self.word, len(self.distinct)), (self.pair, len(self.firsts))
        return np.concatenate([np.bincount(of[kept], minlength=size) for of, size in sizes])

    def within_text(self, values: np.ndarray) -> np.ndarray:
        """For each word, how many words of its text have the same value."""
        keys = self.text * (int(values.max(initial=0)) + 1) + values
        _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[where]


def thinned(counts: np.ndarray, keys: np.ndarray, share: float) -> np.ndarray:
    """``share`` of the counts in whole numbers, rounded up or down by a fixed draw for each key."""
    draw = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) / 2.0**24
    return np.floor(counts * share + draw)


@dataclass
class PairModel:
    """A model of ``total`` counted words and edges, of which it keeps a ``share``.

    ``vocabulary`` is the number of distinct words that both models share; one more place
    is kept for words never met. Probabilities after a word add up to one; those of a
    thinned model do so on average.
    """

    total: int
    share: float
    vocabulary: int

    def losses(self, words: Words, keys: np.ndarray, counts: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """The loss of each word. ``counts`` has how often the model saw each of the ``keys`` of ``words``.

        What a ``counted`` text itself contributed is taken out first. Otherwise rare words
        would speak for every model that has seen the document.
        """
        n, counted = len(words.distinct), np.asarray(counted, np.int64)
        own, own_pair = words.within_text(words.word), words.within_text(words.pair)
        # An edge precedes each text once, as it follows it once.
        own_before = np.concatenate([[1], own[:-1]])[: len(own)]
        word = thinned(counts[words.word] - counted * own, keys[words.word], self.share)
        pair = thinned(counts[n:][words.pair] - counted * own_pair, keys[n:][words.pair], self.share)
        before = np.maximum(thinned(counts[words.before] - counted * own_before, keys[words.before], self.share), pair)
        total = self.share * (self.total - counted * words.lengths[words.text])
        anywhere = (word + 1) / (total + self.vocabulary + 1)
        return -np.log((pair + SMOOTHING * anywhere) / (before + SMOOTHING))


def _with_targets(docs: DataFrame, targets: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text, chosen``: every document and whether it is a target."""
    chosen = targets.select(F.col(id_col).alias("_target_id")).where("_target_id is not null").distinct()
    marked = docs.join(bounded_broadcast(chosen), docs[id_col] == F.col("_target_id"), "left")
    return marked.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col("_target_id").isNotNull().alias("chosen")
    )


def matched_models(marked: DataFrame) -> tuple[PairModel, PairModel]:
    """The target and the background model: their sizes, and an estimate (to 2%) of the vocabulary."""
    words = F.filter(F.split(F.lower("text"), SPACE + "+"), lambda word: word != "")
    split = marked.select("chosen", F.explode(F.when(F.size(words) > 0, F.concat(words, F.array(F.lit(""))))).alias("word"))
    bare = F.btrim("word", F.lit(MARKS.decode()))
    sizes = split.agg(
        F.count("*").alias("everything"),
        F.count_if("chosen").alias("target"),
        F.approx_count_distinct(F.when(bare != "", bare).otherwise(F.col("word")), 0.02).alias("vocabulary"),
    ).first()
    share = sizes["target"] / max(sizes["everything"], 1)
    return PairModel(sizes["target"], 1.0, sizes["vocabulary"]), PairModel(sizes["everything"], share, sizes["vocabulary"])


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all first bytes first, so that small numbers compress well."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


COUNTS = "block long, range long, keys binary, everything binary, target binary"
TOTALS = "block long, range long, everything binary, target binary"


def _add_up(pieces: pa.Table) -> pa.Table:
    """The totals of one range of keys over all blocks, for each block in the order of its keys."""
    keys = [np.cumsum(unpacked(steps), dtype=np.uint64) for steps in pieces["keys"].to_pylist()]
    _, where = np.unique(np.concatenate(keys), return_inverse=True)
    ends, out = np.cumsum([len(k) for k in keys])[:-1], [pieces["block"], pieces["range"]]
    for column in ("everything", "target"):
        counts = np.concatenate([unpacked(data) for data in pieces[column].to_pylist()])
        # Halves of 32 bits keep the sums exact, which are kept as floating-point numbers.
        low, high = (np.bincount(where, half).astype(np.uint64) for half in (counts & np.uint64(0xFFFFFFFF), counts >> np.uint64(32)))
        out.append(pa.array([packed(part) for part in np.split((low + (high << np.uint64(32)))[where], ends)], pa.binary()))
    return pa.table(out, ["block", "range", "everything", "target"])


def score_documents(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, loss_difference`` for every row of ``docs``.

    ``targets`` lists the ids of the target documents. Losses are means over the words and
    the end of the text, in nats; a text without words, or null, has none. A document's own
    words don't count towards the models that score it. With no target documents neither
    model knows a word, and all differences are 0.
    """
    marked = _with_targets(docs, targets, id_col, text_col)
    target, background = matched_models(marked)
    blocks, ranges = (math.ceil(background.total / size) or 1 for size in (BLOCK_WORDS, RANGE_WORDS))
    dealt = marked.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).groupBy("block")

    def count(block: pa.Table) -> pa.Table:
        words, chosen = Words(block["text"].to_pylist()), np.array(block["chosen"].to_pylist(), bool)
        keys = words.keys()
        order = np.argsort(keys)
        keys, columns = keys[order], (words.counts()[order], words.counts(chosen)[order])
        of_key = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        used, starts = np.unique(of_key, return_index=True)
        steps = [np.diff(part, prepend=np.uint64(0)) for part in np.split(keys, starts[1:])]
        data = [[packed(part) for part in parts] for parts in (steps, *(np.split(c, starts[1:]) for c in columns))]
        number = pa.array(np.full(len(used), block["block"][0].as_py(), np.int64))
        return pa.table([number, pa.array(used.astype(np.int64)), *data], ["block", "range", "keys", "everything", "target"])

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        words, chosen = Words(block["text"].to_pylist()), np.array(block["chosen"].to_pylist(), bool)
        keys, totals, means = words.keys(), totals.sort_by("range"), []
        order = np.argsort(keys)
        lengths, empty = np.maximum(words.lengths, 1), words.lengths == 0
        for model, column, seen in ((target, "target", chosen[words.text]), (background, "everything", True)):
            counts = np.zeros(len(order), np.int64)
            counts[order] = np.concatenate([unpacked(data) for data in totals[column].to_pylist()])
            sums = np.bincount(words.text, model.losses(words, keys, counts, seen), len(block))
            means.append(pa.array(sums / lengths, mask=empty))
        n_words = pa.array(lengths - 1)
        return pa.table({"doc_id": block["doc_id"], "n_words": n_words, "target_loss": means[0], "background_loss": means[1]})

    totals = dealt.applyInArrow(count, COUNTS).groupBy("range").applyInArrow(_add_up, TOTALS)
    kind = docs.schema[id_col].dataType.simpleString()
    scored = dealt.cogroup(totals.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, background_loss double"
    )
    return scored.withColumn("loss_difference", F.col("target_loss") - F.col("background_loss"))
