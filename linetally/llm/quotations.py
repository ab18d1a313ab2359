"""Conversations in reply order, rebuilt from what the messages quote.

Messages that quote others in mail style, with a ">" for each level, are split into their
own text and the quoted passages. Passages are normalised and hashed, and the latest message
before that wrote the same words itself is found by these hashes. Runs of eight words are
hashed as well, so that a part of a message is found however its lines were broken. A message
answers the one that it quotes most directly, and messages connected by answers form a
thread. What remains is a conversation without quotes, each reply after its original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.components import connected_components
from linetally.session import ensure_checkpoint_dir

QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)")
# The line above a quotation that names its author, and how such a header begins if it takes several lines.
ATTRIBUTION = re.compile(r".*\b(?:wrote|said|writes|schrieb(?: [^:]*)?|a écrit|escribió)[ \t]*:[ \t]*$")
HEADER_START = re.compile(r"[ \t]*(?:On|At|Am|Le|El)\b")
HEADER_LINES = 3

RUN_WORDS = 8

PASSAGE = "array<struct<level int, hash long, words int>>"


def passage_hash(text: str) -> tuple[int, int]:
    """A signed 64-bit hash of the text's words, in lower case, and their number."""
    import xxhash

    words = text.lower().split()
    value = xxhash.xxh64_intdigest(" ".join(words))
    return value - (1 << 64) * (value >> 63), len(words)


def _drop_header(lines: list[str]) -> None:
    """Take the header of a quotation off the end of ``lines``, with blank lines below it."""
    last = len(lines) - 1
    while last >= 0 and not lines[last].strip():
        last -= 1
    if last < 0 or not ATTRIBUTION.match(lines[last]):
        return
    first = last
    for at in range(last, max(last - HEADER_LINES, -1), -1):
        if not lines[at].strip():
            break
        if HEADER_START.match(lines[at]):
            first = at
            break
    del lines[first:]


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """The message's own text, and its quoted passages with their level of quotation.

    A header that only names the author of the quotation below it belongs to neither.
    """
    own: list[str] = []
    quoted: list[tuple[int, list[str]]] = []
    before = 0
    for line in text.split("\n"):
        mark = QUOTE.match(line)
        level = mark[1].count(">") if mark else 0
        if level:
            if not before:
                _drop_header(own)
            if level != before:
                quoted.append((level, []))
            quoted[-1][1].append(line[mark.end() :])
        else:
            own.append(line)
        before = level
    return "\n".join(own).strip("\n"), [(level, "\n".join(lines)) for level, lines in quoted]


def _passages(text: str, level: int) -> set[tuple[int, int, int]]:
    """Hashes of the whole text, of each line and of runs of words: all runs of an own text, every eighth of a quoted one."""
    words = text.split()
    runs = range(0, len(words) - RUN_WORDS + 1, RUN_WORDS if level else 1)
    parts = [text, *text.split("\n"), *(" ".join(words[i : i + RUN_WORDS]) for i in runs)]
    return {(level, value, n) for value, n in map(passage_hash, parts) if n}


def parse_messages(messages: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv_id, turn, role, text, own, quoted``: texts without quotes, and the passages' hashes.

    Passages of an own text are many and only looked up, so they are hashes alone.
    """
    schema = messages.schema
    kinds = [schema[c].dataType.simpleString() for c in (conv_col, turn_col, role_col)]
    passages = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("words", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, own, quoted = [], [], []
            for value in batch.column(3):
                text, quotes = split_quotes(value.as_py() or "")
                texts.append(text)
                own.append(sorted({value for _, value, _ in _passages(text, 0)}))
                quoted.append(sorted(set().union(*(_passages(q, level) for level, q in quotes))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(texts, pa.string()), pa.array(own, pa.list_(pa.int64())), pa.array(quoted, passages)],
                ["conv_id", "turn", "role", "text", "own", "quoted"],
            )

    return messages.select(conv_col, turn_col, role_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"conv_id {kinds[0]}, turn {kinds[1]}, role {kinds[2]}, text string, own array<long>, quoted {PASSAGE}"
    )


def reply_conversations(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each message, sorted by conversation, thread and turn.

    Columns: conv_id, thread (the turn that began it), turn, reply_to (the turn answered, or
    null), role, and text without its quotations. A quoted passage belongs to the latest
    message before that contains it as its whole own text, as one line or as a run of eight words;
    the message with the most such words is answered, among the most direct quotations.
    Quotations of unknown messages are removed but link nothing. Rows without conversation
    or turn are threads of their own. A null text is empty, and rows that repeat a turn
    share its links.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    parsed = parse_messages(messages, conv_col, turn_col, role_col, text_col).checkpoint()
    placed = parsed.where("conv_id is not null and turn is not null")
    own = placed.select("conv_id", "turn", F.explode("own").alias("hash"), F.col("turn").alias("writer"))
    quoted = placed.select("conv_id", "turn", F.inline("quoted"))
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    passages = quoted.unionByName(own, allowMissingColumns=True).withColumn("original", F.max("writer").over(earlier))
    linked = passages.where("level is not null and original is not null").drop("writer").distinct()
    # The most direct quotation counts first, then the one of most words, then the latest message.
    answers = linked.groupBy("conv_id", "turn", "level", "original").agg(F.sum("words").alias("words"))
    answered = answers.groupBy("conv_id", "turn").agg(
        F.max(F.struct(-F.col("level"), "words", "original"))["original"].alias("reply_to")
    ).checkpoint()
    ends = {"a": F.struct("conv_id", "turn"), "b": F.struct("conv_id", F.col("reply_to").alias("turn"))}
    threads = connected_components(answered.select(*[end.alias(name) for name, end in ends.items()]))
    threads = threads.select("node.conv_id", "node.turn", F.col("component.turn").alias("thread"))
    rows = parsed.drop("own", "quoted").join(answered, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
    out = rows.select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role", "text")
    return out.orderBy("conv_id", "thread", "turn")
