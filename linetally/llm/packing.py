"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents become token ids plus an end mark; only those longer than a sequence are
cut. The pieces are placed by bounded-space online best-fit: a fixed number of
sequences is open at a time, a bitset records which amounts of free space exist
among them, and each piece goes where it leaves the least space. When a piece fits
nowhere and the limit is reached, the fullest open sequence is closed.

Tokenising happens where the documents are read. Only the pieces' sizes (and, on
request, their ids) are exchanged, in partitions of the session's advisory size, so
each packing task sees many pieces and leaves few half-empty sequences behind.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
END_ID = 1

# Words kept in a worker's memory between batches; beyond that the memory starts anew.
REMEMBERED_WORDS = 600_000

PIECE_SCHEMA = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids, as little-endian 32-bit bytes, of each white-space word met so far.

    The tokenizer never joins text across white space, so a text's ids are those of its
    words in turn. A word of plain letters, perhaps with one mark behind it, goes
    straight to the merge model; all else goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = _ModelLetters(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word[-1] in ",." and word[:-1].isalpha():
            found = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and max(word) < "İ":
            tokens = self.tokenizer.model.tokenize(word.translate(self.letters))
            found = array("I", [t.id for t in tokens]).tobytes()
        else:
            found = self.whole(word)
        self[word] = found
        return found

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def text(self, text: str) -> bytes:
        # A special token may span words, and these controls are white space to Python alone.
        if "<|" in text or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


class _ModelLetters(dict):
    """How the merge model spells each letter, learned from the tokenizer's own first steps."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        plain = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = spelled = "".join(s for s, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return spelled


_loaded: dict[str, WordTokens] = {}


def _word_tokens(tokenizer_file: str) -> WordTokens:
    """One memory of words for each worker process, shared by the tasks it runs."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = WordTokens(tokenizer_file)
    return _loaded[tokenizer_file]


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """One row for each run of at most ``capacity`` tokens of each document.

    Columns: doc_id, piece, start (tokens of the document before it), length,
    ids_crc32 and, ``with_ids``, the ids themselves. A null or empty text is the end
    mark alone. Every input row is tokenised, repeated rows and null ids included.
    """
    schema = PIECE_SCHEMA.format(id=docs.schema[id_col].dataType.simpleString())
    schema += ", ids array<int>" if with_ids else ""
    end = array("I", [end_id]).tobytes()
    size = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = _word_tokens(tokenizer_file)
        for batch in batches:
            rows, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                data = tokens.text(text.as_py() or "") + end
                for number, at in enumerate(range(0, len(data), size)):
                    part = data[at : at + size]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(numbers, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(sums, pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


class OpenSequences:
    """The open sequences of one packing task, found by their free space.

    Bit f of ``spaces`` is set while some open sequence has f free places, so the
    tightest fit for n tokens is the lowest set bit at or above n.
    """

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.spaces, self.open = 0, 0
        self.by_space: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        found = self.by_space[free].pop()
        if not self.by_space[free]:
            self.spaces ^= 1 << free
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes ``length`` tokens and the place where they begin."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.open >= self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """``pieces`` (rows of ``token_pieces``) with their sequence_id and offset.

    Pieces arrive in an order given by a hash of their content, which mixes sizes and
    makes a repeated task place them alike. A sequence id joins the number of the task
    with a count, so tasks need no shared counter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 33)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.hint("rebalance", "doc_id").sortWithinPartitions(order, "doc_id", "piece", "length", "ids_crc32")
    return dealt.mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    with_ids: bool = False,
) -> DataFrame:
    """Every token of ``docs`` placed in sequences of at most ``capacity`` tokens.

    One row for each piece: doc_id, piece, start, length, ids_crc32, [ids,] sequence_id
    and offset. The offsets of a sequence leave no gap. An empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, capacity, with_ids=with_ids)
    return pack_pieces(pieces, capacity, open_sequences)
