"""Finding secrets in texts: known forms, and passwords by what it would cost to guess them.

Three patterns find assigned secrets, access keys and long hexadecimal values. Beyond
them, values that stand where a credential belongs ("pwd: ...", "Authorization: Bearer
...") count as secrets if they are hard to guess. The cost of a value is the cheapest way
to build it from common words, dates, repeated characters, keyboard walks and spans
tried by brute force, found by dynamic programming over its characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.words import WORDS

# The kinds of span, in the order in which they are listed at the same place.
KINDS = ("assign", "access", "hex", "password")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_ASSIGNED, SHORTEST_ACCESS_KEY = 6, 20

# Words that announce a credential, and what may join them to it. What follows the word is only
# looked at, so that the search goes on right behind it: "secret passphrase: ..." has two such words.
# Group 1 is the quotation mark before a quoted value, group 2 or 3 the value's beginning.
CREDENTIAL = re.compile(
    r"""(?:pwd|pass(?:word|wd|phrase|code)?|credentials?|(?:authorization["']?\x20*[:=]\x20*["']?)?bearer|secret|token|private_?key|access_?key|api_?key)"""
    r"""(?=["']?(?:\x20*[:=]\x20*|\x20+is\x20+|\x20+)(?:(["'])([^"'<>\n]{6})|([^\s"'<>]{6})))""",
    re.ASCII | re.IGNORECASE,
)
ASSIGNED_NEXT = re.compile(r"""["']?\x20*[:=]""")
ASSIGNMENT = re.compile("[:=]")
CREDENTIAL_VALUE = re.compile(r"""[^\s"'<>]+""", re.ASCII)
QUOTED_VALUE = {mark: re.compile(f"[^{mark}\n]+(?={mark})") for mark in "\"'"}
PASSPHRASE_WORDS = 8  # a longer quotation is prose
JOINED_WORDS = re.compile(r"[^\W\d_]+(?:[-/][^\W\d_]+)*")
CREDENTIAL_HINTS = ("pwd", "pass", "credential", "bearer", "secret", "token", "key")

# A value is a secret from this many guesses on, as a power of ten.
HARD_TO_GUESS = 10.0

# Words that passwords are commonly built from, the most common first; all other words come after them.
COMMON_WORDS = """password welcome admin login master dragon monkey letmein sunshine princess football baseball
shadow superman batman michael jordan hello freedom whatever trust love secret summer winter spring autumn
default changeme test guest root user qwerty access hunter killer soccer hockey ranger buster tiger thomas
robert pepper ginger cookie flower computer internet server system orange purple yellow silver golden
the and you that this with from have your for are not all""".split()
WORD_COST = {w: math.log10(rank + 2) for rank, w in enumerate(dict.fromkeys(COMMON_WORDS + WORDS))}
LONGEST_WORD = max(map(len, WORD_COST))

KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
NEXT_KEYS = {pair for row in KEYBOARD_ROWS for pair in [*zip(row, row[1:], strict=False), *zip(row[1:], row, strict=False)]}

DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
DATE_COST = {True: math.log10(200), False: math.log10(365 * 200)}  # a year alone, a whole date

SPAN_COST = math.log10(2)  # choosing how the next span is built


def _brute_force_digit(char: str) -> float:
    if char.isdigit():
        return 1.0
    return math.log10(26) if char.isascii() and char.isalpha() else math.log10(33) if char.isascii() else 3.0


def guess_cost(value: str) -> float:
    """The power of ten of the guesses needed for ``value``, by the cheapest segmentation.

    ``best[i]`` is the cost of the first i characters; every span that ends at i extends an
    earlier one.
    """
    lower, n = value.lower(), len(value)
    dates: dict[int, list[int]] = {}
    for start in range(n):
        found = DATE.match(value, start)
        if found:
            dates.setdefault(found.end(), []).append(start)
    best = [0.0] + [math.inf] * n
    repeat = walk = 0
    for end in range(1, n + 1):
        char = lower[end - 1]
        repeat = repeat if end > 1 and value[end - 2] == value[end - 1] else end - 1
        walk = walk if end > 1 and (lower[end - 2], char) in NEXT_KEYS else end - 1
        capital = SPAN_COST * (value[end - 1] != char)
        cost = best[end - 1] + _brute_force_digit(char) + capital
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            word = WORD_COST.get(lower[start:end])
            if word is not None:
                capitals = sum(a != b for a, b in zip(value[start:end], lower[start:end], strict=True))
                cost = min(cost, best[start] + SPAN_COST * (1 + capitals) + word)
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + SPAN_COST + DATE_COST[end - start == 4])
        if end - repeat > 2:
            cost = min(cost, best[repeat] + SPAN_COST + _brute_force_digit(char) + math.log10(end - repeat))
        if end - walk > 2:
            cost = min(cost, best[walk] + SPAN_COST + math.log10(len(NEXT_KEYS)) + math.log10(end - walk))
        best[end] = cost
    return best[n]


def _begins_a_name(text: str, start: int, end: int) -> bool:
    """Whether the credential word at ``start`` is a word of its own, or part of a name like clientSecret or dbpassword.

    A capital after a small letter begins a new word. In a name without one, only ":" or "="
    behind it tells a credential from an ordinary word, such as "compass".
    """
    before, first = text[start - 1 : start], text[start]
    inside = before.isascii() and before.isalpha() and not (before.islower() and first.isupper())
    return not inside or ASSIGNED_NEXT.match(text, end) is not None


def _credential_value(text: str, found: re.Match) -> str:
    """The value that ``found`` announces; a quoted one behind ":" or "=" may be a phrase."""
    start = found.start(2 if found[1] else 3)
    if found[1] and ASSIGNMENT.search(text, found.start(), start):
        phrase = QUOTED_VALUE[found[1]].match(text, start)
        if phrase and len(phrase[0].split()) <= PASSPHRASE_WORDS:
            return phrase[0]
    plain = CREDENTIAL_VALUE.match(text, start)
    return plain[0].rstrip(".,;:!?)") if plain else ""


def find_secrets(text: str, hard_to_guess: float = HARD_TO_GUESS) -> list[tuple[int, str, int, int, float]]:
    """All spans as (start, kind, end, value_start, guess cost), in order of start, then kind.

    Places count code points; value_start is where the secret itself begins, after its name.
    Spans of one kind never overlap. Only a "password" depends on its cost.
    """
    lower, found = text.lower(), []
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [
            (m.start(), 0, m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED
        ]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= SHORTEST_ACCESS_KEY]
    found += [(m.start(), 2, m.end(), m.start()) for m in LONG_HEX.finditer(text)]
    known = [(start, end) for start, _, end, _ in found]
    out = [(start, KINDS[kind], end, value, guess_cost(text[value:end])) for start, kind, end, value in found]
    if any(word in lower for word in CREDENTIAL_HINTS):
        reached = 0
        for m in CREDENTIAL.finditer(text):
            start = m.start(2 if m[1] else 3)
            # No names inside a secret, and no value that is itself the name of the next one.
            if m.start() < reached or not _begins_a_name(text, m.start(), m.end()) or CREDENTIAL.match(text, start):
                continue
            value = _credential_value(text, m)
            end = start + len(value)
            # Without a colon or equals sign, mere words after "token" or "secret" are prose.
            prose = JOINED_WORDS.fullmatch(value) and not ASSIGNMENT.search(text, m.start(), start)
            if len(value) < 6 or prose or any(a <= start and end <= b for a, b in known):
                continue
            cost = guess_cost(value)
            if cost >= hard_to_guess:
                out.append((start, "password", end, start, cost))
                reached = end
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


SPANS = "array<struct<kind string, start int, end int, value_start int, log10_guesses double>>"


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hard_to_guess: float = HARD_TO_GUESS) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``; a text without secrets, or null, has an empty list."""
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32()), ("log10_guesses", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(k, a, b, v, c) for a, k, b, v, c in find_secrets(t.as_py() or "", hard_to_guess)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"doc_id {kind}, spans {SPANS}")


def redacted(text: str, mark: str = "[SECRET]", hard_to_guess: float = HARD_TO_GUESS) -> str:
    """``text`` with the value of every secret replaced by ``mark``; the names before them stay."""
    out, at = [], 0
    for start, end in sorted((v, e) for _, _, e, v, _ in find_secrets(text, hard_to_guess)):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(
    docs: DataFrame, text_col: str = "text", length_col: str | None = None, mark: str = "[SECRET]", hard_to_guess: float = HARD_TO_GUESS
) -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``text_col`` replaced by ``mark``.

    ``length_col`` names a column that holds the text's length, which is then kept true.
    Null texts stay null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(text_col))
            clean = pa.array([t and redacted(t, mark, hard_to_guess) for t in texts], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, clean)

    out = docs.withColumn(text_col, F.col(text_col).cast("string"))
    out = out.mapInArrow(run, out.schema)
    if length_col is None:
        return out
    length = F.length(text_col).cast(docs.schema[length_col].dataType)
    return out.withColumn(length_col, F.when(F.col(text_col).isNotNull(), length).otherwise(F.col(length_col)))
