"""Reply order from quotations. All messages are made up for the tests."""

import random

import pytest

from linetally.llm.quotations import reply_conversations, split_quotes


def test_quotes_are_split_by_level():
    text = "On Monday, Ann wrote:\n> > Deep one.\n>> Deep two.\n> Near.\nMy answer > yours.\n\n> Again"
    assert split_quotes(text) == ("My answer > yours.", [(2, "Deep one.\nDeep two."), (1, "Near."), (1, "Again")])


@pytest.mark.parametrize(
    "header",
    [
        "On Tue, Ann wrote:\n\n",
        "On Mon, 4 Jan 2010 at 9:00, Ann Smith\n<ann@example.org> wrote:\n",
        "Am 4. Januar schrieb Ann:\n \n",
        "Ann said:\n",
    ],
)
def test_headers_are_no_part_of_the_text(header):
    assert split_quotes(f"Hello.\n\n{header}> Near.\nYes.") == ("Hello.\n\nYes.", [(1, "Near.")])
    assert split_quotes(f"{header}Near.\nYes.")[0].startswith(header.split("\n")[0])


def plain_replies(messages):
    """The turn that each message answers, by comparing the words of all passages."""
    def parts(text, step):
        words = text.lower().split()
        found = [text.lower().split(), *(line.lower().split() for line in text.split("\n"))]
        return {tuple(p) for p in found + [words[i : i + 8] for i in range(0, len(words) - 7, step)] if p}

    replies = {}
    for turn, (_, quotes) in messages.items():
        words = {}
        for level, part in {(level, p) for level, q in quotes for p in parts(q, 8)}:
            writers = [t for t, (own, _) in messages.items() if t < turn and part in parts(own, 1)]
            if writers:
                key = -level, max(writers)
                words[key] = words.get(key, 0) + len(part)
        replies[turn] = max(((level, n, t) for (level, t), n in words.items()), default=(0, 0, None))[2]
    return replies


@pytest.mark.parametrize("seed", range(2))
def test_replies_match_plain_comparison(spark, seed):
    rng = random.Random(seed)
    rows, expected = [], {}
    for conv in range(25):
        own, messages = [], {}
        for turn in range(rng.randrange(1, 9)):
            quotes = []
            for level in rng.sample([1, 2, 3], k=rng.choice([0, 1, 2])) if own else []:
                words = rng.choice(own).split()
                start = rng.randrange(len(words))
                # A part of an earlier message, with its lines broken anew.
                quotes.append((level, "".join(w + rng.choice("  \n") for w in words[start : start + rng.choice([3, 12, 40])]).strip()))
            text = "".join(rng.choice(["Thanks!", "yes", "no", "bread", "tea", f"w{rng.randrange(40)}"]) + rng.choice("    \n") for _ in range(rng.choice([1, 4, 40]))).strip()
            own.append(text)
            messages[turn] = text, quotes
            marked = ["> " * level + line for level, quote in quotes for line in quote.split("\n")]
            rows.append((conv, turn, "user", "\n".join([*marked, text])))
        expected |= {(conv, turn): reply for turn, reply in plain_replies(messages).items()}
    got = reply_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in got} == expected
    assert sum(reply is not None for reply in expected.values()) > 20


def test_common_lines_link_to_the_latest_message(spark):
    texts = ["Thanks!", "Sure.", "Thanks!", "> Thanks!\nNo problem."]
    messages = spark.createDataFrame([(1, t, "user", text) for t, text in enumerate(texts)], "conv_id long, turn int, role string, text string")
    assert [r.reply_to for r in reply_conversations(messages).where("turn = 3").collect()] == [2]


def test_threads_follow_quotations(spark):
    rows = [
        (1, 0, "user", "How do I cut bread?\nIt is old."),
        (1, 1, "user", "Is tea good?"),
        (1, 2, "assistant", "> how do  I cut BREAD?\nWith a knife."),
        (1, 3, "assistant", "> Is tea good?\nYes."),
        (1, 4, "user", "> > How do I cut bread?\n> With a knife.\nThanks!"),
        (1, 5, "user", "> Nobody said this.\n> Thanks!!\nHello"),
        (1, 6, None, None),
        (2, 0, "user", "> How do I cut bread?\nOther conversation"),
        (None, 3, "user", "> x"), (2, None, "user", "y"), (1, 1, "user", "Is tea good?"),
    ]
    messages = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, thread int")
    got = [(r.thread, r.turn, r.reply_to, r.text) for r in reply_conversations(messages).where("conv_id = 1").collect()]
    assert got == [
        (0, 0, None, "How do I cut bread?\nIt is old."), (0, 2, 0, "With a knife."), (0, 4, 2, "Thanks!"),
        (1, 1, None, "Is tea good?"), (1, 1, None, "Is tea good?"), (1, 3, 1, "Yes."), (5, 5, None, "Hello"), (6, 6, None, ""),
    ]
    assert reply_conversations(messages).count() == len(rows)
    assert reply_conversations(messages.where("false")).count() == 0
