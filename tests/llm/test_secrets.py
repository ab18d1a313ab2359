"""Secret scans. All credentials here are made up for the tests."""

import itertools
import math
import re

from linetally.llm.secrets import WORD_COST, find_secrets, guess_cost, redact_secrets, redacted, scan_secrets

HEX = "0123456789abcdef01234567"


def kinds(text):
    return [(k, text[a:b]) for a, k, b, _, _ in find_secrets(text)]


def test_known_forms():
    assert kinds('É PassWord = "abc+/1" x') == [("assign", 'PassWord = "abc+/1')]
    assert kinds("api_key:short") == []
    assert kinds("apikey: 'a-b.c=d' token=ab secret=abcdef") == [("assign", "apikey: 'a-b.c=d"), ("assign", "secret=abcdef")]
    assert kinds("to\u212aen=abcdefg") == []  # the Kelvin sign is no letter k
    assert kinds("AKIA" + "B" * 16 + " AKIA" + "B" * 15) == [("access", "AKIA" + "B" * 16)]
    assert kinds(f"x{HEX} {HEX[1:]}") == [("hex", HEX)]
    assert kinds(f"token={HEX}") == [("assign", f"token={HEX}"), ("hex", HEX)]


def test_passwords_by_guess_cost():
    assert kinds("pwd: x9$Kq!vT2zR") == [("password", "x9$Kq!vT2zR")]
    assert kinds("Authorization: Bearer 7fG-33kLmq_Zp0.") == [("password", "7fG-33kLmq_Zp0")]
    for easy in ["pwd: password2010", "pwd: 1234567890", "pwd: aaaaaaaa1", "the key thing is here", "pass 2010-12-31", "pwd: qwertyuiop1"]:
        assert kinds(easy) == [], easy
    assert guess_cost("") == 0 and guess_cost("x9$Kq!vT2z") > 10 > guess_cost("Summer2010aaaa")


def test_values_that_go_on_behind_a_known_form():
    assert kinds("password: Summer9$Kq!vT2zR") == [("assign", "password: Summer9"), ("password", "Summer9$Kq!vT2zR")]
    assert redacted("password: Summer9$Kq!vT2zR, then") == "password: [SECRET], then"
    assert redacted(f"pwd: $q!{HEX}#Zr end") == "pwd: [SECRET] end"
    assert kinds("password: Summer9Kq.vT2zR") == [("assign", "password: Summer9Kq.vT2zR")]


def test_several_names_before_one_value():
    for names in ["secret passphrase: ", "bearer token: ", "secret token is ", "credentials: pwd=", "The secret access_key = '"]:
        assert kinds(f"{names}x9$Kq!vT2zR") == [("password", "x9$Kq!vT2zR")], names
    assert kinds("pwd: x9$Kq!pwd:vT2zR$w") == [("password", "x9$Kq!pwd:vT2zR$w")]
    assert len(kinds("pass=" * 50_000)) <= 1  # a long run of names is passed over quickly


def test_letters_alone():
    letters = "kqzvxwjhbnmtrplf"
    for name in ["pwd=", "passphrase: ", "Authorization: Bearer ", '"authorization": "bearer ', "bearer: "]:
        assert kinds(name + letters) == [("password", letters)], name
    for prose in ["pwd: international", "passphrase: required", "Bearer: authentication", "the secret is unbelievably", "a token kqzvxwjhbnmtrplf"]:
        assert kinds(prose) == [], prose


def test_names_of_several_words():
    assert kinds('clientSecret: "k$9Qz!vT2zR#m"') == [("password", "k$9Qz!vT2zR#m")]
    assert kinds("dbPassword = ab$Kq!vT2zR9x") == [("password", "ab$Kq!vT2zR9x")]
    assert kinds("dbpwd=ab$Kq!vT2zR9x and DBPWD: ab$Kq!vT2zR9x") == [("password", "ab$Kq!vT2zR9x")] * 2
    assert redacted("userPassword: Summer9$Kq!vT2zR") == "userPassword: [SECRET]"
    assert kinds("the compass x9$Kq!vT2zR points") == []


def test_quoted_phrases():
    phrase = "correct horse battery staple"
    assert redacted(f'"password": "{phrase}", x') == '"password": "[SECRET]", x'
    assert redacted(f"pwd = '{phrase}'") == "pwd = '[SECRET]'"
    for prose in [f'the secret is "{phrase}"', 'token: "' + "we never knew what became of them " * 3 + '"', f'pwd: "{phrase}\n"']:
        assert kinds(prose) == [], prose


def test_hyphenated_prose():
    for prose in ["secret is something-else-entirely here", "a token non-international/multilateral one"]:
        assert kinds(prose) == [], prose


def plain_cost(value):
    """The cheapest way to build ``value``, trying every segmentation and every kind of each piece."""
    keys = "1234567890 qwertyuiop asdfghjkl zxcvbnm"
    neighbours = {a + b for row in keys.split() for a, b in itertools.pairwise(row)}
    neighbours |= {b + a for a, b in neighbours}

    def char(c):
        return 1.0 if c.isdigit() else math.log10(26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000)

    def piece(p):
        low, two = p.lower(), math.log10(2)
        costs = [char(low) + two * (p != low)] if len(p) == 1 else []
        if low in WORD_COST and len(p) > 2:
            costs.append(two + WORD_COST[low] + two * sum(a != b for a, b in zip(p, low, strict=True)))
        if re.fullmatch(r"(19|20)\d\d", p):
            costs.append(two + math.log10(200))
        if len(p) > 2 and len(set(p)) == 1:
            costs.append(two + char(low[0]) + math.log10(len(p)))
        if len(p) > 2 and all(a + b in neighbours for a, b in itertools.pairwise(low)):
            costs.append(two + math.log10(len(neighbours)) + math.log10(len(p)))
        return min(costs, default=math.inf)

    best = math.inf
    for cuts in itertools.product([0, 1], repeat=len(value) - 1):
        places = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(value)]
        best = min(best, sum(piece(value[a:b]) for a, b in itertools.pairwise(places)))
    return best


def test_cost_is_the_least_over_all_segmentations():
    for value in ["aaab", "pass12", "the1And", "qwe2010", "zz1999z", "AAAA", "Sunshine77", "éé#fdsa", "trewq", "x$9Kq"]:
        assert math.isclose(guess_cost(value), plain_cost(value)), value


def test_tables(spark):
    rows = [(1, f"a token = '{HEX}' b"), (2, None), (3, ""), (None, "pwd: x9$Kq!vT2zR."), (1, "plain"), (4, "long " * 50_000)]
    docs = spark.createDataFrame([(*r, 7, "s") for r in rows], "doc_id long, text string, n_chars long, spans string")
    got = scan_secrets(docs).collect()
    assert [[s.kind for s in r.spans] for r in got] == [["assign", "hex"], [], [], ["password"], [], []]
    clean = redact_secrets(docs, length_col="n_chars")
    assert clean.columns == docs.columns
    assert [(r.doc_id, r.text, r.n_chars) for r in clean.collect()][:5] == [
        (1, "a token = '[SECRET]' b", 22), (2, None, 7), (3, "", 0), (None, "pwd: [SECRET].", 14), (1, "plain", 5)
    ]
    assert redacted("nothing here") == "nothing here"
    assert scan_secrets(docs.where("false")).count() == 0
