"""Personal data: strict spans against Python's regular expressions, and the loose ones' limits."""

import os
import random
import re

import pytest

from marketlens.llm import queries
from marketlens.llm.pii import STRICT, find_personal_data

SCHEMA = "doc_id long, text string, spans string"


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def strict_spans(text):
    text = text or ""
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+",
                 lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in checks.items()
            for m in re.finditer(pattern, text) if good(m[0])]


# Invented personal data, in forms that try the patterns.
TEXTS = [
    None, "", "nothing here", "mail a.b+c@mail.example.com, x@y.z_d@e.f.g. and @@a@b",
    "𝔘𝔫 é 10.0.0.255 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004 1.2.3",
    "4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111 12 34 4111  1111",
    "+1 (555) 010-9999 +44 20 7946 0958. +1 2 +123456789012345678 +5",
    "a" * 60_000, "1 " * 60_000, "9" * 60_000, "a@b" * 20_000, "a@b.c " * 3_000,
    "+1" + " " * 50_000 + "2", "card 4111 1111 1111 1111 " * 40,
]


def test_strict_spans_match_python(spark):
    df = spark.createDataFrame([(i % 9, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    got = [[tuple(s) for s in r.spans if s.kind in STRICT] for r in find_personal_data(df).collect()]
    assert sorted(got) == sorted(strict_spans(t) for t in TEXTS)
    assert find_personal_data(df.limit(0)).count() == 0


def test_mistyped_cards_are_selected_where_most_cards_are_right(spark):
    right = [f"Paid with card 4111 1111 1111 1111 on day {i}." for i in range(400)]
    wrong = ["Paid with card 4111 1111 1111 1112 on day 5."]
    other = [f"Order 17-{i:05d} was sent." for i in range(400)]
    df = spark.createDataFrame([(i, t, "") for i, t in enumerate(right + wrong + other)], SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(df).collect()}
    assert all(got[i] == [("card", 15, 34)] for i in range(400))
    assert got[400] == [("number", 15, 34)]
    assert all(not got[i] for i in range(401, 801))


def test_secrets_are_found_with_and_without_their_name(spark):
    """The tokens, addresses and slugs are made up for the test."""
    rng = random.Random(3)
    tokens = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(201)]
    named = [f'Set token = "{t}" first.' for t in tokens[:200]]
    slugs = [f"See the long-winded-title-of-post-{i} there." for i in range(200)]
    mails = [f"Write to user{i}@mail.example.com today." for i in range(200)]
    odd = [f"I pasted {tokens[200]} here.", "Write to someone@mailexamplecom today."]
    df = spark.createDataFrame([(i, t, "") for i, t in enumerate(named + slugs + mails + odd)], SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(df).collect()}
    assert all(("secret", 13, 53) in got[i] for i in range(200))
    assert all(not got[i] for i in range(200, 400))
    assert all([s[0] for s in got[i]] == ["email"] for i in range(400, 600))
    assert ("secret", 9, 49) in got[600]
    assert got[601] == [("handle", 9, 31)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = [[len([s for s in spans if s[0] == kind]) for kind in STRICT] for spans in (
        strict_spans(r.text) for r in queries.read(spark, path, "documents").collect())]
    rows = queries.personal_data(spark, path).collect()
    assert sorted([r.n_email, r.n_ip, r.n_card, r.n_phone] for r in rows) == sorted(want)
