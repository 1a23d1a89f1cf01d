"""Personal data spans against plain regular expressions. All data in the texts is made up."""

from __future__ import annotations

import random
import re

from starloom.llm.personal_data import find_personal_data, mask_personal_data


def luhn(digits):
    total = sum(d if k % 2 == 0 else (d * 2 - 9 * (d > 4)) for k, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def expected(text):
    return sorted((m.start(), k, m.end(), name) for k, (name, (pattern, valid)) in enumerate(BASE.items())
                  for m in re.finditer(pattern, text or "") if valid(m.group()))


def test_base_kinds_match_plain_expressions(spark):
    rng = random.Random(3)
    parts = ["a@b.c", "a@b.c_d@e.f", "x.@y.z.", "@", "é@é.fr", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "0001.2.3.255", "1.2.3",
             "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111112", "1  2", "7", "+1 (974) 555-3436", "+49 30 12", "++1 2345678901",
             "👍", "ü", "\n", " ", "-", ".", "+", "word", "0" * 15, "12345678901234567890123"]
    texts = [None, "", "a" * 4000, "1" * 4000, "1 " * 2000, "a.b-" * 1000, "+1" * 2000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, start string")
    for row in find_personal_data(docs).collect():
        got = [(s.start, s.order, s.end, s.kind) for s in row.personal_data if s.order < len(BASE)]
        assert got == expected(texts[row.doc_id]), texts[row.doc_id]


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 2_000_000, "1" * 2_000_000, "1 " * 500_000, "a.b-" * 300_000, "+1" * 300_000]
    rows = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).select("personal_data").collect()
    assert [len(r.personal_data) for r in rows] == [0] * len(texts)


def test_checksums_and_context_of_further_kinds(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB82 WEST 1234 5698 7654 33.", 'token = "2abc3ff2ca8fb1e4c565a0eb6381"',
             "commit 2abc3ff2ca8fb1e4c565a0eb6381 is in", "no data"]
    rows = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[s.kind for s in r.personal_data] for r in rows] == [["iban"], [], ["secret"], [], []]


def test_masking(spark):
    texts = ["Write to été a@b.c or +1 (974) 555-3436!", None, "", "clean  text\n", "4111 1111 1111 1111"]
    rows = mask_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.text for r in rows] == ["Write to été [email] or [phone]!", None, "", "clean  text\n", "[card]"]
    assert rows[0].asDict().keys() == {"text"}


def test_bank_account_followed_by_capitals(spark):
    """Published example numbers; what follows them isn't part of the number."""
    numbers = ["DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "NO9386011117947", "MT84MALT011000012345MTLCAST001S"]
    texts = [f"Pay {n}{after}" for n in numbers for after in ("", " BIC COBADEFFXXX", " PLEASE PAY 12", ", NOW")]
    texts += ["DE89370400440532013001 BIC", "XDE89370400440532013000", "DE89370400440532013000X"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.personal_data if s.kind == "iban"] for r in find_personal_data(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [[n] for n in numbers for _ in range(4)] + [[], [], []]


def test_no_documents(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id int, text string")).collect() == []
