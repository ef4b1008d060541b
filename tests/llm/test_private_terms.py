"""Personal data and disclosing words.  All names, addresses and numbers are made up for the test."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from ticketlake.llm import private_terms, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """The items of a text by Python's own regular expressions."""
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if {
                "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.group().split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]():
                found.append((match.start(), order, match.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


ODD = [
    "", None, "@", "a@b", "a@b.c", "a@b.c_d@e.f.g", ".x@y.z.", "x@@y.z a@b.c@d.e", "1.2.3.4.5.6.7.8", "1.2.3.256 01.002.3.255",
    "999.1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111 1111 1111", "+49 (30) 123-4567 890", "+1",
    "+1 234 567 8", "++49 30 12345678 4111111111111111", "Zoë\U0001f600 zoe@example.com +44 20 7946 0958.", "4111 1111 1111 1111" * 90,
    "9" * 3_000 + " b@c.de", "a" * 100_000 + " 10.0.0.1", "m@n.op " * 1_000,
]


def test_items_equal_plain_regular_expressions(spark):
    rows = [(k, text, "x") for k, text in enumerate(ODD)]
    found = private_terms.sanitise(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    got = {r["doc_id"]: [tuple(s) for s in r["spans"] if s["kind"] != "term"] for r in found.collect()}
    assert got == {k: plain_spans(text or "") for k, text, _ in rows}


def test_words_that_give_an_item_away_are_generalised_or_removed(spark):
    texts = [f"Call Quentin Xu, the {job}, at +44 20 7946 0958 today." for job in ("baker", "driver", "judge", "nurse")]
    texts += ["We met Quentin (and Quentine) there.", "Say Quiz, queue and quest: questions, quotes, queens, quilts."]
    texts += ["Call at the office today."] * 9
    found = private_terms.sanitise(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    clean = {r["doc_id"]: r["clean"] for r in found.collect()}
    assert clean[0] == "Call que* , the baker, at <phone> today."
    assert clean[4] == "We met que* (and Quentine) there."
    assert [clean[k] for k in range(5, 15)] == texts[5:]


def test_copies_prove_nothing(spark):
    texts = ["Write to Wilma Zork: wz@example.com"] * 20 + ["Nothing here."]
    found = private_terms.sanitise(spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string"))
    assert sorted(r["clean"] for r in found.collect()) == ["Nothing here."] + ["Write to Wilma Zork: <email>"] * 20


def test_empty_table(spark):
    assert private_terms.sanitise(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_running_totals_over_several_blocks(spark):
    row = spark.range(1).select(private_terms.running_totals(F.expr("transform(sequence(1, 1000), x -> int(x))")).alias("t"))
    assert row.first()["t"] == [n * (n + 1) // 2 for n in range(1, 1_001)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_columns_of_stored_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    wanted = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        spans = plain_spans(text or "")
        counts = [sum(kind == s[0] for s in spans) for kind in PLAIN]
        line = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        wanted.append((doc_id, *counts, hashlib.sha256(line.encode()).hexdigest()))
    got = [tuple(r)[:6] for r in queries.private_spans(spark, folder).collect()]
    assert sorted(got) == sorted(wanted)
