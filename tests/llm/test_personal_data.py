import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from panelwise.llm.personal_data import personal_data, sanitised

# The plain patterns; emails, numbers and addresses below are made up for the test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "é mail a.b+c@x-y.example.org, then a@b.c%x@d.e and z@nodot @a.b a@b..c",
    "1.2.3.4.5.6.7.8 256.1.1.1 010.000.0255.9 1.2.3 99999999999999999999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 5 4111111111111111 4111  1111",
    "+49 (30) 1234-567. +1 +12 3 +1234567890123456 +1-800-555-0100+1-800-555-0101",
    "𝔸𝔹 😀 me@there.example 10.0.0.1 +44 20 7946 0000",
    None,
    "",
    "a" * 50_000 + " " + "1" * 50_000 + " " + "1." * 20_000,
    "+1" + " " * 3000 + "x",
    "x@y.z " * 500,
]


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": lambda: True,
                "ip": lambda: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }
            if valid[kind]():
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_matches_the_plain_patterns(spark, scratch):
    # The very long runs are matched by the plain patterns in quadratic time, so only their ends are compared.
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[0])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = sorted((r.doc_id, r.base_sha256, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data(spark, scratch).collect())
    expected = []
    for i, t in rows:
        found = plain_spans("1." * 20_000 if i == 7 else t)
        if i == 7:
            found = [f"{k}:{int(a) + 100_002}:{int(b) + 100_002}" for k, a, b in (f.split(":") for f in found)]
        expected.append((i, sha256(",".join(found).encode()).hexdigest(), *(sum(f.startswith(k) for f in found) for k in PLAIN)))
    assert got == sorted(expected)


def test_a_term_that_gives_an_entity_away_is_found_and_removed(spark):
    said = ["today {} wrote from {} again", "ask {} ({}) instead", "the mail of {}: {} bounced", "so {} has {} now"]
    texts = [s.format("Grumbleton", "g@corp.example") for s in said] + [f"today the mail bounced again, ask now {i}" for i in range(20)]
    texts += ["copied words near one@corp.example always"] * 9
    texts += ["someone wrote from there instead and has copied words near always"]  # words that also occur without an entity
    documents = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    clean = {r.doc_id: r for r in sanitised(spark, documents, "").collect()}
    assert len(clean) == len(texts) and clean[0].spans == "kept"
    assert clean[0].text == "today  wrote from <email> again"
    assert clean[4].text == texts[4] and clean[30].text == "copied words near <email> always"


def test_entities_of_one_or_two_texts_are_judged(spark):
    # Names and addresses are made up for the test.
    texts = ["ask Grumbleton at g@corp.example", "ask Wimblish at w@corp.example", "now Wimblish has w@corp.example", "now ask has"] + ["ask now has"] * 3
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitised(spark, documents, "").collect()}
    assert [clean[i] for i in range(4)] == ["ask  at <email>", "ask  at <email>", "now  has <email>", "now ask has"]


def test_disclosing_terms_go_wherever_they_occur(spark):
    # The name and the address are made up for the test.
    far = "now ask has " * 30
    texts = [f"Wimblish {far}w@corp.example", f"w@corp.example {far}Wimblish", "ask Wimblish now", "now ask has", "has ask now"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitised(spark, documents, "").collect()}
    assert clean == {0: f" {far}<email>", 1: f"<email> {far}", 2: "ask  now", 3: "now ask has", 4: "has ask now"}


def test_overlaps_nulls_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "call +1.2.3.4.567890 now"), (None, None), (2, ""), (3, "call now")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in sanitised(spark, documents, "").collect()} == {1: "call <phone> now", None: None, 2: "", 3: "call now"}
    assert sanitised(spark, documents.where(F.lit(False)), "").count() == 0


@pytest.mark.parametrize("query", [personal_data])
def test_only_spark_expressions(spark, scratch, query):
    spark.createDataFrame([(1, "a@b.cd")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    plan = query(spark, scratch)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
