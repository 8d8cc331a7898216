"""Scans that find spans in texts: personal data, secrets and licences."""

import hashlib
import random
import re

from llm.rows import no_documents, odd_documents, words
from pyspark.sql import functions as F

from staylens.llm import licenses, personal_data, secrets
from staylens.llm.license_rules import RULES

# All addresses, numbers and credentials in this file are made up for the tests.
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_personal(kind, found):
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def test_personal_data_equals_plain_patterns():
    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choice("0123456789.@+- a()b4%1.") for _ in range(rng.randint(0, 50)))
        expected = {
            (kind, m.start(), m.end()) for kind, p in PERSONAL.items() for m in re.finditer(p, text) if _is_personal(kind, m[0])
        }
        assert {s for s in personal_data.find_in_text(text) if s[0] in PERSONAL} == expected, text


def test_personal_data_cues_and_masking():
    text = "IBAN DE89 3704 0044 0532 0130 00, ssn 123-45-6789, see https://ann:pw@host.org or ann@host.org"
    assert [text[s:e] for _, s, e in sorted(personal_data.find_in_text(text), key=lambda x: x[1])][:2] == [
        "DE89 3704 0044 0532 0130 00",
        "123-45-6789",
    ]
    assert personal_data.mask_text("mail é ann@host.org now") == "mail é [EMAIL] now"
    assert personal_data.find_in_text(personal_data.mask_text(text)) == []


def test_personal_data_of_odd_rows(spark):
    docs = odd_documents(spark, "ann@host.org", "x" * 300_000 + "@" + "y" * 1000)
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == 7 and rows[0]["row"] == "kept"
    assert [len(r.personal_data) for r in rows] == [1, 0, 0, 0, 0, 1, 1]
    assert personal_data.mask_personal_data(docs).collect()[2].text is None
    assert personal_data.find_personal_data(no_documents(spark)).count() == 0


def test_secrets_equal_plain_patterns():
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    parts = ["password", "Secret", "=", ":", " ", "token", "api_key", "AKIA", "ABCDEFGHIJKL", "0123456789ab", "deadbeef", "'", "ſecret", "-"]
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        expected = {("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12}
        expected |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18}
        expected |= {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16}
        assert {x[:3] for x in secrets.find_in_text(text) if x[0] in secrets.BASE_KINDS} == expected, text


def test_widely_copied_secrets_are_examples(spark):
    example, own = "password = fromthemanual1", "token: onlyoneownerhas1"
    rows = [(i, f"use {example}", "en", f"src{i}") for i in range(4)] + [(9, own, "en", "src1"), (10, own, "en", "src1"), (11, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(docs).collect()}
    assert found[11] == []
    assert [(s.owners, s.repositories, s.live) for s in found[0]] == [(4, 4, False)]
    assert [(s.owners, s.repositories, s.live) for s in found[9]] == [(1, 2, True)]
    assert found[9][0].value == hashlib.sha256(b"onlyoneownerhas1").hexdigest()


def test_secrets_copied_within_one_source_are_examples(spark):
    rows = [(i, "password = fromthemanual1", "en", "src1") for i in range(40)] + [(50, "token: onlyonedocument1", "en", "src1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.secrets[0] for r in secrets.find_secrets(docs).collect()}
    assert (found[0].owners, found[0].repositories, found[0].live) == (1, 40, False) and found[50].live


def test_secrets_of_odd_rows(spark):
    rows = secrets.find_secrets(odd_documents(spark, "secret=abcdefghijklmn", "plain")).collect()
    assert sorted(len(r.secrets) for r in rows) == [0, 0, 0, 0, 1, 1, 1] and rows[0]["row"] == "kept"
    assert secrets.find_secrets(no_documents(spark)).count() == 0


def test_each_license_rule_has_its_keyword_in_place():
    assert len(RULES) > 200
    for rule in RULES:
        plain = re.sub(r"\[sc\]", "s", rule.pattern)
        lead = re.split(r"[(\[?]", plain)[0].split(" ")
        if len(lead) > rule.before + 1:
            assert lead[rule.before] == rule.keyword, rule


def test_license_phrases_equal_a_plain_search(spark):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rng = random.Random(3)
    parts = ["CC", "by", "BY-NC", "4.0", "General", "public", "License", "gnu", "all", "rights", "reserved.", "é", "mit", "under the", "\n"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    found = licenses.find_licenses(odd_documents(spark, *texts)).select("text", "licenses", "row").collect()
    assert len(found) == 305 and found[0]["row"] == "kept"
    for row in found:
        own = words(row.text)
        expected = [
            (i, label) for phrase, label in phrases.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()
        ]
        assert row.licenses.n_words == len(own)
        assert sorted((x.start, x.label) for x in row.licenses.found if x.priority == 3) == sorted(expected)


def test_contained_license_detections_are_dropped(spark):
    docs = spark.createDataFrame([(1, "Under the GNU General Public License, version 3. Apache License 2.0")], "doc_id long, text string")
    found = licenses.find_licenses(docs).select(F.explode("licenses.found").alias("x")).select("x.*").collect()
    assert [(r.label, r.start, r.end) for r in found] == [("gpl-3.0", 2, 8), ("gpl", 3, 6), ("apache-2.0", 8, 12)]
    assert licenses.find_licenses(no_documents(spark)).count() == 0
