"""Personal data spans against plain regular expressions over the same texts."""

import re

from pyspark.sql import functions as F

from tablelearn.llm.personal_data import find_personal_data, redact_documents

# Made-up addresses, numbers and accounts; the card and account numbers are the usual published examples.
TEXTS = [
    None, "", " ", "no data here", "mail a.b@c.de or x@y.z_w@q.r, @a.b a@b", "a@b.com_x@y.z a@b@c.d",
    "ip 10.0.0.1 and 999.1.1.1 and 1.2.3.4.5.6.7.8 v1.2.3", "ip 0010.000255.1.256 1.1.1.1",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 12345678901234567890123", "4111111111111111 5 41 1",
    "call +1 (499) 555-6503 now +49 30 123456. +1 2 +44 20 7946 0958 0000 0000 0", "é🙂 +1 (499) 555-6503 🙂 a@b.co",
    "iban GB82 WEST 1234 5698 7654 32 bank DE89370400440532013000, GB83 WEST 1234 5698 7654 32",
    "ssn 123-45-6789", "part 123-45-6789", "+" * 50 + "1" * 5000 + " " + "a." * 3000, "a@" + "b." * 3000 + "c",
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                  "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()
            if ok:
                out.append((kind, m.start(), m.end()))
    return out


def test_base_spans_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    rows = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert [(s.kind, s.start, s.end) for s in rows[i] if s.kind in BASE] == plain(text), text


def test_checksums_and_context_decide_the_other_kinds(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {(r.doc_id, s.kind, TEXTS[r.doc_id][s.start:s.end]) for r in find_personal_data(docs).collect() for s in r.spans
             if s.kind not in BASE}
    assert found == {(12, "iban", "GB82 WEST 1234 5698 7654 32"), (12, "iban", "DE89370400440532013000"),
                     (13, "national_id", "123-45-6789")}


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "é a@b.co, +1 (499) 555-6503!", 5), (2, "clean", 5), (3, None, None), (2, "clean", 5)],
                                 "doc_id long, text string, n_chars int")
    rows = sorted((r.doc_id, r.text, r.n_chars) for r in redact_documents(docs).collect() if r.text)
    assert rows == [(1, "é [EMAIL], [PHONE]!", 19), (2, "clean", 5), (2, "clean", 5)]
    assert redact_documents(docs).count() == 4 and redact_documents(docs.limit(0)).count() == 0
