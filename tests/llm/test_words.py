"""Filter audit, spelling variants and fingerprints against brute force. All texts are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from starmart.llm import filter_audit, fingerprints

DOCS = "doc_id long, source string, text string, failed string, n long"


def audited(docs, labels):
    """The same figures from every order applied document by document."""
    rows = {}
    first = {}
    for d in docs:
        first[d[2] or ""] = min(first.get(d[2] or "", d[0]), d[0])
    fails = []
    for doc_id, source, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        of = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id,
        }
        fails.append((source or "", {f for f in of if of[f]}, labels.get(doc_id, (None, None))))
    for part in {f[0] for f in fails}:
        own = [f for f in fails if f[0] == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in d[1] for d in own) - len(gone), sum(d[1] == {f} for d in own),
                    sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone),
                )
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                rows[part, "".join(order), step] += (shapley[f],)
    return rows


def test_filter_audit_equals_all_orders_applied(spark):
    rnd = random.Random(5)
    good = lambda: " ".join(rnd.choice("abcdefgh") * rnd.randint(1, 40) for _ in range(250))
    texts = [None, "", "a", good(), "A" + good(), good() + " 5%", "x " * 300, "X$ " * 300, good().upper()]
    docs = [(i, rnd.choice([None, "", "web", "wiki"]), rnd.choice(texts + [good()]), None, None) for i in range(150)]
    docs += docs[:3]  # repeated rows
    labels = {i: (rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 160, 2)}
    got = filter_audit.filter_interactions(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    ).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == audited(docs, labels) and len(got) == 600 * 3


def test_filter_audit_of_nothing_and_of_a_row_without_id(spark):
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(spark.createDataFrame([], DOCS), labels).isEmpty()
    rows = filter_audit.filter_interactions(spark.createDataFrame([(None, "s", "a", "", 0), (1, "s", "a", "", 0)], DOCS), labels)
    assert rows.where("filter_order = 'EABCD' and step = 1").first().removed == 1


def distance(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]


@pytest.fixture(scope="module")
def prose():
    rnd = random.Random(8)
    words = ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(3, 8))) for _ in range(3000)]
    return [(3 * i, " ".join(["the"] + rnd.choices(words, k=rnd.choice([60, 300, 900])))) for i in range(150)]


def test_fingerprints_stand_edits_and_tell_documents_apart(spark, prose):
    docs = [*prose, (500, prose[0][1]), (501, prose[0][1]), (502, None), (503, ""), (504, "x"), (505, "?" * 70_000)]
    rnd = random.Random(9)
    rows = spark.createDataFrame(rnd.sample(docs, len(docs)), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.edit_resistance(rows).collect()}
    assert len(got) == len(docs)
    for (doc_id, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        text, after, r = text or "", after or "", got[doc_id]
        kept = len(text) - len(text) // 4
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256((text[:kept] + after[: len(text) // 4]).encode()).hexdigest()
        assert (r.fingerprint == got[500].fingerprint) == (text == docs[0][1])
    # Three quarters of the words stay, which are about 0.6 of all terms of both texts.
    alike = [got[i].near_edited for i, _ in prose]
    assert 0.55 < sum(alike) / len(alike) < 0.65
    assert all(got[i].near_edited > got[i].near_next + 0.1 for i, _ in prose[:-1]) and got[500].near_next == 1


def test_an_edited_text_has_the_fingerprint_that_it_has_as_a_document(spark):
    docs = [(1, "Straße ΑΣ.Β one_two e\u0301te\u0301 three fourfive"), (2, "sixteen x, y"), (3, "İ Σ" * 9)]
    edited = [(i, a[: len(a) - len(a) // 4] + b[: len(a) // 4]) for (i, a), (_, b) in zip(docs, docs[1:] + docs[:1])]
    table = bytes(fingerprints.LEXICON_BITS // 8)
    whole = fingerprints.Fingerprinter(table)
    got = fingerprints.edit_resistance(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    # With so few documents no term is in the lexicon, so all terms count.
    assert {r.doc_id: r.edited_fingerprint for r in got} == {i: whole.fingerprint(t) for i, t in edited}
    assert {r.doc_id: r.fingerprint for r in got} == {i: whole.fingerprint(t) for i, t in docs}


def test_fingerprints_of_odd_tables(spark):
    schema = "doc_id long, text string, chunk string, closing string"
    assert fingerprints.edit_resistance(spark.createDataFrame([], schema)).isEmpty()
    (one,) = fingerprints.edit_resistance(spark.createDataFrame([(7, "some words here", "", "")], schema)).collect()
    assert one.near_next == 1
    rows = fingerprints.edit_resistance(spark.createDataFrame([(None, "a b", "", ""), (1, "c", "", ""), (1, "d", "", ""), (1, "c", "", "")], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 3), (1, 1), (1, 1), (1, 1)]
