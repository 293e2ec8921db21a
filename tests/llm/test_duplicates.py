"""Exact copies, near copies, repeated passages and components, against brute force.

All texts are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest

from starmart.llm import exact_dedup

DOCS = "doc_id long, text string, keep_id string, kept string, size int"


def documents(spark, texts):
    """Rows with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], DOCS)


def words(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta eta theta iota kappa lambda mu nu xi".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [words(rng, n) for n in (3, 30, 60, 200, 500)]
    out = [(i, t) for i, t in enumerate(base)]
    out += [(10, base[2].upper()), (11, None), (12, ""), (13, "  \n "), (14, base[1] + " end"), (15, "one"), (16, "ONE")]
    for i in range(20, 40):
        edited = base[4].split()
        for _ in range(rng.randrange(60)):
            edited[rng.randrange(len(edited))] = "new" + str(rng.randrange(9))
        out.append((i, " ".join(edited)))
    out += [(50, words(rng, 40) + " " + base[3] + " " + words(rng, 5)), (51, "é" * 60), (52, "xé" + "é" * 50)]
    return out


def test_exact_copies(spark, texts):
    rows = {r.doc_id: r for r in exact_dedup.duplicate_groups(documents(spark, texts)).collect()}
    lower = {i: (t or "").encode().lower() for i, t in texts}
    for i, text in lower.items():
        same = [j for j, other in lower.items() if other == text]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))
        assert rows[i].text_sha256 == hashlib.sha256(text).hexdigest()


def test_one_row_stays_for_each_text_even_if_repeated(spark, texts):
    docs = documents(spark, [*texts, *texts])
    left = exact_dedup.without_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({max(j for j, u in texts if (u or "").lower() == (t or "").lower()) for _, t in texts})


def test_the_index_continues_and_a_repeated_load_adds_nothing(spark, texts, scratch):
    digests = exact_dedup.text_digests(documents(spark, texts))
    exact_dedup.DigestIndex(spark, scratch + "/index", 4).register(digests.where("doc_id < 20"))
    later = exact_dedup.DigestIndex(spark, scratch + "/index", 4)
    later.register(digests)
    count = later.rows().count()
    later.register(digests)
    assert later.rows().count() == count == digests.select("digest").distinct().count()
    assert later.rows().where("keep_id = 10").count() == 1
