"""Encoding, chat formatting, page texts, licences, mixing, toxicity and neighbours.

All texts, pages and conversations are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import bpe, chat, licences, main_text, mixing, neighbours, toxicity


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_joined_halves_encode_like_the_whole(definition):
    tokenizer = Tokenizer.from_str(definition)
    encoder = bpe.LongTextEncoder(tokenizer, leaf_chars=40, window_chars=4)
    rng = random.Random(3)
    for k in range(1500):
        kind = rng.choice(["abcdefghijklmnopqrstuvwxyz", "theandstion", "a", "'sтест éе́ñ😀'll're!<|endoftext|>12", "!?'s"])
        text = "".join(rng.choice(kind) for _ in range(rng.randrange(300))) + "<|endoftext|>" * (k % 5 == 0) + "tail" * (k % 7)
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_encode_and_decode(spark, definition):
    texts = ["Hello, World", None, "", " \t\n", "x" * 20_000, "á b\u0085c\x1dd", "it's  <|endoftext|> ok", "Hello, World"]
    rows = bpe.encode_documents(spark.createDataFrame([(i, t, [0]) for i, t in enumerate(texts)], "doc_id long, text string, token_ids array<int>")).collect()
    tokenizer = Tokenizer.from_str(definition)
    assert len(rows) == len(texts)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_event_logs_fold_and_read_back(spark):
    end = "</s>[INST] ok [/INST] \\l <<ROLE>>"
    log = [
        (1, 0, 0, "start", "user", None), (1, 0, 1, "delta", None, "draft"), (1, 0, 2, "edit", None, end), (1, 0, 2, "edit", None, end),
        (1, 1, 3, "start", "assistant", None), (1, 1, 4, "delta", None, "no"), (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Hel"), (1, 1, 7, "delta", None, "lo" + end), (2, 0, 0, "start", None, None), (2, 1, 1, "start", "to<s>ol", "x"),
    ]
    messages = chat.final_messages(spark.createDataFrame(log, "conv_id long, message long, seq long, event string, role string, text string"))
    assert sorted(map(tuple, messages.collect())) == [(1, 0, "user", end), (1, 1, "assistant", "Hello" + end), (2, 0, "", ""), (2, 1, "to<s>ol", "")]
    parts = {r.conv_id: r for r in chat.format_conversations(messages).collect()}
    assert [t[:2] for t in chat.parse_turns(parts[1].formatted)] == [("user", end), ("assistant", "Hello" + end)]
    assert [t[:2] for t in chat.parse_turns(parts[2].formatted)] == [("", ""), ("to<s>ol", "")]
    (loss,) = parts[1].loss
    assert chat.unescape(parts[1].formatted[loss.start : loss.end]) == "Hello" + end
    back = {r.conv_id: r for r in chat.read_back(chat.format_conversations(messages)).collect()}
    assert (back[1].n_turns, back[1].loss_chars, back[2].loss_chars) == (2, len("Hello" + end), 0)
    assert chat.read_back(chat.format_conversations(messages.limit(0))).count() == 0


def page(i, body):
    return (i, f"https://news.example/{i}", f"<html><head><title>News {i}</title><script>var a='<p>';</script></head><body>{body}", "x")


def test_page_texts(spark):
    bar = "<div class=top>The Example News</div><ul><li><a href=/a>Home</a><li><a href=/b>World</a></ul>"
    pages = [page(i, f"{bar}<div><h1>Title {i}</h1><p>Some  <b>bo</b>ld &amp; long\ntext {i}<p>More {i}<br>here</div><div class=comments>Nice!</div>") for i in range(8)]
    pages += [page(20, f"{bar}<main><article><h2>One</h2><p>two<aside>ad</aside></article></main><footer>end"), (21, None, None, "x"), (22, "no url", "plain text", "x")]
    rows = {r.page_id: r for r in main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    for i in range(8):
        assert rows[i].text == f"Title {i}\n\nSome bold & long text {i}\n\nMore {i} here"
    assert (rows[20].text, rows[21].text, rows[22].text, rows[22].n_chars) == ("One\n\ntwo", "", "plain text", 10)


@pytest.mark.parametrize("start", ["<div class='content has-sidebar'>", "<article class='post comments-open'>", "<form action=/><div>"])
def test_layout_named_after_its_parts_keeps_the_article(spark, start):
    rest = "<div class=sidebar>Ads</div><nav><a href=/>Home</a></nav>"
    pages = [page(i, f"{start}<h1>Title {i}</h1><p>A long enough text {i}</p>{rest}") for i in range(6)]
    rows = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"Title {i}\n\nA long enough text {i}" for i in range(6)}


def test_wrappers_do_not_grow_with_ids_of_single_pages(spark):
    name = lambda i, k: "".join(chr(97 + int(c)) for c in f"{i}{k}")
    pages = [("h", "<div class=body>" + "".join(f"<h2 id='on-{name(i, k)}'>T{i}</h2><p>text {i} {k}</p>" for k in range(5)) + "</div>") for i in range(30)]
    (row,) = main_text.host_wrappers(spark.createDataFrame(pages, "host string, html string")).collect()
    # Neighbouring headings and paragraphs are one node.
    assert row.wrapper.count('"p"') == 1 and "h2" not in row.wrapper and '"div.body"' in row.wrapper and "on-" not in row.wrapper


def texts_of(spark, bodies):
    rows = spark.createDataFrame([page(i, b) for i, b in enumerate(bodies)], "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in main_text.main_texts(rows).collect()}


def test_a_long_menu_beside_a_short_article(spark):
    menu = "<ul>" + "".join(f"<li><a href=/{k}>Section number {k}</a></li>" for k in range(12)) + "</ul>"
    got = texts_of(spark, [f"<div id=page>{menu}<div class=text><h1>Title {i}</h1><p>Short text {i}.</p></div></div>" for i in range(8)])
    assert got == {i: f"Title {i}\n\nShort text {i}." for i in range(8)}


@pytest.mark.parametrize("start, middle, end", [("<article>", "", "</article>"), ("<div class=text>", "</div>", ""), ("<article>", "</article>", "")])
def test_comments_longer_than_the_article_go(spark, start, middle, end):
    comments = lambda i: "<div class=comments><h2>Comments</h2>" + f"<p>A reader's long remark on number {i}, at length.</p>" * 9 + "</div>"
    got = texts_of(spark, [f"{start}<h1>Title {i}</h1><p>Text {i}.</p>{middle}{comments(i)}{end}" for i in range(8)])
    assert got == {i: f"Title {i}\n\nText {i}." for i in range(8)}


def test_a_notice_on_all_pages_goes_but_not_from_a_marked_article(spark):
    body = lambda i: f"<h1>Title {i}</h1><p>Text {i}.</p><p>We use your data as our terms say.</p><p>More {i}.</p>"
    got = texts_of(spark, [f"<div>{body(i)}</div>" for i in range(8)])
    assert got == {i: f"Title {i}\n\nText {i}.\n\nMore {i}." for i in range(8)}
    got = texts_of(spark, [f"<article>{body(i)}</article>" for i in range(8)])
    assert got[3] == "Title 3\n\nText 3.\n\nWe use your data as our terms say.\n\nMore 3."


def test_very_deep_and_very_long_pages(spark):
    deep = "<div>" * 10_000 + "inner" + "</div>" * 5_000 + "middle" + "</div>" * 5_000 + "<p>last"
    long = lambda n: "<div>" + "".join(f"<h2>Part {k}</h2><p>text {k}</p><ul><li>item {k}</ul>" for k in range(n)) + "</div>"
    got = texts_of(spark, [deep, long(5_000), long(4_000), "<p>" * 5_000 + "end"])
    assert got[0] == "inner\n\nmiddle\n\nlast" and got[3] == "end"
    assert got[1] == "\n\n".join(f"Part {k}\n\ntext {k}\n\nitem {k}" for k in range(5_000))


def test_no_pages(spark):
    assert texts_of(spark, []) == {}


def test_tree_matching_counts_pairs_in_order():
    tree = lambda label, *children: (label, children)
    a, b = tree("r", tree("p"), tree("d", tree("p")), tree("q")), tree("r", tree("d", tree("p")), tree("p"), tree("q"))
    assert main_text.matching(a, b) == 4 and main_text.matching(a, tree("s")) == 0


def test_licences_are_stated_or_inherited(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [("a/LICENSE", gpl), ("a/x.txt", "text"), ("a/b/c/y.txt", None), ("a/b/z.txt", f"text\n{mit}\nmore"), ("a/b/COPYING", mit),
             ("ab/x.txt", "a driver's licence is no software licence"), (None, mit), ("top.txt", "")]
    rows = {r.path: r for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    got = {p: (r.licence, r.inherited) for p, r in rows.items()}
    assert got["a/x.txt"] == ("GPL-3.0", True) and got["a/b/c/y.txt"] == ("MIT", True) and got["a/b/z.txt"] == ("MIT", False)
    assert got["ab/x.txt"] == got["top.txt"] == (None, False) and rows["a/b/c/y.txt"].stated_in == "a/b"


@pytest.mark.parametrize("name", ["LICENSE-MIT", "MIT-LICENSE.txt", "LICENSES/MIT.txt", "license.md", "COPYING"])
def test_names_of_licence_files(spark, name):
    files = [(f"a/{name}", MIT_FILE), ("a/b/x.txt", "text"), ("c/license_check.py", MIT_FILE), ("c/x.txt", "text")]
    rows = {r.path: r for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert (rows["a/b/x.txt"].licence, rows["a/b/x.txt"].stated_in, rows["c/x.txt"].licence) == ("MIT", "a", None)


MIT_FILE = """MIT License

Copyright (c) 2021 Jo Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
LGPL_HEADER = """/* frob.c - frobs things
 * Copyright (C) 2009 Jo Example
 *
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * Lesser General Public License for more details.
 */
int main(void) { return 0; }
"""


def test_standard_licence_files_and_headers(spark):
    """The usual wording, with made-up owners."""
    gpl = LGPL_HEADER.replace("Lesser ", "").replace("version 2.1", "version 3").replace("library", "program")
    files = [("m/LICENSE", MIT_FILE), ("m/src/a.py", "x = 1"), ("t/LICENSE", "MIT License"), ("t/a.py", ""), ("l.c", LGPL_HEADER), ("g.c", gpl),
             ("s.py", "#!/usr/bin/python\n# SPDX-License-Identifier: Apache-2.0\nx = 1"), ("u.py", "# SPDX-License-Identifier: EPL-2.0\nx = 1")]
    rows = licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {
        "m/LICENSE": "MIT", "m/src/a.py": "MIT", "t/LICENSE": "MIT", "t/a.py": "MIT", "l.c": "LGPL-2.1", "g.c": "GPL-3.0", "s.py": "Apache-2.0", "u.py": None,
    }


def test_a_mix_keeps_to_its_targets(spark):
    rng = random.Random(5)
    docs = [(i, "w " * rng.randrange(300), rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(300)] + [(900, None, "b", 0), (901, "", "empty", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    rows = mixing.document_shares(df).collect()
    assert len(rows) == len(docs) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    of = {d[0]: d for d in docs}
    total = sum(r["size"] for r in rows)
    targets = {}
    for source in {d[2] for d in docs}:
        own = [r for r in rows if of[r.doc_id][2] == source]
        targets[source] = own[0].target
        assert own[0].source_size == sum(r["size"] for r in own)
        assert own[0].target <= 2 * own[0].source_size and abs(sum(r.taken for r in own) - own[0].target) <= 64
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.document_shares(df).collect()))
    mixed = {}
    for r in mixing.mixed_documents(df).collect():
        mixed[r.doc_id] = mixed.get(r.doc_id, 0) + len(r.text.split())
    assert mixed == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixing.document_shares(df.limit(0)).count() == 0


def test_weights_go_to_sources_in_code_point_order(spark):
    docs = [(i, "w " * 100, s) for i, s in enumerate(["b", "a", None, "B"] * 50)]
    rows = mixing.document_shares(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    # 30,000 words by weights 5 (B), 2 (a), 1 (b) and 5 (none), at most 10,000 for each source.
    targets = {docs[r.doc_id][2]: r.target for r in rows}
    assert targets == pytest.approx({"B": 10_000, None: 10_000, "a": 20_000 / 3, "b": 10_000 / 3})


def test_rows_that_repeat_an_id_keep_to_the_limit(spark):
    docs = [(1, f"a{k} " * 10, "s") for k in range(4)] + [(2, "w " * 1000, "t")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.document_shares(df).collect()
    assert len(rows) == 5 and all(r.taken <= 2 * r["size"] for r in rows)
    mixed = [r.text.split() for r in mixing.mixed_documents(df).collect() if r.doc_id == 1]
    assert sum(map(len, mixed)) == sum(r.taken for r in rows if r.doc_id == 1)
    assert all(len(set(words)) == 1 for words in mixed) and len(mixed) <= 8


def test_the_smallest_sources_reach_their_targets(spark):
    docs = [(i, "w " * 5000, "large") for i in range(400)] + [(1000 + i, "w " * (11 + i), f"small {i:02}") for i in range(40)]
    rows = mixing.document_shares(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    small = [r for r in rows if r.doc_id >= 1000]
    assert len(small) == 40 and all(r.taken == round(r.target) for r in small)
    assert sum(r.taken for r in rows if r.doc_id < 1000) == round(next(r.target for r in rows if r.doc_id < 1000))


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(6)
    insults = ["blorgface", "snivelwort", "grumblat"]  # made-up insults
    clean = ["".join(rng.choice(["ta", "ri", "mo", "ne", "lu", "sha"]) for _ in range(rng.randrange(1, 5))) for _ in range(400)]
    docs = []
    for i in range(600):
        words = [rng.choice(clean) for _ in range(rng.randrange(5, 60))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        docs.append((i, " ".join(words), i % 4 == 0))
    docs += [(1000, None, False), (1001, "", False), (1002, "ta ri b-l-o-r-g-f-a-c-e mo", True), (1003, "ri b l o r g f a c e ta", True), (1004, "ri snivelwortt ta", True)]
    df = spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t), 0.0) for i, _, t in docs if i < 1000], "doc_id long, toxic int, score double")
    rows = {r.doc_id: r for r in toxicity.toxicity_scores(df, labels).collect()}
    judged = [(rows[i].predicted == 1) == toxic for i, _, toxic in docs if rows[i].held_out or i >= 1000]
    assert len(rows) == len(docs) and np.mean(judged) > 0.97 and all(0 <= r.score <= 1 for r in rows.values())
    assert toxicity.without_toxic(df.limit(0), labels).count() == 0
    assert toxicity.without_toxic(df, labels.limit(0)).count() == len(docs)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((600, 16)).astype(float)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)] + [(1000, None, 0.0), (1050, [0.0] * 16, 0.0), (1100, [float("nan")] * 16, 0.0), (1150, [None] * 16, 0.0), (1200, [1.0], 0.0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    assert {r.query_id for r in found} == {*range(0, 600, 50)}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -9
        best = np.lexsort((np.arange(600), -cosine))[:5]
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        hits += len(set(best) & set(mine))
        if q == 100:
            assert mine == [101, 102, 103, 104, 105]
    assert hits >= 0.9 * 60
