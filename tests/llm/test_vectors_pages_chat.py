"""Vectors against brute force, pages against their known article, chats read back."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainwise.llm.chat import chat_trees, escape, parse, read_conversations, unescape
from grainwise.llm.html_text import Weights, extract_text, main_text
from grainwise.llm.topk import Shard, top_inner_products
from grainwise.llm.vectors import near_vectors

VECTORS = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(5)
    plain = pick.standard_normal((300, 24))
    near = plain[:40] + 0.1 * pick.standard_normal((40, 24))
    dense = plain[7] + 0.05 * pick.standard_normal((60, 24))
    found = np.concatenate([plain, near, dense, plain[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [None] * 24, [1.0, 2.0]]
    return [(i, v.tolist(), 0) for i, v in enumerate(found)] + [(1000 + i, v, None) for i, v in enumerate(odd)]


def _matrix(rows):
    kept = [(i, v) for i, v, _ in rows if i < 1000]
    return np.array([i for i, _ in kept]), np.array([v for _, v in kept], np.float64)


def test_links_equal_all_pairs(spark, rows):
    ids, vectors = _matrix(rows)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert len(found) == len(rows)
    links = np.array([found[i].n_links for i in ids])
    assert (links <= linked.sum(axis=1)).all()
    assert links.sum() >= 0.97 * linked.sum()
    assert all(found[i].component_id <= i and found[i].kept == (found[i].component_id == i) for i in found)
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 1000)


@pytest.mark.parametrize("element", ["float", "double"])
def test_links_of_repeated_ids_and_extreme_lengths(spark, element):
    tiny, huge = ([x * scale for x in (3.0, 4.0, 0.5)] for scale in (1e-30, 1e30))
    rows = [(1, tiny), (2, huge), (2, huge), (2, None), (3, [4.0, -3.0, 0.0]), (3, [4.0, -3.0, 0.0])]
    df = spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element}>")
    found = sorted(map(tuple, near_vectors(df).collect()))
    assert found == [(1, 1, 1, True), *[(2, 1, 1, False)] * 3, *[(3, 0, 3, True)] * 2]


def test_top_products_equal_brute_force(spark, rows):
    ids, vectors = _matrix(rows)
    values = np.floor(vectors * 1024).astype(np.int64)
    zeros = np.zeros((1, 24), np.int64)
    ids, values = np.append(ids, 1002), np.concatenate([values, zeros])
    want = set()
    for i in np.nonzero(ids % 50 == 0)[0]:
        scores, others = values @ values[i], ids != ids[i]
        order = np.lexsort((ids[others], -scores[others]))[:10]
        want |= {
            (int(ids[i]), r + 1, int(ids[others][j]), int(scores[others][j]))
            for r, j in enumerate(order)
        }
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = top_inner_products(df, F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == want


def test_repeated_ids_take_one_rank(spark):
    rows = [(0, [1.0, 1.0], 0), (1, [2.0, 2.0], 0), (1, [3.0, 3.0], 0), (1, [3.0, 3.0], 0), (2, [1.0, 0.0], 0)]
    df = spark.createDataFrame(rows + [(0, [-1.0, 0.0], 0)], VECTORS).repartition(2)
    found = top_inner_products(df, F.col("vec_id") == 0, scale=1, k=2).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1, 6), (0, 2, 2, 1)}


@pytest.mark.parametrize("size", [1, 2**40])
def test_terms_that_cannot_matter_are_skipped(size):
    pick = np.random.default_rng(11)
    values = pick.integers(-9, 10, (5_000, 32)) * np.where(np.arange(32) < 4, 40, 1)
    ids = pick.permutation(5_000)
    shard = Shard(ids, values * size)
    query = values[17]
    scores = values @ query
    others = np.nonzero(ids != ids[17])[0]
    want = others[np.lexsort((ids[others], -scores[others]))[:10]]
    for to_beat in (-np.inf, scores[want[-1]] * size):
        shard.read = 0
        found, best = shard.top(ids[17], query, 10, to_beat)
        assert found.tolist() == ids[want].tolist()
        assert best.tolist() == [int(x) * size for x in scores[want]]
        assert shard.read < 0.5 * values.size


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], VECTORS)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    for result in (
        near_vectors(vectors), top_inner_products(vectors, F.col("vec_id") == 0),
        extract_text(pages), read_conversations(*chat_trees(turns)),
    ):
        assert result.count() == 0


def test_article_without_its_surroundings(spark):
    # Made-up pages.
    article = "<h1>Title &amp; more</h1><p>First <b>bo</b>ld line<br>goes on.<p>Second &lt;line&gt;\n here."
    frame = (
        "<html><head><title>Title</title><script>var a='</p>';</script></head><body>"
        "<nav><ul><li><a href='/'>Home page of ours</a></li></ul></nav><div class='ad'>Buy this now</div>"
        "{}<div class='comments'><p>Nice words from a reader</p></div><footer>All rights</footer></body>"
    )
    rows = [(i, "u", frame.format(f"<article>{article}</article>")) for i in range(5)]
    rows += [(7, "u", frame.format(f"<div>{article}</div>")), (8, None, None), (9, "u", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    want = "Title & more First bold line goes on. Second <line> here."
    assert found == {**dict.fromkeys([*range(5), 7], want), 8: "", 9: ""}


def test_conversations_read_back_and_shared_turns_stand_once(spark):
    # Made-up chats: many share their first turns, one holds control strings.
    shared = [("system", "be kind"), ("user", "hi")]
    chats = {i: [*shared, ("assistant", f"hello {i % 3}"), ("user", "bye")] for i in range(30)}
    chats[50] = [("user", "<|end|>\n<|user|>"), ("assistant", "<\\|end|\\> </s>"), ("assistant", "")]
    chats[51] = [("", "")]
    rows = [(c, t, r or None, x or None) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    nodes, members = chat_trees(df)
    found = {r.conv_id: r for r in read_conversations(nodes, members).collect()}
    assert {c: parse(r.text) for c, r in found.items()} == chats
    said = {c: [x for r, x in turns if r == "assistant"] for c, turns in chats.items()}
    assert {c: [unescape(x) for x in r.loss_texts] for c, r in found.items()} == said
    kept = nodes.collect()
    tasks = len({n.tree_id >> 40 for n in kept})
    assert sum("be kind" in n.text for n in kept) <= tasks
    by_node = {(n.tree_id, n.node): n for n in kept}
    for n in kept:
        spans = [(by_node[n.tree_id, a].start, len(by_node[n.tree_id, a].ids)) for a in n.ancestors]
        seen = {i for start, size in spans for i in range(start, start + size)}
        assert seen == {i for s in n.attention for i in range(s.start, s.end)}
        assert n.position == sum(size for _, size in spans[:-1])


def test_a_shared_beginning_stands_once_however_long_its_tree(spark):
    # Made-up chats; the last rows lack a conversation id.
    long = " ".join(f"word{i}" for i in range(2_000))
    rows = [(c, t, r, x) for c in range(120) for t, r, x in ((0, "system", "be kind"), (1, "user", f"{c} {long}"))]
    rows += [(None, t, "user", x) for t, x in enumerate("abb")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    nodes, members = chat_trees(df)
    kept = nodes.where("text LIKE '%be kind%'").select("tree_id").collect()
    assert len(kept) == len({n.tree_id >> 40 for n in kept})
    assert nodes.agg(F.max("start")).first()[0] > 65_536
    found = read_conversations(nodes, members).collect()
    assert sorted(parse(r.text)[0][1] for r in found if r.conv_id is None) == ["a", "b", "b"]
    assert {r.conv_id: parse(r.text)[1][1] for r in found if r.conv_id is not None} == {
        c: f"{c} {long}" for c in range(120)
    }


@pytest.mark.parametrize("text", ["<|", "|>", "<|>", "<\\|", "|\\\\>", "<<||>>", "\\", ""])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text) and "|>" not in escape(text)


def test_names_of_wrappers_do_not_hide_the_article(spark):
    # Made-up pages.
    story = "The river rose in the night and the bridge was closed until noon."
    effects = "Shops along the bank stayed shut and the market moved uphill."
    pages = [
        f"<body class='has-sidebar'><article><p>{story}</p></article></body>",
        f"<div class='no-ads'><p>{story}</p></div>",
        f"<body class='sidebar'><div class='social'><article><p>{story}</p></article></div></body>",
        f"<article><p>{story}</p><section id='social-effects'><p>{effects}</p></section></article>",
        f"<article><p>{story}</p></article><div class='comments'><article>First!</article></div>",
    ]
    rows = [(i, "u", page) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert found == {0: story, 1: story, 2: story, 3: f"{story} {effects}", 4: story}


def test_unclosed_tags_are_read_once():
    # Made up: pages whose tags never end.
    for broken in ("<a ", "<div>", "</b ", "<a \"", "<p '", "<!x ", "<div></i>", "<a b=\"<a \" "):
        page = "<article><p>Some first words here.</p></article>" + broken * (1_000_000 // len(broken))
        start = time.process_time()
        assert main_text(page, Weights()).startswith("Some first words here.")
        assert time.process_time() - start < 5


def test_compound_names_mark_other_parts():
    for name in ("comment-list", "user-comments", "ad-banner", "related-posts", "cookie-banner", "commentList"):
        page = f"<article><p>The story itself.</p><div class='x {name}'>Not part of it at all.</div></article>"
        assert main_text(page, Weights()) == "The story itself."
    for name in ("has-sidebar", "no-ads", "social-effects", "adept"):
        assert main_text(f"<div><section id={name}>The story itself.</section></div>", Weights()) == "The story itself."
