"""Document operations against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import cut_repeats, drop_near_copies
from grainwise.llm.bpe import ChunkEncoder, decode_documents, encode_documents
from grainwise.llm.components import connected_components
from grainwise.llm.packing import pack_documents
from grainwise.llm.quality import quality_scores
from grainwise.llm.repeats import remove_repeats
from grainwise.llm.simhash import fingerprint, simhash_groups
from grainwise.llm.tokens import default_tokenizer
from grainwise.llm.toxicity import ExampleIndex, toxicity_scores
from tests.llm.conftest import invent

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "s", None if t is None else len(t)) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_one_row_of_each_group_stays_without_or_with_repeated_ids(spark):
    # Made-up texts: two without an id, one stored twice under the same id, one copied.
    a, b, c, d = (invent(900 + i, 80) for i in range(4))
    rows = [(None, a), (None, b), (7, c), (7, c), (9, d), (8, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS)
    kept = drop_near_copies(spark, docs, "")
    expected = Counter([(None, a), (None, b), (7, c), (8, d)])
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == expected
    assert Counter((r.doc_id, r.text) for r in cut_repeats(spark, kept, "").collect()) == expected


def test_a_column_named_like_the_row_key_keeps_its_values(spark):
    rows = [(i, invent(950 + i, 60), "en", "s", 9, 100 - i) for i in range(5)]
    docs = spark.createDataFrame([*rows, rows[2]], f"{DOCS}, row_key int")
    assert sorted(map(tuple, drop_near_copies(spark, docs, "").collect())) == rows


def test_repeats_without_ids_or_under_one_id(spark):
    # Made-up texts of unlike words; two hold the same passage.
    shared = invent(970, 40)
    texts = [invent(960 + i, 60) for i in range(4)]
    texts += [f"{texts[0][:50]} {shared}", f"{shared} {texts[1][:50]}"]
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id bigint, text string")
        found = remove_repeats(docs.repartition(3), sketch_bits=20).collect()
        want = [*texts[:4], texts[0][:50].strip(), texts[1][:50].strip()]
        assert Counter(" ".join(r.text.split()) for r in found) == Counter(want)


def _groups(links: list[tuple[int, int]], nodes: set[int]) -> dict[int, int]:
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_a_long_path_a_star_and_a_cycle(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    links += [(-5, -6), (-6, -7), (-7, -5), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    nodes = {n for link in links for n in link} - {200}
    assert {r.node: r.component for r in found.collect()} == _groups(links[:-1], nodes)


def test_simhash_groups_equal_all_pairs(spark, docs, texts):
    prints = [(i, fingerprint(t and t.encode())) for i, t in texts]
    ids = {i for i, _ in prints if i is not None}
    links = [
        (a, b) for a, x in prints for b, y in prints
        if a is not None and b is not None and (x ^ y).bit_count() <= 2
    ]
    rows = simhash_groups(docs).collect()
    assert len(rows) == len(texts)
    low = _groups(links, ids)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == low
    assert {(r.doc_id, r.fingerprint) for r in rows} == {(i, f"{x:016x}") for i, x in prints}
    assert low[51] == low[52] == low[54] == 50


def test_repeated_windows_are_removed_as_by_counting_all(docs, texts):
    size = 35
    split = [(i, (t or "").encode().split()) for i, t in texts]
    counts = Counter(tuple(w[k : k + size]) for _, w in split for k in range(len(w) - size + 1))
    want = Counter()
    for i, words in split:
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            if counts[tuple(words[k : k + size])] > 1:
                gone[k : k + size] = [True] * size
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        want[(i, len(words), sum(gone), hashlib.sha256(kept).hexdigest())] += 1
    # A tiny sketch takes many windows for repeats: the exact pass must clear them.
    for bits in (20, 24):
        rows = remove_repeats(docs, sketch_bits=bits).collect()
        assert Counter((r.row.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows) == want
    assert {r.text for r in rows if r.row.doc_id in (50, 54)} == {None}


def test_encoding_equals_the_library_and_decodes_back(docs, texts, library):
    rows = decode_documents(encode_documents(docs)).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts]
    order = lambda x: (x[0] is None, x[0] or 0, x[2])
    assert sorted(((r.doc_id, r.ids, r.text) for r in rows), key=order) == sorted(want, key=order)


@pytest.mark.parametrize(
    "text", ["<|endoftext|> a  b", "a   b \n\n c", "it's 12 o'clock\t\tnow ", "日本" * 300, " ", "a  b"]
)
def test_chunk_joints_leave_no_trace(text, library):
    encoder = ChunkEncoder(default_tokenizer(), mean=16)
    ids = np.frombuffer(encoder.encode((text * 9).encode()), "<u4").tolist()
    assert ids == library.encode(text * 9, add_special_tokens=False).ids


def test_packing_places_every_id_once_without_padding(docs, texts, library):
    ids = defaultdict(list)
    for i, t in texts:
        ids[i].append(library.encode(t or "", add_special_tokens=False).ids + [1])
    pieces = pack_documents(docs, sequence_length=256).collect()
    assert sum(p.length for p in pieces) == sum(len(x) for found in ids.values() for x in found)
    for p in pieces:
        parts = [x[p.start : p.start + p.length] for x in ids[p.doc_id] if len(x) == p.doc_tokens]
        assert any(zlib.crc32(np.array(x, "<u4").tobytes()) == p.ids_crc32 for x in parts)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for found in sequences.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
        total = sum(n for _, n in found)
        assert total <= 256 and total & (total - 1) == 0


def test_nearest_examples_equal_brute_force():
    pick = np.random.default_rng(3)
    terms = [f"t{i}" for i in range(12)]
    examples = [Counter(pick.choice(terms, pick.integers(1, 9)).tolist()) for _ in range(300)]
    idf = np.append(1 + pick.random(12), 3.0)
    entries = [(i, int(t[1:]), n) for i, e in enumerate(examples) for t, n in sorted(e.items())]
    columns = [np.array(x) for x in zip(*entries)]
    index = ExampleIndex(*columns, 300, idf)
    vectors = []
    for e in examples:
        v = {t: (1 + np.log(n)) * idf[int(t[1:])] for t, n in e.items()}
        norm = np.sqrt(sum(w * w for w in v.values()))
        vectors.append({t: w / norm for t, w in v.items()})
    for q, (ids, scores) in zip(vectors, index.nearest(*columns, 300, 7), strict=True):
        cosines = [round(sum(w * v.get(t, 0) for t, w in q.items()), 12) for v in vectors]
        best = sorted((i for i in range(300) if cosines[i]), key=lambda i: (-cosines[i], i))[:7]
        assert ids.tolist() == best
        assert np.allclose(scores, [cosines[i] for i in best])


def test_clean_examples_and_plain_words_are_evidence(spark):
    # Made up: no word is found mostly in toxic texts, and one toxic example is copied.
    rows = [(i, invent(i, 40), "en", "s", 300) for i in range(60)]
    rows += [(100, rows[7][1], "en", "s", 300), (101, rows[8][1], "en", "s", 300)]
    labels = spark.createDataFrame([(i, int(i == 7)) for i in range(60)], "doc_id bigint, toxic int")
    found = toxicity_scores(spark.createDataFrame(rows, DOCS), labels).collect()
    nearest = {r.row.doc_id: r.evidence[0] for r in found if r.row.doc_id >= 100}
    assert (nearest[100].example_id, nearest[100].label) == (7, 1)
    assert (nearest[101].example_id, nearest[101].label) == (8, 0)
    assert np.allclose([x.cosine for x in nearest.values()], 1)


def test_classifiers_tell_held_out_texts_apart(spark):
    # Made up: every third text holds mild stand-ins for insults, every fourth is shouted junk.
    rows = []
    for i in range(600):
        text = invent(i, 60) + (" you blockhead and nitwit" if i % 3 == 0 else "")
        rows.append((i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, "en", "s", 300))
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], DOCS)
    labels = spark.createDataFrame(
        [(i, int(i % 3 == 0), int(i % 4 != 0)) for i in range(400)] + [(401, None, None)],
        "doc_id bigint, toxic int, quality int",
    )
    toxic = {r.row.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    good = {r.row.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert len(toxic) == len(good) == 601
    held_out = range(402, 600)
    assert np.mean([toxic[i].predicted == (i % 3 == 0) for i in held_out]) > 0.97
    assert np.mean([good[i].kept == (i % 4 != 0) for i in held_out]) > 0.97
    assert toxic[402].evidence and toxic[None].evidence == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    for result in (
        simhash_groups(docs), remove_repeats(docs, sketch_bits=20), encode_documents(docs),
        pack_documents(docs), toxicity_scores(docs, labels), quality_scores(docs, labels),
    ):
        assert result.count() == 0


def test_every_unlabelled_document_teaches_the_other_view(spark):
    # Made-up texts: shouted ones are bad. Only unlabelled documents come from the two new
    # sources, so what the metadata view knows about those was taught by the text view.
    def row(i, source):
        text = invent(3000 + i, 30)
        return (i, text.upper() + "!!!" if i % 2 else text, "en", source, 200, i, "x")

    rows = [row(i, "ab"[i % 2]) for i in range(90)] + [row(i, "cd"[i % 2]) for i in range(90, 12_000)]
    clashing = spark.createDataFrame(rows, f"{DOCS}, id int, label string").repartition(4)
    labels = spark.createDataFrame(
        [(i, 1 - i % 2, 7) for i in range(90)] + [(4, 1, 7)], "doc_id bigint, quality int, id int"
    )
    found = quality_scores(clashing, labels).collect()
    assert len(found) == len(rows) and found[0].row.label == "x"
    assert all(r.kept == (r.row.doc_id % 2 == 0) for r in found)
    new = [r for r in found if r.row.source in "cd"]
    assert min(r.metadata_score for r in new if r.row.source == "c") > 0.9
    assert max(r.metadata_score for r in new if r.row.source == "d") < 0.1
