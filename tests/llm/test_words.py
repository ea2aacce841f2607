"""Token counts, spelling variants and phrases against the library or brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece

from grainwise.llm import spelling
from grainwise.llm.phrases import collocations
from grainwise.llm.spelling import near_words, spelling_variants
from grainwise.llm.token_counts import count_tokens, default_model
from tests.llm.conftest import invent

DOCS = "doc_id bigint, text string, row string, n bigint"  # two names that results use too
LOWER = {code: code + 32 for code in range(65, 91)}


def test_token_counts_equal_the_library(spark, texts):
    pick = random.Random(1)
    rows = [*texts, (60, "a" * 3_000), (61, " " * 90 + "x" + " " * 9), (62, "</s><s> a\0b ▁▁c")]
    rows += [(70, "👍🏽 日本語テキスト é\n\n\t1234"), (71, "=" * 77 + "-" * 50), (72, "lowercaserunontext" * 300)]
    for i in range(400):
        rows.append((100 + i, "".join(pick.choice("abinst  \n.=日é▁😀01") for _ in range(pick.randrange(60)))))
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], DOCS)
    got = count_tokens(docs, limit=50).select("row.doc_id", "row.text", "n_bytes", "n_tokens", "over_limit")
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    want = []
    for i, text in rows:
        n = len(model.encode(text or ""))
        want.append((i, text, len((text or "").encode()), n, n > 50))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_token_counts_refuse_other_kinds_of_models(tmp_path):
    path = tmp_path / "broken.model"
    path.write_bytes(b"not a model")
    with pytest.raises(Exception):
        count_tokens(None, model=str(path))


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("part", [32_000, 40])
def test_near_words_equal_brute_force_also_when_groups_are_split(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    pick = random.Random(2)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(4, 8))) for _ in range(300)}
    words |= {"x" * 40, "x" * 41, "x" * 39 + "y", "alone", "𝒳abcd", "𝒳abc"}
    rows = spark.createDataFrame([(w, len(w)) for w in words], "word string, n bigint")
    got = near_words(rows, 4).select("word", "near", "near_n").collect()
    want = [(a, b, len(b)) for a in words for b in words if one_edit(a, b)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_spelling_variants_follow_forms_to_the_commonest_word(spark):
    counts = {"received": 400, "recieved": 3, "receivd": 40, "receiv": 5, "receivedd": 80, "Garden": 9}
    counts |= {"pardon": 6, "parden": 6, "garde": 50, "übersee": 30, "ubersee": 5, "übersée": 5}
    said = [word for word, n in counts.items() for _ in range(n)]
    random.Random(3).shuffle(said)
    rows = [(i, " ".join(said[i::7]) + ".", "x", 1) for i in range(7)] + [(8, None, "x", 1), (9, "", "x", 1)]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, DOCS)).collect()}
    n = {w.lower(): c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    assert set(got) == set(n)
    assert got["receiv"] == ("receivd", "received", 5, 1, 40)
    assert got["receivd"] == ("received", "received", 40, 2, 400)
    assert got["ubersee"] == ("übersee", "übersee", 5, 1, 30)
    assert got["garden"] == (None, "garden", 9, 1, None)
    assert got["parden"] == (None, "parden", 6, 2, None)
    assert got["received"] == (None, "received", 400, 2, None)


def expected_collocations(rows, least, top):
    found = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                runs = (tuple(words[i : i + size]) for i in range(len(words) - size + 1))
                found[lang or "und"].update(runs)
    out = []
    for lang, f in found.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        inner = {
            p[i:j]
            for p in often
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and often[p] >= often[p[i:j]]
        }
        ranked = []
        for p, a in often.items():
            if p not in inner:
                score, cut = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]], n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def test_collocations_equal_brute_force(spark, texts):
    pick = random.Random(4)
    some = ["New York", "the", "of", "in", "the end.", "été", "river\tbank", "x\x1fy", ",", "a a a", "\r\n"]
    rows = [(pick.choice(["en", "de", None]), " ".join(pick.choices(some, k=200))) for _ in range(30)]
    rows += [("en", text) for _, text in texts] + [("en", invent(7, 300))] * 12 + [(None, None), ("fr", "")]
    rows += [("en", "la " * 5_000)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    got = collocations(docs, min_count=10, top=150)
    assert sorted(map(tuple, got.collect())) == expected_collocations(rows, 10, 150)


def test_tables_without_rows_or_words(spark):
    for rows in ([], [(1, None, "x", 1), (2, " . ", "x", 1)]):
        docs = spark.createDataFrame(rows, DOCS)
        assert count_tokens(docs).count() == len(rows)
        assert spelling_variants(docs).count() == 0
        assert collocations(docs, lang_col="row").count() == 0
