"""Collocations, fill-in-the-middle texts and main texts of pages, against plain versions.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.llm import infilling, maintext, phrases


def plain_collocations(rows, least, best):
    """Count every phrase of up to five words, then follow the definition."""
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= own[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((lang, " ".join(p), a, own[p[:k]], own[p[k:]], total[lang], score))
        scored.sort(key=lambda s: (-s[6], -s[2], s[1].encode()))
        found += [(s[0], i + 1, *s[1:]) for i, s in enumerate(scored[:best])]
    return sorted(found)


@pytest.fixture(scope="module")
def passages():
    """Few different words, so phrases repeat; with a passage in many texts, odd marks, nulls, and a text of one word."""
    draw = random.Random(5)
    known = ["Alpha", "beta", "gamma", "delta,", "eps.", "ZETA", "été", "Été", "|", "<b>", "a b", "x y"]
    make = lambda n: "".join(draw.choice(known) + draw.choice([" ", "  ", "\t", "\n"]) for _ in range(n))
    shared = make(40)
    texts = [make(draw.randint(0, 60)) + (shared if i % 3 == 0 else "") for i in range(120)]
    texts += ["same " * 3000, "", None, " \t\n", "?!", texts[1], texts[1]]
    return [(t, draw.choice(["en", "en", "de", "und", None])) for t in texts]


@pytest.mark.parametrize(("least", "best"), [(2, 10_000), (10, 50)])
def test_collocations_match_plain_counts(spark, passages, least, best):
    docs = spark.createDataFrame([(t, l, "own", 7) for t, l in passages], "text string, lang string, phrase string, n long").repartition(5)
    got = sorted(map(tuple, phrases.collocations(docs, least, best).collect()))
    assert got == plain_collocations(passages, least, best) and got


def test_collocations_of_nothing(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(empty).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None), ("", "en")], empty.schema)).count() == 0


def test_every_phrase_lies_in_one_chunk_outside_its_overlap():
    draw = random.Random(1)
    words = [f"w{draw.randint(0, 50)}" for _ in range(3000)]
    found = Counter()
    for joined, chunk in phrases.chunk_text(" ".join(words), phrases.Hashes()):
        own = chunk.decode().split()
        assert len(own) <= phrases.CHUNK
        found.update(tuple(own[i : i + k]) for k in range(1, 6) for i in range(len(own) - k + 1) if not joined or i + k > phrases.OVERLAP)
    assert found == Counter(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))


def plain_infilling(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", text, None, None
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, n, form, output, len(prefix), len(middle)


def test_infilling_matches_plain_cuts_and_restores(spark, monkeypatch):
    texts = ["", None, " ", "one", " one", "one ", "a  b\n\nc\t", "é ü 漢字 😀 end", "has <P> mark", "almost <P < S> <M", "<", "\x00 \x1f x", "word " * 20_000]
    rows = [(i * 100 + j, t, "own") for i, t in enumerate(texts) for j in range(12)]
    rows += [rows[40], (None, "no id at all", "own"), (None, None, None)]
    monkeypatch.setattr(infilling, "SLICE", 50_000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form")))
    got = made.select("doc_id", "n_units", "form", "output", "prefix_chars", "middle_chars", "back").collect()
    assert Counter(map(tuple, got)) == Counter((*plain_infilling(i, t), t or "") for i, t, _ in rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


ARTICLE = ["A short title", "The first paragraph is long enough to be seen as part of an article by its length alone, whatever stands around it.",
           "Yes.", "A second one with a link & some more words that follow it, so that it is about as long as the first one was.", "The end."]
BODY = ("<h1>A short title</h1>\n<p>The first paragraph is long enough to be seen as part of an <i>article</i> by its length alone, "
        "whatever\n\t stands&nbsp;around it.<p>Yes.<p>A second one with <a href='/x>y'>a link</a> &amp; some more words that follow it, so that it is "
        "about as long as the first one was.</p><!-- a > b --><p>The end.</p>")
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News of the day and of the week</a><li><a href=/c>More</a></ul>"
LONG = "This notice is as long as any paragraph of the article, so its length alone can't tell that it is none of its text at all. " * 2


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><style>p>a{{}}</style></head><body><nav>{MENU}</nav><article>{BODY}</article><footer><p>{LONG}</footer>",
    f"<body class=has-sidebar><header><p>{LONG}</p></header><main>{BODY}<aside><p>{LONG}</p></aside></main><form><p>{LONG}</form></body></html>",
    f"<div id='top-menu'>{MENU}</div><div class='content'>{BODY}</div><div class='user-comments'><div><p>{LONG}</div><p>{LONG}</div>",
    f"{MENU}<div>{BODY}</div>{MENU}<p>Imprint</p>",
    f"<article><header>{BODY[:22]}</header>{BODY[22:]}<section class=comments><article><p>{LONG}</article></section></article><script>x='</p><p>{LONG}'</script>",
    f"<article class=teaser><p>Read this too</p></article><article><div class='cookieNotice'>{LONG}</div>{BODY}",
    f"<ARTICLE>{BODY.replace('<p>Yes.', '<div class=ad><div>' + LONG + '</div>' + LONG + '</div><p>Yes.')}</ARTICLE>",
])
def test_main_text_is_the_article(page):
    assert maintext.main_text(page).split("\n") == ARTICLE


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<", "<"), ("<nav>menu</nav>", ""), ("plain text", "plain text"), ("<article></article>", ""),
    ("<article>5 < 6 &lt; 7 &copy &unknown;</article>", "5 < 6 < 7 © &unknown;"), ("<p>a<br>b<img src=x>c<p>d", "a bc\nd"),
    ("<article><p title=\"never closed>one</p><p>two</p></article>", "one\ntwo"), ("<!-- open comment", ""), ("<script>open script", ""),
    ("<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></article>", "a\nb\nc\nd\ne"),
])
def test_main_text_of_odd_pages(page, text):
    assert maintext.main_text(page) == text


def test_extract_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "u", f"<article>{BODY}</article>", "own"), (1, "u", None, "own"), (None, None, "<p>é😀" * 2, None)],
                                  "page_id long, url string, html string, text string")
    got = maintext.extract(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert Counter(map(tuple, got.collect())) == Counter([
        (1, "u", "\n".join(ARTICLE), len("\n".join(ARTICLE))), (1, "u", "", 0), (None, None, "é😀\né😀", 5)])
    assert maintext.extract(pages.limit(0)).count() == 0
