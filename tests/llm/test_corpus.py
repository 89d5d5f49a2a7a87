"""Corpus operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from orderflow.llm import chunks, containment, hamming, language, mixing, ppm, sharding, simhash, tokens, toxicity
from orderflow.llm.common import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, component_id string"


def prose(seed: int, n: int) -> str:
    """Invented words; made up for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "su", "né", "or"], k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, null and empty texts, null ids, a repeated row and a long text."""
    texts = [prose(i, 30 + i) for i in range(40)]
    texts += [texts[3], texts[3] + " more", "", None, " \t\n", "One", prose(99, 30_000), texts[5].upper()]
    found = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "own", "own") for i, t in enumerate(texts)]
    return [*found, found[4], (None, "no id here at all", None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_simhash_groups_match_all_pairs(spark, docs, rows):
    def mark(text):
        w = words(text)
        parts = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        votes = [sum(xxh64_intdigest(p, 42) >> b & 1 for p in parts) for b in range(64)]
        return sum(1 << b for b, v in enumerate(votes) if 2 * v > len(parts))

    marks = [mark(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, m in enumerate(marks) if (m ^ marks[i]).bit_count() <= 3) for i in range(len(rows))]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = simhash.near_duplicates(docs.select("doc_id", "text")).collect()
    want = Counter((r[0], m, smallest[g]) for r, m, g in zip(rows, marks, group))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_meeting_variants_links_exactly_the_near_ones(spark, distance):
    draw = random.Random(distance)
    base = [draw.getrandbits(64) for _ in range(20)]
    marks = sorted({b ^ sum(1 << i for i in draw.sample(range(64), draw.randint(0, 5))) for b in base for _ in range(8)})
    found = spark.createDataFrame([(m - 2**64 if m >= 2**63 else m,) for m in marks], "fingerprint long")
    from orderflow.llm.components import components
    roots = {r.node % 2**64: r.root % 2**64 for r in components(simhash.near_links(found, distance)).collect()}
    group = {m: m for m in marks}
    for _ in range(6):
        group = {m: min(group[o] for o in marks if (o ^ m).bit_count() <= distance) for m in marks}
    same = lambda of: {frozenset(m for m in marks if of(m) == g) for g in {of(m) for m in marks}}
    assert same(lambda m: roots.get(m, m)) == same(group.get)


def test_shards_are_even_and_repeatable(docs, rows):
    got = sharding.shard_rows(docs, 7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(map(str, got)) == Counter(map(str, sharding.shard_rows(docs.repartition(5), 7).collect()))
    assert sharding.shard_rows(docs.limit(0), 7).count() == 0


def test_communication_matrix_keeps_both_sums(spark):
    counts, quotas = [5, 0, 17, 8, 30], [20, 1, 0, 39]
    blocks = spark.createDataFrame(list(enumerate(counts)), "block int, n long")
    sent = {r.block: r.sent for r in sharding.communication_matrix(blocks, quotas, 1).collect()}
    assert [sum(sent[b]) for b in range(5)] == counts and [sum(s) for s in zip(*sent.values())] == quotas


def test_hypergeometric_draws_follow_the_law(spark):
    from pyspark.sql import functions as F
    total, marked, drawn, n = 30, 12, 9, 2000
    grid = spark.range(n).select(sharding.hypergeometric(*(F.lit(x).cast("long") for x in (total, marked, drawn)), (F.col("id") + 0.5) / n).alias("k"))
    got = Counter(r.k for r in grid.collect())
    for k in range(10):
        assert abs(got[k] / n - math.comb(marked, k) * math.comb(total - marked, drawn - k) / math.comb(total, drawn)) < 2 / n


def test_mix_meets_its_targets(docs, rows):
    sized = docs.withColumn("size", mixing.word_count())
    got = mixing.copies(sized.select("doc_id", "source", "size")).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, open_, left = dict(zip(order, (5, 2, 1, 5))), set(order), 1.5 * sum(sizes.values())
    want = {}
    while over := [s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * sizes[s]]:
        want |= {s: 2 * sizes[s] for s in over}
        open_ -= set(over)
        left -= sum(2 * sizes[s] for s in over)
    want |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    assert targets == pytest.approx(want)
    largest = {s: max(r.size for r in got if r.source == s) for s in order}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in order)
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_pivot_keeps_weight_and_chances():
    draw = np.random.default_rng(1)
    part, weight = draw.random(60), draw.integers(1, 50, 60).astype(float)
    runs = [mixing.pivot(part, weight, draw.random(60)) for _ in range(3000)]
    assert all(((r > 0) & (r < 1)).sum() <= 1 for r in runs)
    assert all(abs((r - part) @ weight) < 1e-6 for r in runs)
    assert np.abs(np.mean(runs, axis=0) - part).max() < 0.06


def test_contained_items_match_brute_force(spark, docs, rows):
    texts = {i: t for i, t in enumerate(r[1] for r in rows)}
    items = [(1, " ".join(texts[46].split()[12_000:12_040])), (2, texts[7]), (3, prose(500, 30)), (4, "too short"), (5, None),
             (6, " ".join(texts[9].split()[:16] + ["changed"] + texts[9].split()[17:])), (7, " ".join(texts[46].split()[-17:])), (8, "one"), (9, " ")]
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [words(t)] if w for i in range(max(1, len(w) - 4))}
    docs = docs.withColumns({"item": F.lit("own"), "key": F.lit("own"), "step": F.lit("own")})
    want = {(r[0], i) for r in rows for i, t in items if (s := shingles(t)) and len(s & shingles(r[1])) / len(s) >= 0.8}
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in containment.contained_items(docs, table).collect()} == want
    assert containment.drop_containing(docs, table).count() == sum(r[0] not in {d for d, _ in want} for r in rows)
    assert containment.drop_containing(docs, table.limit(0)).count() == len(rows)


def test_items_in_several_pieces_are_contained(spark):
    item, gap = prose(800, 36).split(), prose(801, 400).split()
    texts = {i: " ".join([*gap[:i], *item[:18], *gap[i : 60 + 2 * i], *item[18:], *gap[-50:]]) for i in range(32)}
    found = containment.contained_items(spark.createDataFrame([*texts.items()], "doc_id long, text string"),
                                        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    want = {i: len(shingles(item) & shingles(t.split())) / len(shingles(item)) for i, t in texts.items()}
    assert min(want.values()) >= 0.8 and {r.doc_id: r.containment for r in found} == pytest.approx(want)


def test_repeated_passages_are_found_at_their_places(spark):
    shared, texts = prose(700, 60), {i: prose(600 + i, 80) for i in range(30)}
    for i, at in ((3, 0), (8, 37), (20, 80)):
        own = texts[i].split()
        texts[i] = " ".join([*own[:at], shared, *own[at:]])
    table = spark.createDataFrame([*texts.items(), (90, None), (91, "")], "doc_id long, text string")
    found = chunks.repeated_passages(table.withColumns({"key": F.lit("own"), "low": F.lit("own")})).collect()
    assert {r.doc_id for r in found} == {3, 8, 20} and {r.first_id for r in found} == {3}
    assert all(texts[r.doc_id].encode()[r.start : r.end].strip() in shared.encode() for r in found)


def test_repeated_passages_need_no_unique_ids(spark):
    shared = prose(700, 60)
    rows = [(i, f"{prose(610 + n, 40)} {part} {prose(650 + n, 40)}") for n, (i, part) in enumerate(
        [(None, shared), (None, shared), (4, prose(701, 60)), (4, prose(701, 60)), (5, prose(702, 60))])]
    found = chunks.repeated_passages(spark.createDataFrame([*rows, rows[4]], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.first_id or 0) for r in found) == [(0, 0), (0, 0), (4, 4), (4, 4)]


def test_repeated_passages_are_found_without_spaces(spark):
    # Random Chinese characters, made up for the test.
    han = lambda seed, n: "".join(map(chr, random.Random(seed).choices(range(0x4E00, 0x9000), k=n)))
    shared, texts = han(1, 200), {i: han(10 + i, 300) for i in range(10)}
    for i, at in ((2, 0), (5, 111), (7, 300)):
        texts[i] = texts[i][:at] + shared + texts[i][at:]
    found = chunks.repeated_passages(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {2, 5, 7} and {r.first_id for r in found} == {2}
    passages = [texts[r.doc_id].encode()[r.start : r.end].decode() for r in found]
    assert all(p in shared and len(p) > 120 for p in passages)


def test_token_files_round_trip(spark, docs, rows, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: marks that stand together, and markers written out in a text.
    odd = ["He said “yes”.", "«oui».", "wait…?", "5€.", "One <|endoftext|> two <|startoftext|>.", "<|EndOfText|>", "It'S ÉTÉ's…!"]
    rows = [*rows, *((200 + i, t, None, None, None, None, None) for i, t in enumerate(odd))]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = tokens.read_tokens(tokens.write_tokens(docs, scratch, path, 1)).orderBy("start").collect()
    whole, start = Tokenizer.from_file(path), 0
    want = Counter()
    for r in rows:
        ids = np.array([*whole.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4")
        want[r[0], len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    for r in got:
        assert r.start == start
        start += r.n_tokens
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)


def test_text_scores_match_a_plain_trie(spark):
    texts = ["abra abc cab", "abracadabra abra", "Abc  abra\ncab", "", None, "cab abc abra", "xyz abz", "abra abc", "é abc"]
    held = [False] * 5 + [True] * 4
    lead = bytes(ppm.ORDER - 1) + ppm.END
    plain = [lead + b" ".join(words(t)) + ppm.END for t in texts]
    trie = defaultdict(Counter)
    for text, out in zip(plain, held):
        for i in range(len(lead), len(text)):
            for order in range(ppm.ORDER + 1):
                trie[text[i - order : i]][text[i]] += not out

    def price(text):
        total = 0.0
        for i in range(len(lead), len(text)):
            out = set()
            for order in range(ppm.ORDER, -1, -1):
                seen = {b: n for b, n in trie[text[i - order : i]].items() if n and b not in out}
                if text[i] in seen:
                    total += math.log10((seen[text[i]] - 0.5) / sum(seen.values()))
                    break
                if seen:
                    total += math.log10(len(seen) / 2 / sum(seen.values()))
                out |= set(seen)
            else:
                total -= math.log10(ppm.ALPHABET - len(out))
        return total

    table = spark.createDataFrame([*zip(range(9), held, texts)], "doc_id long, held_out boolean, text string")
    got = {r.doc_id: r.score for r in ppm.score(table).collect()}
    assert got == pytest.approx({i: price(t) for i, t in enumerate(plain)}, rel=1e-5)


def test_text_scores_depend_on_word_order(spark):
    known = prose(900, 200).split()
    texts = [" ".join(known), " ".join(known), " ".join(random.Random(1).sample(known, 200))]
    table = spark.createDataFrame([(i, i > 0, t) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string")
    got = {r.doc_id: r.score for r in ppm.score(table).collect()}
    assert got[1] > got[2] + 10


def test_language_model_counts_and_base(spark, docs, rows):
    from pyspark.sql import functions as F
    got = ppm.score(docs.withColumn("held_out", F.col("doc_id") % 5 == 0)).collect()
    seen = Counter(t for r in rows if r[0] is None or r[0] % 5 for t in [*words(r[1]), ppm.END])
    total, kinds = sum(seen.values()), len(seen)
    want = Counter()
    for r in rows:
        own = [*words(r[1]), ppm.END]
        want[r[0], len(own), sum(t in seen for t in own), total, round(sum(math.log10((seen[t] + 1) / (total + kinds + 1)) for t in own), 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_nearest_codes_match_brute_force(spark):
    draw = random.Random(4)
    codes = [draw.getrandbits(63) for _ in range(300)]
    table = [*enumerate(codes), *((1000 + i, codes[7]) for i in range(40)), *((2000 + i, codes[9] ^ 1 << i) for i in range(20))]
    frame = spark.createDataFrame(table, "vec_id long, code long")
    asked = [r for r in table if r[0] % 10 == 7]
    got = defaultdict(list)
    for r in hamming.nearest(frame.where("vec_id % 10 = 7"), frame, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.vec_id))
    assert got == {q: sorted(((c ^ d).bit_count(), i) for i, d in table if i != q)[:5] for q, c in asked}
    vectors = spark.createDataFrame([(1, [0.5] * 8), (2, None), (3, []), (4, [None, 1.0]), (None, [1.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in hamming.binary_codes(vectors).collect()] == [1]


def test_toxicity_generalises_to_held_out_texts_and_altered_insults(spark):
    draw = random.Random(6)

    def text(i):  # invented texts with mild insults, made up for the test
        own = prose(3000 + i, 60).split()
        if i % 4 == 0:
            own[5:5] = draw.choices(["stupid", "idiot", "moron", "worthless"], k=3)
        return " ".join(own)

    table = spark.createDataFrame([(i, text(i), int(i % 4 == 0)) for i in range(400)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 300"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score(table.where("doc_id >= 300"), model).collect()}
    assert all((s >= 0.7) == (i % 4 == 0) for i, s in scores.items())
    odd = [(0, f"{prose(1, 40)} id1ot st-upid mo*ron"), (1, None), (2, ""), (3, prose(2, 40))]
    found = {r.doc_id: r.toxicity for r in toxicity.score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert found[0] >= 0.7 and max(found[1], found[2], found[3]) < 0.3
    assert 0 <= toxicity.score(table, toxicity.fit(table, table.limit(0))).first().toxicity < 0.01


def test_kernel_machine_scores_like_a_plain_kernel():
    """A window's score is the bias and a weighted sum of kernels, each over all pairs of words and their subsequences."""
    def triples(word):
        marks, found = f"^{word}~", {}
        for i in range(len(marks)):
            for k in range(i + 2, min(i + 6, len(marks))):
                for j in range(i + 1, k):
                    code = tuple(int(toxicity.CLASSES[ord(marks[x])]) for x in (i, j, k))
                    if all(code):
                        found[code] = found.get(code, []) + [toxicity.GAP ** (k - i - 2)]
        norm = math.sqrt(sum(w * w for ws in found.values() for w in ws))
        return {code: sum(ws) / norm for code, ws in found.items()}

    def kernel(a, b):
        return sum(x * triples(v).get(code, 0) for w in a.split() for code, x in triples(w).items() for v in b.split())

    bad, good = ["you utter id1ot", "such a mo-ron"], ["a quiet day", "the idle moon", "such utter calm"]
    machine = toxicity.train_machine(bad, good)
    rows = np.array([[kernel(a, b) for b in bad + good] for a in bad + good])
    scores = np.array([machine.windows(w)[1][0] for w in bad + good])
    # All windows are landmarks, so the scores must be reachable by weights on this kernel, and part the two kinds.
    factors = np.linalg.lstsq(rows, scores - machine.bias, rcond=None)[0]
    assert np.allclose(rows @ factors + machine.bias, scores, atol=1e-4) and (np.sign(scores) == [1, 1, -1, -1, -1]).all()
    other = "quite an idiot"
    assert machine.windows(other)[1][0] == pytest.approx(np.array([kernel(other, m) for m in bad + good]) @ factors + machine.bias, abs=1e-3)


def test_languages_use_every_kind_of_evidence(spark):
    texts = {"aa": "ka lo mi ter su", "bb": "zin pré wok fle dru"}
    speak = lambda lang, i: " ".join(random.Random(i).choices(texts[lang].split(), k=40))
    examples = spark.createDataFrame([(speak(lang, i), lang) for i in range(20) for lang in texts] + [(None, "aa"), ("x", None)], "text string, lang string")
    page = lambda lang, body: f'<html lang="{lang}-XX"><script>{texts["aa"]}</script><p>{body}</p></html>'
    rows = [(i, f"https://{lang}.example.org/{i}", page(lang, speak(lang, i + 50))) for i, lang in enumerate(["aa", "bb"] * 15)]
    rows += [(100, "https://bb.example.org/x", ""), (101, None, None), (102, "https://aa.example.org/y", page("aa", speak("bb", 5))), (103, "", '<html lang="bb"></html>')]
    got = {r.page_id: r.lang for r in language.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), examples).collect()}
    assert all(got[i] == ("aa", "bb")[i % 2] for i in range(30))
    assert got[100] == "bb" and got[102] == "bb" and got[103] == "bb" and got[101] in texts
