"""Every corpus operator against a plain version of itself, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from kindred.llm import (
    decontaminate, jobs, language_id, language_model, licenses, line_dedup, packing, pages, quality, simhash, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label_ string, text_ int"
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))


def frame(spark, texts):
    """Documents with nulls and two extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None if i % 4 == 0 else "en", None, None, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def invented(seed, n=60, words=80):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefgé", k=draw.randint(2, 7))) for _ in range(400)]
    return ["\n".join(" ".join(draw.choices(vocabulary, k=draw.randint(3, 12))) for _ in range(draw.randint(1, words // 8))) for _ in range(n)]


def test_benchmark_windows_match_brute_force(spark):
    texts = invented(1)
    items = [(0, texts[3][:200]), (1, "One TWO"), (2, None), (3, ""), (None, texts[5][:150]), (4, texts[3][:200])]
    docs = [*texts, None, "", "x one, two! y", LONG, texts[3]]
    rows = decontaminate.find_matches(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(docs)
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in rows:
        own, hit, found = words(docs[row.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            n = min(10, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(own)):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(None if item is None else str(item))
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(own), len(hit), found)
    clean = decontaminate.remove_contaminated(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in rows if not r.n_hit}
    assert decontaminate.remove_contaminated(frame(spark, docs), spark.createDataFrame([], "item_id long, text string")).count() == len(docs)


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(2)
    texts = invented(2, 40, 300)
    near = []
    for t in texts[:15]:
        for _ in range(4):
            w = t.split(" ")
            w[draw.randrange(len(w))] = "changed"
            near.append(" ".join(w))
    docs = [*texts, *near, *texts[:5], None, "", "  ", "one", "ONE", "a b", LONG]
    rows = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, docs)).collect()}

    def plain(text):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        s = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [plain(t) for t in docs]
    group = list(range(len(docs)))
    for _ in docs:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    assert [rows[i].fingerprint % 2**64 for i in range(len(docs))] == prints
    assert [rows[i].component_id for i in range(len(docs))] == group
    assert {r.doc_id for r in simhash.keep_first(frame(spark, docs)).collect()} == {i for i, g in enumerate(group) if i == g}
    assert simhash.near_duplicates(frame(spark, docs).limit(0)).count() == 0


def test_golay_keys_meet_within_three_bits():
    draw, steps = random.Random(3), simhash.codeword_steps()
    pairs = []
    for _ in range(2000):
        x = draw.getrandbits(64)
        pairs += [x, x ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3)))]
    keys, owners = simhash.golay_keys(np.array(pairs, np.uint64), steps)
    of = defaultdict(set)
    for k, o in zip(keys.tolist(), owners.tolist()):
        of[o].add(k)
    assert all(of[i] & of[i + 1] for i in range(0, len(pairs), 2))


def test_repeated_passages_stay_once(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    several = "\n".join(" ".join(f"line{i}word{j}" for j in range(9)) for i in range(30))
    docs = [f"own start\n{passage}\nown end", f"{passage}\nother", f"x\n{passage}", several, f"new\n{several}", "short\nlines", "short\nlines", None, "", LONG]
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(frame(spark, docs)).collect()}
    assert [rows[i].text for i in (0, 1, 2, 3)] == [docs[0], "other", "x", several]
    assert rows[4].text == "new"
    assert [rows[i].text for i in range(5, 10)] == docs[5:]
    assert line_dedup.remove_repeats(frame(spark, docs).limit(0)).count() == 0


def test_repeated_passages_of_few_lines_are_found_between_other_lines(spark):
    docs = []
    for k in range(25):
        lines = [" ".join(f"p{k}line{i}word{j}" for j in range(18)) for i in range(3)]
        docs += ["\n".join([f"before {k}", *lines, f"after {k}"]), "\n".join([f"other start {k}", lines[0], "", *lines[1:], f"other end {k}"])]
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeats(frame(spark, docs)).collect()}
    assert [rows[i] for i in range(0, 50, 2)] == docs[::2]
    assert [rows[i] for i in range(1, 50, 2)] == [f"other start {k}\nother end {k}" for k in range(25)]


def test_packing_is_an_exact_round_trip(spark):
    docs = [*invented(4, 150), None, "", LONG, "It's  ÀB<|endoftext|> <|ENDOFTEXT|>12.,b Á xİ !", "a" * 5000]
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    rows = packing.pack_documents(frame(spark, docs), jobs.tokenizer_path(), length=256).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(docs):
        pieces = sorted(own[i], key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert np.frombuffer(b"".join(r.ids for r in pieces), np.uint32).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    sizes = [sum(r.length for r in s) for s in sequences.values()]
    assert max(sizes) == 256 and sum(s < 256 for s in sizes) <= 1
    assert packing.pack_documents(frame(spark, docs).limit(0), jobs.tokenizer_path()).count() == 0


def test_capitals_beside_a_mark_get_the_tokens_of_lower_case():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "plain": 2, "word": 3, "<|": 4, ".": 5}, "?"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    texts = ["Plain WORD. <| word", "Plain WORD."]
    found = packing.Encoder(tokenizer.to_str(), 1).encode([t.encode() for t in texts])
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in found] == [[*tokenizer.encode(t).ids, 1] for t in texts] == [[2, 3, 5, 4, 3, 1], [2, 3, 5, 1]]


def test_toxicity_on_held_out_rows():
    draw = random.Random(5)
    texts, toxic = invented(5, 900), []
    for i, t in enumerate(texts):  # "zzgrim..." stands for a made-up insult with changing endings
        toxic.append(int(i % 3 == 0))
        if toxic[-1]:
            w = t.split(" ")
            w.insert(draw.randrange(len(w) + 1), "zzgrim" + "".join(draw.choices("abcdef", k=3)))
            texts[i] = " ".join(w)
    texts = [t.encode() for t in texts]
    model = toxicity.train(texts[:600], np.array(toxic[:600]), ["en"] * 600)
    scores = model.scores([*texts[600:], b""])
    assert ((scores[:-1] >= 0.5) == toxic[600:]).mean() > 0.95 and scores[-1] < 0.5
    assert np.all(toxicity.train(texts[:5], np.zeros(5, int), [None] * 5).scores([b"a"]) < 0.5)


def test_quality_counts_and_verdicts(spark):
    def plain(text):
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        again = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                sum(bool(x.strip(" \t\n\r\v\f")) and x in lines[:i] for i, x in enumerate(lines)), len(again))

    good = invented(6, 300, 400)
    docs = [*good, *(t.replace(" ", "%% ") for t in invented(7, 300, 400)), None, "", "a a a a", "\x1c b\n\n \n \nx\nx"]
    labels = [int(i < 300) for i in range(600)]
    model = quality.train([t.encode() for t in docs[:600:2]], np.array(labels[::2]))
    rows = {r.doc_id: r for r in quality.judge_quality(frame(spark, docs), model).collect()}
    assert all(tuple(rows[i][c] for c in quality.COUNTS) == plain(t or "") for i, t in enumerate(docs))
    assert np.mean([(rows[i].score >= 0.5) == labels[i] for i in range(1, 600, 2)]) > 0.97
    assert not any(rows[i].kept for i in range(600, 604))


def test_license_places_match_brute_force(spark):
    draw = random.Random(8)
    parts = ["cc by", "CC-BY", "all rights reserved", "All rights", "reserved", "general public", "license", "General Public License.", "é", "the", "x1"]
    docs = [" ".join(draw.choices(parts, k=draw.randint(0, 90))) for _ in range(60)]
    docs += [None, "", LONG + " all rights reserved", "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."]
    rows = licenses.scan_licenses(frame(spark, docs)).collect()
    assert len(rows) == len(docs)
    for row in rows:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), docs[row.doc_id] or ""))
        places = [(i, t.label) for t in licenses.TEMPLATES if t.phrase for i in range(len(w)) if w[i : i + len(t.words)] == t.words]
        at = [i for i, _ in places]
        assert (row.n_words, row.n_places, row.first_word, row.last_word) == (len(w), len(at), min(at, default=None), max(at, default=None))
        assert row.phrase_labels == sorted({x for _, x in places}) and set(row.phrase_labels) <= set(row.labels)
    assert {r.doc_id: r.labels for r in rows}[len(docs) - 2] == ["apache-2.0"]
    assert {r.doc_id: r.labels for r in rows}[len(docs) - 1] == ["mit"]


def page(body, lang="en"):
    return f'<html lang="{lang}"><head><title>t</title></head><body>{body}</body></html>'


def test_page_text(spark):
    marked = page('<nav>menu</nav><div class="cookie-notice">ok?</div><article><h1>T&eacute;</h1><p>a <b>b</b>c\n&amp; d<script>"</p>"</script><div class="ad">buy</div><p>e</article><footer>f</footer>')
    own = [" ".join(f"own{i}x{j}" for j in range(20)) for i in range(4)]
    menu = "<p>Home page and all of the things that this host puts on top</p>"
    html = [marked, None, "", *(page(f"{menu}<div>{t}</div>") for t in own)]
    rows = spark.createDataFrame([(i, "http://h.example/x" if i else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in pages.extract_text(rows).collect()}
    assert found == {0: "Té a bc & d e", 1: "", 2: "", **{i + 3: t for i, t in enumerate(own)}}


@pytest.mark.parametrize("host_pages", [512, 4])
def test_a_marked_article_loses_what_its_host_shows_elsewhere(spark, monkeypatch, host_pages):
    monkeypatch.setattr(pages, "HOST_PAGES", host_pages)
    own = [" ".join(f"own{i}x{j}" for j in range(20)) for i in range(30)]
    notice = "This shop is closed on all days of the coming week and opens again on the first of May"
    quote = "<p>All of these articles quote the same sentence of more than eight words</p>"
    html = [page(f'<div class="notice">{notice}</div><article><p>{t}</p>{quote}</article>') for t in own[:-2]]
    html += [page(f"<article><p>{t}</p><div>{notice}</div>{quote}<div>{notice} {t}</div><p>{notice}</p></article>") for t in own[-2:]]
    rows = spark.createDataFrame([(i, "http://h.example/x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract_text(rows).collect()}
    assert found == {i: f"{t} {quote[3:-4]}" + (f" {notice} {t} {notice}" if i >= 28 else "") for i, t in enumerate(own)}


def test_a_notice_is_removed_on_a_large_host_too(spark, monkeypatch):
    monkeypatch.setattr(pages, "HOST_PAGES", 4)
    own = [" ".join(f"own{i}x{j}" for j in range(20)) for i in range(60)]
    notice = "<p>This shop is closed on all days of the coming week</p>"
    twice = "<p>Only two of the pages have this sentence of ten words</p>"
    html = [page((notice if i % 10 == 0 else twice if i in (1, 2) else "") + f"<div>{t}</div>") for i, t in enumerate(own)]
    rows = spark.createDataFrame([(i, "http://h.example/x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract_text(rows).collect()}
    assert found == {i: (twice[3:-4] + " " if i in (1, 2) else "") + t for i, t in enumerate(own)}


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<h2 id="search">Search</h2><p id="comments">All</p>', "Search All"),
        ('<p class="share-price">The price</p>', "The price"),
        ("<p title=it's>One</p><p>two</p><p title='a > b'>it's</p>", "One two it's"),
        ('<a href="x" title = "a > b">one</a> <img alt=">">two', "one two"),
        ('<p>a</p><div class="cookie-notice">ok</div><div id="site-header">top</div><div class="x ad-300x250">buy</div>', "a"),
        ('<p>a</p><ul id="comments"><li>b</li></ul><article class="comment odd"><p>c</p></article><div role="search">d</div>', "a"),
        ("<p>a = b</p><p>1 < 2 and 3 > 2</p>", "a = b 1 < 2 and 3 > 2"),
    ],
)
def test_markup_that_looks_like_boilerplate(markup, text):
    """Made-up elements, as they stand in a marked article."""
    assert " ".join(pages.read_page(page(f"<article>{markup}</article>")).blocks) == text


def test_page_languages(spark):
    draw = random.Random(9)
    say = {"aa": lambda: " ".join("".join(draw.choices("abcd", k=5)) for _ in range(30)), "bb": lambda: " ".join("".join(draw.choices("wxyz", k=5)) for _ in range(30))}
    docs = spark.createDataFrame([(say[x](), x) for x in ("aa", "bb") * 20] + [(None, "aa"), ("", None)], "text string, lang string")
    rows = [(i, f"http://{x}.example/", page(f"<article>{say[x]()}</article>", x)) for i, x in enumerate(("aa", "bb") * 10)]
    rows += [(20, "http://bb.example/empty", page("<article></article>", "bb")), (21, None, None)]
    profiles = language_id.learn_profiles(docs)
    found = {r.page_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), profiles).collect()}
    assert [found[i].lang for i in range(21)] == [*("aa", "bb") * 10, "bb"] and len(found) == 22 and found[20].text_lang is None
    nothing = language_id.learn_profiles(docs.limit(0))
    assert language_id.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), nothing).where("lang is null").count() == 22


def test_language_model_counts_and_normalisation(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 300)
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    docs = [*invented(10), None, "", "A a never-seen", LONG]
    table = frame(spark, docs)
    model = language_model.learn(table.where("doc_id % 3 != 0"))
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for i, t in enumerate(docs) if i % 3 for w in words(t))
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    for r in language_model.score_texts(table, model).collect():
        own = words(docs[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (model.tokens + model.distinct + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    assert np.allclose((10.0 ** model.pairs).sum(1), 1, atol=1e-4)
    assert language_model.score_texts(table, language_model.learn(table.limit(0))).where(F.col("n_known") == 0).count() == len(docs)


def test_language_model_grows_with_the_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 5)
    monkeypatch.setattr(language_model, "OWN_KINDS", 10)
    own = []
    for words in (400, 10_000):
        model = language_model.learn(spark.createDataFrame([(" ".join(f"w{i}" for i in range(words)),)], "text string"))
        own.append(int((model.own_kinds > 0).sum()))
    assert own == [40, 200]


def test_pipeline_keeps_the_columns_of_documents(spark):
    import corpus_pipeline

    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
    assert corpus_pipeline.run(spark, folder).count() > 0
