"""Trained models score each text by itself, keep what they cannot judge, and run on workers that lack this package."""

from __future__ import annotations

import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from kindred.llm import language_model, packing, quality, toxicity


def made_up_rows(n=400):
    """Invented words; texts with one of three of them are marked."""
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(2, 6))) for _ in range(300)]
    marked = [draw.random() < 0.4 for _ in range(n)]
    texts = [draw.choices(words, k=draw.randint(1, 30)) + [draw.choice(["zzorg", "zzurk", "zzim"])] * m for m in marked]
    for text in texts:
        draw.shuffle(text)
    return [" ".join(t).encode() for t in texts], np.array(marked, int)


@pytest.mark.parametrize("module", [toxicity, quality])
def test_scores_do_not_depend_on_other_texts(module):
    texts, marked = made_up_rows()
    model = module.train(texts, marked, ["en"] * len(texts)) if module is toxicity else module.train(texts, marked)
    some = [b"", *texts[:60], b"zzorg", b"zzorg", b"", b"  ", b"a", b"a b", " ".join(["zzurk zzim"] * 20_000).encode(), b"\n"]
    alone = np.concatenate([model.scores([t]) for t in some])
    np.testing.assert_allclose(model.scores(some), alone, atol=1e-5)
    np.testing.assert_allclose(model.scores(some[::-1])[::-1], alone, atol=1e-5)


def test_without_labels_no_text_is_toxic(spark):
    docs = spark.createDataFrame([(1, "one", "en"), (2, None, None), (3, "", "de")], "doc_id long, text string, lang string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.remove_toxic(docs, model).count() == 3
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())


def test_plain_words_are_those_the_tokenizer_leaves_alone():
    assert all(map(packing.is_plain, ["niño", "straße", "čaj"]))
    assert not any(map(packing.is_plain, ["", "Éa", "don't", "日本", "é", "ab1"]))


WITHOUT_PACKAGE = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from kindred.llm import decontaminate, language_id, language_model, quality, search, toxicity, url_rules, whitening
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kindred-ckpt-"))
docs = spark.createDataFrame([(i, f"word{i} " * 60, "en", i % 2) for i in range(8)], "doc_id long, text string, lang string, toxic int")
items = docs.selectExpr("doc_id item_id", "text").limit(1)
pages = spark.createDataFrame([(1, "http://a.org/", "<p>word1 word2</p>")], "page_id long, url string, html string")
vectors = spark.createDataFrame([(i, [float(i), float(i * i)]) for i in range(5)], "vec_id long, embedding array<float>")
frames = [
    toxicity.remove_toxic(docs, toxicity.fit_toxicity(docs, docs)), toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs)),
    quality.judge_quality(docs, quality.fit_quality(docs, docs, label_col="toxic")), decontaminate.find_matches(docs, items),
    decontaminate.remove_contaminated(docs, items), language_id.identify_languages(pages, language_id.learn_profiles(docs)),
    language_model.score_texts(docs, language_model.learn(docs)), search.search(docs, items), url_rules.judge_urls(pages, []),
    whitening.whiten(vectors, whitening.fit_whitening(vectors)),
]
print("rows", [f.toArrow().num_rows > 0 for f in frames])
"""


def test_workers_need_no_installation(tmp_path):
    root = str(Path(__file__).resolve().parents[2])
    run = subprocess.run([sys.executable, "-c", WITHOUT_PACKAGE, root], cwd=tmp_path, capture_output=True, text=True, timeout=600)
    assert "rows [True, True, True, True, True, True, True, True, True, True]" in run.stdout, run.stderr[-3000:]


def test_words_of_zero_bytes_are_words_of_their_own():
    words, _, owner = language_model.tokens_of([b"a a\0 \0 \0\0", b"a"])
    assert len(set(words[owner == 0].tolist())) == 5  # the end is the fifth
    assert words[0] == words[-2]
