"""Tables of several files, late rows, ties and missing or damaged tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kindred.functions.posts_json import decode_post_json
from kindred.plans import feed_jobs
from kindred.sources.tables import read_if_present

from .conftest import tables


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The small tables again, each in three part files."""
    out = str(tmp_path_factory.mktemp("split"))
    for name in ("post_messages", "post_embeddings", "hash_planes", "feed_lines", "like_events", "pair_log", "recommend_requests"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/none") is None
    (tmp_path / "bad.parquet").write_bytes(b"no table at all")
    with pytest.raises(Exception):
        read_if_present(spark, f"{tmp_path}/bad.parquet").count()
    missing = feed_jobs.read_feed(spark, str(tmp_path))
    assert missing.count() == 0 and "post_id" in missing.columns


def test_text_after_the_json_object_is_rejected(spark):
    good = '{"tweet_id": 1, "user_id": "u", "text": "t"}'
    lines = [good, f" {good}\n", f"{good} junk", good * 2, good + "}", f"{good}, {good}", f"{good}] junk", f"[{good}]", "", "7"]
    found = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, x string").select("i", decode_post_json(F.col("x")).alias("p"))
    assert sorted(r.i for r in found.where("p.reason is null").collect()) == [0, 1]
