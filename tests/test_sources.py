"""Sources and sinks: the CSV dump, the feed directory as a stream, and the
fan-out of posts to the topic and the feed."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from kindred.sources import dump as D
from kindred.streaming.feed import follow_feed


def test_csv_dump_keeps_quoted_newlines(spark, tmp_path):
    # A made-up export with a quoted newline, a comma and doubled quotes.
    (tmp_path / "dump.csv").write_text(
        'row_no,username,Text\n1,ann,"line one\nline two, with ""quotes"""\n2,bob,"  \t "\n3,cat,plain\n',
        encoding="utf-8",
    )
    df = D.read_dump_csv(spark, str(tmp_path / "dump.csv")).withColumn("row_no", F.col("row_no").cast("bigint"))
    rows = {r["row_no"]: r["Text"] for r in df.collect()}
    assert rows[1] == 'line one\nline two, with "quotes"'
    clean = D.clean_dump_text(df.withColumnRenamed("Text", "text"))
    assert sorted(r["row_no"] for r in clean.collect()) == [1, 3]
