"""Inputs that once misled an operator: cut archives, long runs of token characters, unknown junk."""

from __future__ import annotations

import gzip
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from tablewright.llm import ranking, warc
from tablewright.llm.secret_scan import MORE_RULES


def test_an_archive_cut_between_records_is_an_error():
    draw = random.Random(4)
    records = [warc.make_record(i, "http://a.example", draw.randbytes(60_000).hex().encode(), None) for i in range(4)]
    whole = gzip.compress(b"".join(records))
    assert list(warc.split_records(warc.inflate(io.BytesIO(whole + whole)))) == records * 2
    for size in range(len(whole) // 2, len(whole), 4999):
        with pytest.raises(ValueError):
            list(warc.split_records(warc.inflate(io.BytesIO(whole[:size]))))
    # All records can be read, but the end of the stream is missing.
    with pytest.raises(ValueError, match="gzip member"):
        list(warc.split_records(warc.inflate(io.BytesIO(whole[:-4]))))


def test_web_tokens_are_found_in_one_pass():
    rule = next(r for r in MORE_RULES if r.kind == "web_token")
    plain = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+")
    draw = random.Random(6)
    found = 0
    for _ in range(20_000):
        # Made-up tokens.
        text = "".join(draw.choices(["eyJ", "abcdefgh", "a", ".", ".eyJ", " ", "é"], (3, 5, 1, 2, 4, 1, 1), k=14))
        spans = [m.span() for m in plain.finditer(text)]
        assert [m.span(rule.span) for m in rule.regex.finditer(text)] == spans
        found += len(spans)
    assert found > 500
    for run in ("eyJ" * 400_000, "eyJ" * 400_000 + ".eyJ"):
        assert rule.regex.search(run) is None


def test_ranking_knows_junk_by_more_than_its_marks(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    model = ranking.train_ranker(docs, labels.where("doc_id % 3 <> 1"))
    other = F.translate("text", "*$!|", "=~?^")
    held = ranking.rank_documents(docs.withColumn("text", other), model).join(labels.where("doc_id % 3 = 1"), "doc_id").toPandas()
    assert (held.predicted == held.quality).mean() > 0.9
