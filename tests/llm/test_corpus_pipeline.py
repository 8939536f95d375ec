"""The chain from documents to training shards on texts made up for the tests."""

from __future__ import annotations

import contextlib
import io

import corpus_pipeline


def test_texts_that_stay_are_not_shuffled_to_drop_copies(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, texts[i] + " end") for i in range(20)] + [(200, None), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.near_duplicates(spark, docs, "")
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            kept.explain()
        found = kept.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.doc_id for r in found), key=lambda i: (i is None, i)) == [*range(60), 200, None]
    # One branch joins the few likely copies; the other leaves its texts in place.
    assert "LeftSemi" not in plan.getvalue() and "Union" in plan.getvalue()
