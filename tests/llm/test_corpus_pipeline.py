"""Stages of the corpus pipeline over stored rows made up here."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tallyline.llm.stored import stored


def test_one_of_each_repeated_row_is_left(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(60))
    same_id, no_id, mixed, alone = (prose() for _ in range(4))
    rows = [(1, same_id), (1, same_id), (None, no_id), (None, no_id), (2, mixed), (None, mixed), (1, alone), (None, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "rows")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    left = stored(left, "rows")
    assert Counter(r.text for r in left.collect()) == Counter([same_id, no_id, mixed, alone, None])
    cut = corpus_pipeline.cut_repeated_passages(spark, left, "")
    assert Counter(r.text for r in cut.collect() if r.text) == Counter([same_id, no_id, mixed, alone])
    assert corpus_pipeline.drop_near_duplicates(spark, stored(docs.limit(0), "rows"), "").count() == 0
