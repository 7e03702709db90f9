"""Line removal against its brute-force version, in one batch and in several, and its index."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from tallyline.llm.repeated_lines import FANOUT, add_lines, drop_repeated_lines, line_index
from tests.llm import plain

SCHEMA = "doc_id long, text string, lines string, place int"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: common and rare lines, copies, long, empty and odd ones, repeated rows, rows without an id."""
    rng = random.Random(3)
    known = ["".join(rng.choices("abcde é漢", k=rng.randint(4, 30))) for _ in range(60)] + ["Terms apply to all readers"]
    text = lambda n: "\n".join(rng.choice((str.upper, str, "\t{} \r".format))(rng.choice(known)) for _ in range(n))
    texts = [None, "", "\n\n", " \t", "short", "short", "A line of ten", " a LINE of ten\v", "É line of ten", "é line of ten"]
    texts += [text(rng.randint(1, 12)) for _ in range(80)] + [text(4000)]
    out = list(enumerate(texts))
    return [*out, out[20], (30, "another text under an id of its own line"), (None, texts[25]), (None, "only here, without an id")]


def _left(df) -> list[tuple]:
    return sorted((r.doc_id is None, r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in df.collect())


@pytest.mark.parametrize("batches", [1, 5])
def test_lines_stay_with_the_first_document(spark, rows, batches):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    want = sorted((i is None, i, *x) for (i, _), x in zip(rows, plain.first_lines(rows)))
    assert _left(drop_repeated_lines(documents, batches=batches)) == want


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_index_grows_by_batches(spark):
    folder = tempfile.mkdtemp(prefix="line-index-")
    index = line_index(spark, folder, 4)
    batch = lambda n: spark.createDataFrame([(n, f"a line of batch {n}\na line of every batch")], "doc_id long, text string")
    places = lambda rows: [r.places for r in rows.collect()]
    # ids fall, so only the order of batches can decide
    assert [places(add_lines(batch(9 - n), index, str(n))) for n in range(FANOUT + 1)] == [[], *[[[1]]] * FANOUT]
    assert sorted(index.runs().values()) == [0, 1]
    before = os.listdir(folder)
    assert places(add_lines(batch(9), index, "0")) == []
    assert os.listdir(folder) == before
    # another session finds the same runs by their folder
    for run in index.runs():
        spark.sql(f"DROP TABLE {run}")
    assert places(add_lines(batch(9), line_index(spark, folder, 4), "again")) == [[0, 1]]


def test_runs_are_not_shuffled(spark):
    index = line_index(spark, tempfile.mkdtemp(prefix="line-index-"), 4)
    runs = [index.read(index.write(spark.range(n).selectExpr("id AS hash_a", "id AS hash_b"))) for n in (50, 20)]
    plan = runs[0].hint("merge").join(runs[1].hint("merge"), ["hash_a", "hash_b"], "left_anti")
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    assert plan.count() == 30
