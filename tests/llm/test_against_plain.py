"""Corpus operators against their brute-force versions, over rows made up here, odd ones included."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyline.llm import bpe, repeated_passages, token_counts
from tallyline.llm.components import connected_components
from tallyline.llm.decontamination import find_leaks
from tallyline.llm.near_duplicates import near_duplicates
from tallyline.llm.quality_rules import quality_rules
from tallyline.llm.repeated_passages import remove_repeated_passages
from tallyline.llm.sharding import shard_rows
from tallyline.llm.stored import stored
from tallyline.session import shared_root
from tests.llm import plain

SCHEMA = "doc_id long, text string, key string, row long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts() -> list[str | None]:
    """Invented words: copies, near copies, shared passages, long, empty and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(60)
    out = [None, "", " \t\n", "one", "One", "a b c", "#* $ <>\n#* $ <>\n", "x" * 500, "don't  stop <|endoftext|>  now\r\n"]
    for _ in range(12):
        base = prose(rng.randint(60, 200)).split()
        out.append(" ".join(base))
        for _ in range(3):
            base[rng.randrange(len(base))] = rng.choice(words).upper()
            out.append(" ".join(base))
    out += [f"{prose(20)} {passage}\n{prose(20)}" for _ in range(6)]
    out += [prose(9) + ". " + prose(9), f"{prose(30)}\n" * 3, prose(5000), passage, passage]
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, rows):
    # columns named like the operators' own must not disturb them
    return spark.createDataFrame([(i, t, "k", 1) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates(documents, rows, words):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents, words).collect()}
    assert got == plain.groups(rows, words, 80)


def test_near_duplicates_leave_no_large_tables(documents):
    spark = documents.sparkSession
    folder = Path(shared_root(spark).removeprefix("file://"), "tallyline")
    before = set(folder.glob("*"))
    near_duplicates(documents).count()
    left = set(folder.glob("*")) - before
    assert left and not {c for x in left for c in spark.read.parquet(str(x)).columns} & {"keys", "shingles", "parity"}


def test_pairs_within_a_family_of_forms(spark):
    # made-up forms: all are just too different from each other, but for one partner each
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=9))
    form, texts = [word() for _ in range(260)], []
    for _ in range(40):
        own = [word() for _ in range(37)]
        texts += [" ".join([*form, *own]), " ".join([*form, *own[:9], *(word() for _ in range(28))])]
    rows = list(enumerate(texts))
    expected = plain.groups(rows, 4, 80)
    assert len({group for _, group in expected.values()}) == 40
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 4).collect()} == expected


def test_repeated_passages(documents, rows):
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(documents).collect())
    assert got == [(i, *x) for (i, _), x in zip(rows, plain.without_repeats([t for _, t in rows], 200), strict=True)]


def test_a_common_passage_over_many_tasks(spark):
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    common = letters(260)
    texts = [f"{letters(150)}{common}{letters(150)}" for _ in range(300)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in remove_repeated_passages(docs).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == [(i, x[1], x[3]) for i, x in enumerate(plain.without_repeats(texts, 200))]


def test_batches_tell_each_other_few_windows(spark, monkeypatch):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    common, sides = letters(190), [(letters(80), letters(80)) for _ in range(15)]
    texts = [f"{letters(100)}{left}{common}{right}{letters(100)}" for left, right in sides for _ in range(20)]
    rows = {}

    def counted(df, name):
        out = stored(df, name)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(repeated_passages, "stored", counted)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in remove_repeated_passages(docs).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == [(i, x[1], x[3]) for i, x in enumerate(plain.without_repeats(texts, 200))]
    assert rows["piece-windows"] < 10_000


@pytest.mark.parametrize("block_words", [30, 500_000])
def test_benchmark_leaks(spark, documents, rows, block_words):
    by_id = dict(rows)
    items = [("b1", " ".join(by_id[9].split()[5:40])), ("b2", "a B c"), ("b3", by_id[13][:200]), ("b4", None), ("b5", "..."), ("b0", by_id[9])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_leaks(documents, benchmark, block_words=block_words).collect()}
    assert got == {i: plain.leaks(t, items, 13) for i, t in rows}


def test_quality_rules(documents, rows):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules(documents).collect()}
    assert got == {i: plain.repetition(t) for i, t in rows}


def test_tokens_and_round_trip(documents, rows):
    library = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: (r.ids, r.text) for r in bpe.decode(bpe.encode(documents, TOKENIZER), TOKENIZER).collect()}
    assert {i: ids for i, (ids, _) in got.items()} == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {i: text for i, (_, text) in got.items()} == {i: t or "" for i, t in rows}
    assert {r.doc_id: (r.ids, r.text) for r in bpe.round_trip(documents, TOKENIZER).collect()} == got


def test_shards(documents, rows):
    got = shard_rows(documents, 7).collect()
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and sorted(r.doc_id for r in got) == [i for i, _ in rows]
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = {(r.doc_id, r.shard, r.slot) for r in shard_rows(documents.repartition(5), 7).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in got}


def test_token_ledger(spark, tmp_path):
    table = lambda *texts: spark.createDataFrame([(t, "s", None) for t in texts], "text string, source string, lang string")
    count = lambda *texts: token_counts.token_counts(table(*texts), TOKENIZER, "v1")
    totals = lambda: [tuple(r) for r in token_counts.token_totals(spark, str(tmp_path)).collect()]
    tokens = lambda *texts: sum(len(Tokenizer.from_file(TOKENIZER).encode(t or "", add_special_tokens=False).ids) for t in texts)
    assert totals() == []
    first = token_counts.signed_changes(count("one two", "three", None))
    for _ in range(2):  # the same batch again changes nothing
        token_counts.commit_batch(first, str(tmp_path), "day 1")
        assert totals() == [("s", None, "v1", 3, tokens("one two", "three"))]
    revised = token_counts.signed_changes(count("three and four"), count("three", None))
    token_counts.commit_batch(revised, str(tmp_path), "day 2")
    token_counts.commit_batch(first, str(tmp_path), "day 1")  # an old batch again changes nothing either
    assert totals() == [("s", None, "v1", 2, tokens("one two", "three and four"))]
    token_counts.commit_batch(token_counts.signed_changes(None, count("one two", "three and four")), str(tmp_path), "day 3")
    assert totals() == []


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(60, 50), (60, 70), (80, 80)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50, 70: 50}


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id string, text string")
    results = [near_duplicates(nothing), remove_repeated_passages(nothing), find_leaks(nothing, items), quality_rules(nothing)]
    results += [bpe.decode(bpe.encode(nothing, TOKENIZER), TOKENIZER), shard_rows(nothing, 3)]
    assert [x.count() for x in results] == [0] * len(results)


def test_null_ids_and_repeated_rows(spark):
    text = "the same dozen words stand here again and again for a test"
    rows = [(None, text, "k", 1), (3, text, "k", 1), (3, text, "k", 1), (None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(None, text)], "item_id string, text string")
    for result in (
        near_duplicates(docs), remove_repeated_passages(docs), find_leaks(docs, items), quality_rules(docs), shard_rows(docs, 2),
        bpe.encode(docs, TOKENIZER),
    ):
        assert Counter(r.doc_id for r in result.collect()) == {None: 2, 3: 2}
