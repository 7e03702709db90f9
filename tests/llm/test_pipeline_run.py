"""The corpus pipeline from end to end, over a folder of tables made up here."""

from __future__ import annotations

import os
import random
import tempfile

from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_returns_ids_of_what_it_keeps(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item, passage = prose(40), prose(60)
    texts = {i: prose(80) for i in range(20)}
    texts |= {20: texts[3], 21: f"{texts[4]} more", 22: item, 23: "too short", 24: None, 25: "again " * 200}
    texts |= {26: f"{prose(90)} {passage}", 27: f"{passage} {prose(90)}"}
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    result = corpus_pipeline.run(spark, folder)
    got = {r.doc_id: r for r in result.collect()}
    assert set(got) == {*range(20), 26, 27}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(r.ids == library.encode(r.text, add_special_tokens=False).ids and r.n_tokens == len(r.ids) for r in got.values())
    assert all(got[i].text == texts[i] and got[i].source == "web" for i in range(20))
    assert passage not in got[26].text and len(got[27].text) < len(texts[27]) - 300
