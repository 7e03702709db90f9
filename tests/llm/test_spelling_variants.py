"""Spelling variants against their brute-force version."""

from __future__ import annotations

import random

from tallyline.llm.spelling_variants import group_spellings
from tests.llm import plain

SCHEMA = "text string, word string, n long"


def _texts() -> list[str | None]:
    """Made-up words with typing errors of every kind, runs of equal letters, very long words and odd texts."""
    rng = random.Random(11)
    letters = "aabbcé÷zÿ"
    words = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(40)] + ["aaaaaa", "aaaaa", "b" * 3000 + "c", "b" * 3000]

    def typed() -> str:
        word = rng.choice(words)
        at = rng.randrange(len(word))
        wrong = [word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]]
        return rng.choice([word] * 9 + wrong)

    texts = [" ".join(typed() for _ in range(rng.randint(1, 60))) for _ in range(150)]
    chain = "planet " * 16 + "planes " * 8 + "planas " * 4
    return [None, "", "123 --", chain, "漢字漢字漢字 ABBEY abbey Abbey abbay Abbay aBBay ÉTUDE", *texts, texts[0], texts[0].upper()]


def test_variants_and_their_forms(spark):
    texts = _texts()
    documents = spark.createDataFrame([(t, "x", 1) for t in texts], SCHEMA).repartition(3)
    got = {r.word: tuple(r)[1:] for r in group_spellings(documents).collect()}
    assert got == plain.spellings(texts)
    assert any(form and root != form for form, root, *_ in got.values())


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []
    assert group_spellings(spark.createDataFrame([("a b c", "x", 1)], SCHEMA)).collect() == []
