"""Token alignment against its brute-force version."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyline.llm import bpe
from tallyline.llm.bpe import FragmentCoder, token_bytes
from tallyline.llm.texts import slices
from tallyline.llm.token_alignment import PieceCoder, align_tokens, link_counts, score_links
from tests.llm import plain

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, groups string, n_a int"
TEXTS = [
    None, "", " ", "one", "  two  spaces  ", "Tokens line up, or don't.\n\n\tThe end ", "naïve café 漢字 🙂 \x00\x7f",
    "<|endoftext|> and <s> are text", "a▁b is not the same as a b", "counted 1,234,567 times" * 3, "x" * 3000,
    "long text of many words " * 4000, "one", "Ünder lined text\r\n",
]


@pytest.fixture(scope="module")
def expected() -> list[list]:
    first = Tokenizer.from_file(BYTE_LEVEL)
    first.encode_special_tokens = True
    with open(BYTE_LEVEL, encoding="utf-8") as file:
        of_first = token_bytes(file.read())
    second = SentencePieceProcessor(model_file=PIECES)

    def of_second(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    out = []
    for text in TEXTS:
        a = [(i, of_first[i]) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, of_second(i)) for i in second.encode(text)] if text else []
        same = b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode()
        out.append(plain.aligned(a, b) if same else [])
    return out


@pytest.fixture(scope="module")
def groups(spark):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA)
    return align_tokens(documents.repartition(3), BYTE_LEVEL, PIECES)


def test_groups(groups, expected):
    rows = {r.doc_id: r for r in groups.collect()}
    for i, want in enumerate(expected):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in want)
        assert rows[i].groups == written
        assert (rows[i].n_a, rows[i].n_b) == tuple(sum(len(g[side]) for g in want) for side in (0, 1))
    assert not expected[8] and sum(map(bool, expected)) == len(TEXTS) - 3


@pytest.mark.parametrize("block", [10, 1_000_000])
def test_scores_of_links(groups, expected, block):
    pairs = [[(a[-1], b[-1]) for a, b in of_text] for of_text in expected]
    n = Counter(x for of_text in pairs for x in of_text)
    most = {b: max(k for (_, other), k in n.items() if other == b) for _, b in n}
    got = {r.doc_id: (r.n_best, r.count_sum) for r in score_links(groups, link_counts(groups), block).collect()}
    assert got == {i: (sum(n[x] == most[x[1]] for x in of_text), sum(n[x] for x in of_text)) for i, of_text in enumerate(pairs)}


def test_no_documents(spark):
    nothing = align_tokens(spark.createDataFrame([], SCHEMA), BYTE_LEVEL, PIECES)
    assert nothing.collect() == []
    assert score_links(nothing, link_counts(nothing)).collect() == []


def coders():
    with open(BYTE_LEVEL, encoding="utf-8") as one, open(PIECES, "rb") as two:
        return FragmentCoder(one.read()), PieceCoder(two.read())


def test_marks_at_words_need_no_new_encoding():
    text = " (word), word; word: word! \"word\" word) e\u0301, \n<word> word\n  word"
    coder = coders()[1]
    for part in slices(pa.array([text, " word", text])):
        ids, first = coder.encode(part)
    want = [coder.model.encode(x[1:]) for x in (text, " word", text)]
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:], strict=False)] == want
    learned = []
    coder.coded = lambda texts: learned.extend(texts) or [[] for _ in texts]
    for part in slices(pa.array([" word: (word) word, word!"])):
        coder.encode(part)
    assert learned == []


@pytest.mark.parametrize("which", [0, 1])
def test_fragments_that_come_again_are_kept(monkeypatch, which):
    monkeypatch.setattr(bpe, "MOST_KNOWN", 40)
    coder, learned = coders()[which], []
    coded = coder.coded
    coder.coded = lambda texts: learned.extend(texts) or coded(texts)
    for number in range(200):
        text = f" often {'qxzjk'[number % 5] * (number // 5 + 1)}"
        (part,) = slices(pa.array([text]))
        assert coder.encode(part)[0].tolist() == coded([text])[0]
    assert learned.count(" often") == 1
    assert len(coder.known) < 50
