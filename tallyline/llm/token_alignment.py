"""Alignment of the tokens that two tokenizers make of the same texts.

One tokenizer is a byte-level BPE, the other a sentence-piece model with byte fallback. Both token lists are
laid on one line of byte offsets. A backward merge_asof, keyed by document, finds for each token's start the
other side's token that covers it; both directions together give all overlaps. Overlapping tokens that
end at the same byte are linked, and each link closes a group: the shortest runs of tokens of
both sides that stand for the same bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType
from sentencepiece import SentencePieceProcessor

from tallyline.llm.bpe import FragmentCoder, Fragments, pairs_inside, token_bytes
from tallyline.llm.stored import stored
from tallyline.llm.texts import Slice, give_back_memory, ranges, slices

# Pairs of ids whose counts are sent to the tasks at once, 16 bytes each.
BLOCK_PAIRS = 2_000_000
# Bytes of text that are aligned at once; the tables of their tokens take far more memory.
SLICE_BYTES = 400_000
# Documents whose links are scored at once.
SCORED_AT_ONCE = 500

# A character that is part of no longer piece.
MARK = "\n"


class PieceCoder(Fragments):
    """A sentence-piece BPE model that encodes fragments between forced boundaries.

    A merge never joins two characters that stand side by side in no piece, so texts are cut there.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        special = [self.model.is_control(i) or self.model.is_unknown(i) for i in range(len(pieces))]
        self.table = [
            b"" if out else bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode()
            for i, (x, out) in enumerate(zip(pieces, special, strict=True))
        ]
        inside = pairs_inside(self.table)
        if inside[ord(MARK)].any() or inside[:, ord(MARK)].any():
            raise ValueError("the model has pieces with line breaks")
        self.forced = ~inside
        # bytes of one character stay together, and so do characters that a normalizer may join
        self.forced[:, 0x80:] = False
        self.before = len(self.model.encode(MARK))

    def cuts(self, part: Slice) -> np.ndarray:
        cut = np.zeros(len(part.data) + 1, bool)
        cut[1:-1] = self.forced[part.data[:-1], part.data[1:]]
        cut[part.starts] = True
        return np.flatnonzero(cut[:-1])

    def coded(self, texts: list[str]) -> list[list[int]]:
        # the model puts a space in front of every text; it must not join with the fragment
        return [x[self.before :] for x in self.model.encode([MARK + x for x in texts], num_threads=1)]


class ByteTable:
    """The bytes of every token of a vocabulary, for whole arrays of ids."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.place = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.data[np.repeat(self.place[ids], size) + ranges(size)]


@lru_cache(1)
def _coders(byte_level: str, pieces: bytes) -> tuple[FragmentCoder, ByteTable, PieceCoder, ByteTable]:
    # a task has one core; more threads would each hold memory of their own
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    first, second = FragmentCoder(byte_level), PieceCoder(pieces)
    # strings of special tokens are ordinary text here
    first.tokenizer.encode_special_tokens = True
    first.special = []
    return first, ByteTable(token_bytes(byte_level)), second, ByteTable(second.table)


def _faithful(part: Slice, ids: np.ndarray, first: np.ndarray, table: ByteTable) -> np.ndarray:
    """Which texts of a slice are the joined bytes of their tokens."""
    joined = table.join(ids)
    ends = np.concatenate(([0], np.cumsum(table.size[ids])))[first]
    same = np.diff(ends) == np.diff(part.starts)
    for i in np.flatnonzero(same):
        same[i] = np.array_equal(joined[ends[i] : ends[i + 1]], part.data[part.starts[i] : part.starts[i + 1]])
    return same


def _tokens(ids: np.ndarray, first: np.ndarray, table: ByteTable, keep: np.ndarray) -> pd.DataFrame:
    """document, id and byte range of all tokens of the documents to keep, in order."""
    document = np.repeat(np.arange(len(keep)), np.diff(first))
    ids, document = ids[keep[document]], document[keep[document]]
    end = np.cumsum(table.size[ids])
    return pd.DataFrame({"document": document, "start": end - table.size[ids], "end": end, "number": np.arange(len(ids)), "id": ids})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens of ``a`` and ``b`` that share bytes: number_a, end_a, number_b, end_b.

    Both have document, start, end and number, sorted by start; the tokens of a document cover the same bytes
    on both sides without gaps.
    """
    columns = ["document", "start", "end", "number"]
    out = ["document", "number_a", "end_a", "number_b", "end_b"]
    left = pd.merge_asof(a[columns], b[columns].assign(other=b["start"]), on="start", by="document", suffixes=("_a", "_b"))
    # a common start gives the same pair in both directions
    common = left.loc[left["other"] == left["start"], "number_b"].to_numpy()
    rest = np.ones(len(b), bool)
    rest[np.searchsorted(b["number"].to_numpy(), common)] = False
    right = pd.merge_asof(b.loc[rest, columns], a[columns], on="start", by="document", suffixes=("_b", "_a"))
    return pd.concat((left[out], right[out]))


def _aligned(files, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, first_bytes, second, second_bytes = _coders(*files.value)
    for batch in batches:
        for part in slices(batch.column("text"), size=SLICE_BYTES):
            ids_a, at_a = first.encode(part)
            ids_b, at_b = second.encode(part)
            keep = _faithful(part, ids_a, at_a, first_bytes) & _faithful(part, ids_b, at_b, second_bytes)
            a, b = _tokens(ids_a, at_a, first_bytes, keep), _tokens(ids_b, at_b, second_bytes, keep)
            pairs = overlaps(a, b)
            links = pairs[pairs["end_a"] == pairs["end_b"]].sort_values("number_a")
            cut_a, cut_b = (links[f"number_{side}"].to_numpy() + 1 for side in "ab")
            n = np.bincount(links["document"].to_numpy(), minlength=part.n)
            last_a, last_b = a["id"].to_numpy(np.int64)[cut_a - 1], b["id"].to_numpy(np.int64)[cut_b - 1]
            yield pa.record_batch(
                [
                    batch.column("doc_id").slice(part.first, part.n),
                    pa.array(np.bincount(a["document"].to_numpy(), minlength=part.n)),
                    pa.array(np.bincount(b["document"].to_numpy(), minlength=part.n)),
                    pa.array(_written(a["id"].to_numpy(), cut_a, b["id"].to_numpy(), cut_b, n), pa.string()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(last_a << 32 | last_b)),
                ],
                ["doc_id", "n_a", "n_b", "groups", "links"],
            )
            # over 100 MB by the end of a task
            give_back_memory()


def _written(a: np.ndarray, cut_a: np.ndarray, b: np.ndarray, cut_b: np.ndarray, groups: np.ndarray) -> list[bytes]:
    """The groups of each document as text, from the ids of both sides and where each group ends."""
    size_a, size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
    ids = np.empty(len(a) + len(b), np.int64)
    # each group has its a, then its b
    ids[np.arange(len(a)) + np.repeat(cut_b - size_b, size_a)] = a
    ids[np.arange(len(b)) + np.repeat(cut_a, size_b)] = b
    digits, length = _digits()
    text, size = digits[ids], length[ids]
    marks = np.full(len(ids), ord(","), np.uint8)
    marks[cut_a + cut_b - size_b - 1] = ord("|")
    marks[cut_a + cut_b - 1] = ord(";")
    text[np.arange(len(ids)), size] = marks
    data = text[text > 0].tobytes()
    ends = np.append(0, np.cumsum(size + 1))[np.append(0, cut_a + cut_b)][np.append(0, np.cumsum(groups))].tolist()
    return [data[start : max(start, end - 1)] for start, end in zip(ends, ends[1:], strict=False)]


@cache
def _digits() -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all ids below 2**18, with room for a mark, and how many there are."""
    text = [str(i).encode() for i in range(2**18)]
    return np.array([x.ljust(7, b"\0") for x in text], "S7").view(np.uint8).reshape(-1, 7), np.array([len(x) for x in text])


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokens of every text (doc_id, text) by both tokenizers, in groups that stand for the same bytes.

    ``byte_level`` is the file of a byte-level BPE tokenizer, ``pieces`` that of a sentence-piece model. Both
    encode the text after a space. Returns doc_id, n_a, n_b (number of tokens), groups and links. Groups are written as
    ``a1,a2|b1;a3|b2,b3`` with the ids of both sides. Links are pairs of ids of tokens that end together, the last
    ones of each group, as numbers a * 2**32 + b. Texts that are null or empty, or that either
    tokenizer can't give back byte by byte, have no tokens. Each input row gives one row; further columns
    are not read, but doc_id may be a struct that carries some.
    """
    with open(byte_level, encoding="utf-8") as one, open(pieces, "rb") as two:
        files = documents.sparkSession.sparkContext.broadcast((one.read(), two.read()))
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text")
    rows = documents.select("doc_id", spaced)
    schema = rows.drop("text").schema.add("n_a", LongType()).add("n_b", LongType())
    schema = schema.add("groups", StringType()).add("links", ArrayType(LongType()))
    return rows.mapInArrow(lambda batches: _aligned(files, batches), schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best) for all links: how often each pair of ids is linked.

    ``best`` tells whether no other a is linked with this b more often.
    """
    pairs = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    pairs = stored(pairs.withColumn("b", F.col("pair").bitwiseAND(2**32 - 1)), "linked-ids")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _scored(block, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what the pairs of a block contribute to n_best and count_sum; ``names`` are the columns to return."""
    # a worker that aligned texts before needs its coders and the memory of its tables no more
    _coders.cache_clear()
    give_back_memory()
    pairs, counts = block.value
    for batch in (x.slice(at, SCORED_AT_ONCE) for x in batches for at in range(0, x.num_rows, SCORED_AT_ONCE)):
        lists = batch.column("links")
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        key = lists.flatten().to_numpy(zero_copy_only=False)
        place = np.minimum(np.searchsorted(pairs, key), max(len(pairs) - 1, 0))
        n = np.where(pairs[place] == key, counts[place], 0) if len(pairs) else np.zeros(len(key), np.int64)
        total = np.zeros((2, batch.num_rows), np.int64)
        total[0] = np.bincount(row[n & 1 > 0], minlength=batch.num_rows)
        np.add.at(total[1], row, n >> 1)
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        for name, more in zip(("n_best", "count_sum"), total, strict=True):
            columns[name] = pa.array(columns[name].to_numpy() + more)
        yield pa.record_batch([columns[name] for name in names], names)


def score_links(rows: DataFrame, counts: DataFrame, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Replace the links of rows by n_links, n_best (links whose pair is best) and count_sum (over their pairs' counts).

    ``counts`` comes from :func:`link_counts`. It goes to the tasks in blocks of about ``block_pairs`` pairs, one after
    another, as both sums can be taken in parts; most corpora need one block.
    """
    counts = stored(counts, "pair-counts")
    blocks = max(1, -(-counts.count() // block_pairs))
    none = F.lit(0).cast("long")
    rows = rows.withColumns({"n_links": F.size("links").cast("long"), "n_best": none, "count_sum": none})
    context = rows.sparkSession.sparkContext
    for number in range(blocks):
        chosen = counts.where(F.pmod(F.hash("pair"), F.lit(blocks)) == number)
        # the lowest bit of a count tells whether the pair is a best one
        packed = chosen.select("pair", (2 * F.col("n") + F.col("best").cast("int")).alias("n")).toArrow()
        pair, n = packed["pair"].to_numpy(), packed["n"].to_numpy()
        order = np.argsort(pair)
        block = context.broadcast((pair[order], n[order]))
        if number:
            rows = stored(rows, "scored-links")
        # the last block is the last to need the links
        schema = (rows.drop("links") if number == blocks - 1 else rows).schema
        rows = rows.mapInArrow(lambda batches, block=block, names=schema.names: _scored(block, names, batches), schema)
    return rows
