"""Byte-level BPE encoding of whole texts by forced boundaries.

A merge can only join two bytes that stand side by side inside some token of the vocabulary. Where a
byte pair occurs in no token, every tokenization has a cut. Texts are split at such pairs, the
resulting fragments are encoded independently, and their ids are put together again. A worker
remembers the fragments it has encoded. Cuts are left out where the tokenizer's own word splitting could look past them:
after white space, before an apostrophe and inside a character.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from tallyline.llm.texts import WHITE, Slice, ranges, slices

# Fragments a worker remembers before it starts anew.
MOST_KNOWN = 250_000
# Fragments or documents whose Python objects exist at the same time.
AT_ONCE = 10_000

# Ends of UTF-8 characters that may be white space outside of ASCII: U+0085 and U+00A0, U+1680, and
# the blocks that hold U+2000 to U+205F and U+3000.
_WIDE_SPACE = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")


@cache
def _byte_of() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE tokenizer, by id."""
    spec = json.loads(definition)
    tokens = {number: bytes(map(_byte_of().__getitem__, token)) for token, number in spec["model"]["vocab"].items()}
    tokens |= {x["id"]: x["content"].encode() for x in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def pairs_inside(tokens: list[bytes]) -> np.ndarray:
    """Which bytes (rows) stand before which others (columns) in any token."""
    inside = np.zeros((256, 256), bool)
    for data in tokens:
        pair = np.frombuffer(data, np.uint8)
        inside[pair[:-1], pair[1:]] = True
    return inside


class Fragments:
    """Texts encoded in fragments, each on its own; fragments that were encoded before are found by their hashes."""

    def __init__(self) -> None:
        # sorted hashes, whether each came again since it was learned, and where its ids lie
        self.known, self.again = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def cuts(self, part: Slice) -> np.ndarray:
        """Starts of all fragments of a slice; documents start one."""
        raise NotImplementedError

    def coded(self, texts: list[str]) -> list[list[int]]:
        """Ids of each fragment."""
        raise NotImplementedError

    def _forget(self) -> None:
        """Keep only fragments that came again, or none if those are too many."""
        stay = self.again & (np.count_nonzero(self.again) <= MOST_KNOWN // 2)
        begin, size = self.begin[stay], self.size[stay]
        self.ids = self.ids[np.repeat(begin, size) + ranges(size)]
        self.known, self.begin, self.size = self.known[stay], np.cumsum(size) - size, size
        self.again = np.zeros(len(size), bool)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode fragments that are new."""
        sizes, ids = [], [self.ids]
        for at in range(0, len(texts), AT_ONCE):
            coded = self.coded(texts[at : at + AT_ONCE])
            sizes.append(np.fromiter(map(len, coded), np.int64, len(coded)))
            ids.append(np.fromiter(chain.from_iterable(coded), np.int32, int(sizes[-1].sum())))
        size = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.again = np.concatenate((self.again, np.zeros(len(size), bool)))[order]
        self.begin = np.concatenate((self.begin, len(self.ids) + np.cumsum(size) - size))[order]
        self.size = np.concatenate((self.size, size))[order]
        self.ids = np.concatenate(ids)

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents of a slice in a row, and where each document's ids start."""
        start = self.cuts(part)
        end = np.append(start[1:], len(part.data))
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(part.n + 1, np.int64)
        if len(self.known) > MOST_KNOWN:
            self._forget()
        # most fragments occur often, and sorted hashes are found much faster
        hashes, some, kind = np.unique(part.hashes(start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        old = np.append(self.known, np.uint64(0))[place] == hashes
        self.again[place[old & (place < len(self.known))]] = True
        if not old.all() or not len(self.known):
            raw, some = part.data.tobytes(), some[~old]
            self._learn(hashes[~old], [raw[a:b].decode() for a, b in zip(start[some].tolist(), end[some].tolist(), strict=True)])
            place = np.searchsorted(self.known, hashes)
        count, begin = self.size[place][kind], self.begin[place][kind]
        ids = self.ids[np.repeat(begin, count) + ranges(count)]
        first = np.searchsorted(start, part.starts)
        return ids, np.concatenate(([0], np.cumsum(count)))[first]


class FragmentCoder(Fragments):
    """A byte-level BPE tokenizer (its JSON) that encodes fragments between forced boundaries."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [x["content"].encode() for x in json.loads(definition)["added_tokens"]]
        forced = ~pairs_inside(token_bytes(definition))
        forced[WHITE | (np.arange(256) >= 28) & (np.arange(256) < 33)] = False
        forced[:, ord("'")] = False
        forced[:, 0x80:0xC0] = False
        self.forced = forced

    def coded(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def cuts(self, part: Slice) -> np.ndarray:
        """Starts of all fragments of a slice; documents and special tokens start and end one."""
        data = part.data
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[1:-1] = self.forced[data[:-1], data[1:]]
        for space in _WIDE_SPACE:
            cut[_found(data, space) + len(space)] = False
            if len(space) == 2 and space[0] != 0xC2:
                three = _found(data, space) + 3
                cut[three[three < len(cut)]] = False
        raw = data.tobytes() if any(map(len, self.special)) else b""
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                cut[at : at + len(token) + 1] = False
                cut[[at, at + len(token)]] = True
                at = raw.find(token, at + len(token))
        cut[part.starts] = True
        return np.flatnonzero(cut[:-1])


def _found(data: np.ndarray, what: bytes) -> np.ndarray:
    """Places at which a short byte string starts."""
    n = len(data) - len(what) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    hit = data[:n] == what[0]
    for i, byte in enumerate(what[1:], 1):
        hit &= data[i : n + i] == byte
    return np.flatnonzero(hit)


@lru_cache(1)
def _coder_of(definition: str) -> FragmentCoder:
    return FragmentCoder(definition)


def _coder(definition) -> FragmentCoder:
    """The coder of a worker process, kept from task to task with the fragments it knows."""
    return _coder_of(definition.value)


def _encoded(definition, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) for batches of doc_id and text."""
    coder = _coder(definition)
    for batch in batches:
        for part in slices(batch.column("text")):
            ids, first = coder.encode(part)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
            yield pa.record_batch([batch.column("doc_id").slice(part.first, part.n), lists], ["doc_id", "ids"])


def _decoded(definition, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with the text of their ids as a further column."""
    tokens = token_bytes(definition.value)
    size = np.fromiter(map(len, tokens), np.int64, len(tokens))
    place = np.cumsum(size) - size
    table = np.frombuffer(b"".join(tokens), np.uint8)
    for batch in (x.slice(at, AT_ONCE // 10) for x in batches for at in range(0, x.num_rows, AT_ONCE // 10)):
        lists = batch.column("ids")
        texts = []
        for i in range(batch.num_rows):
            ids = lists[i].values
            ids = ids.to_numpy(zero_copy_only=False) if ids is not None else np.zeros(0, np.int64)
            data = table[np.repeat(place[ids], size[ids]) + ranges(size[ids])]
            texts.append(data.tobytes().decode("utf-8", "replace"))
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every text, as the byte-level BPE tokenizer in the file ``tokenizer`` encodes it.

    No special tokens are added; where a text holds a special token's string, it becomes that
    token. Null and empty texts have no ids. Each input row gives one row; further columns are not read,
    but doc_id may be a struct that carries some.
    """
    definition = _definition(documents, tokenizer)
    rows = documents.select("doc_id", "text")
    schema = rows.drop("text").schema.add("ids", ArrayType(IntegerType()))
    return rows.mapInArrow(lambda batches: _encoded(definition, batches), schema)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, the decoded ids, to a table with a column ``ids``; special tokens stay in it.

    Bytes that form no character become U+FFFD. Null ids give an empty text. Other columns stay.
    """
    definition = _definition(encoded, tokenizer)
    rows = encoded.drop("text")
    schema = encoded.drop("text").schema.add("text", "string")
    return rows.mapInArrow(lambda batches: _decoded(definition, batches), schema)


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text): :func:`encode`, then :func:`decode`, in one Python worker for each task."""
    definition = _definition(documents, tokenizer)
    rows = documents.select("doc_id", "text")
    schema = rows.drop("text").schema.add("ids", ArrayType(IntegerType())).add("text", "string")
    return rows.mapInArrow(lambda batches: _decoded(definition, _encoded(definition, batches)), schema)


def _definition(df: DataFrame, tokenizer: str):
    """The tokenizer's JSON, sent to the executors; its size does not depend on the data."""
    with open(tokenizer, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
