"""Removal of long byte strings that occur more than once in a corpus.

The collection's suffix order is built column by column: each round puts one more symbol in front
of every string, and updates the order and the common prefixes of neighbours from the round before.
Whole documents would need as many rounds as the longest one has bytes, so the strings are short
pieces instead. In every window of LENGTH bytes the smallest hash of a GRAM-byte substring marks
an anchor. The anchor depends on the window's bytes only, so equal windows meet under one anchor, at
the same place. A piece is the text of neighbouring windows with one anchor; pieces of an anchor
are lined up at it, and at most 2 * LENGTH rounds find every window that two of them share.

Pieces reach the tasks through a sort over all of them, as sequential files. A common passage may
fill many tasks, so groups that touch the edge of a batch are compared over all batches in two steps. Every
window of LENGTH bytes holds a shorter one, a probe, that starts at a multiple of STEP from the anchor. Hashes of
probes go first, a few for each piece; whole windows follow only around probes that repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tallyline.llm.stored import stored, stored_for_now
from tallyline.llm.texts import Slice, covered, mixed, ranges, runs, slices

LENGTH = 200
GRAM = 32
STEP = 13  # bytes between probes, and less than a gram

_PLACE = np.uint64(2**31 - 1)


def anchors(part: Slice, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The pieces of all documents of a slice: first window, number of windows, anchor, document."""
    reach = length - gram + 1
    n = len(part.data)
    place = np.arange(max(0, n - gram + 1))
    if n < length:
        return (np.zeros(0, np.int64),) * 4
    ranked = (part.hashes(place, place + gram) & ~_PLACE) | place.astype(np.uint64)
    full = np.full(-(-len(ranked) // reach) * reach, np.uint64(2**64 - 1))
    full[: len(ranked)] = ranked
    blocks = full.reshape(-1, reach)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = np.maximum(np.diff(part.starts) - length + 1, 0)
    at = np.repeat(part.starts[:-1], windows) + ranges(windows)
    doc = np.repeat(np.arange(part.n), windows)
    anchor = (np.minimum(right[at], left[at + reach - 1]) & _PLACE).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    return at[first], np.diff(np.append(first, len(at))), anchor[first], doc[first]


def _pieces(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            for part in slices(batch.column(2)):
                at, windows, anchor, doc = anchors(part, length, gram)
                yield pa.record_batch(
                    {
                        "doc": keys[0][part.first + doc],
                        "body": keys[1][part.first + doc],
                        "at": (at - part.starts[doc]).astype(np.int32),
                        "windows": windows.astype(np.int32),
                        "anchor": (anchor - at).astype(np.int32),
                        "gram": part.hashes(anchor, anchor + gram).view(np.int64),
                        "piece": part.hashes(at, at + windows + length - 1).view(np.int64),
                    }
                )

    return run


def _contents(length: int):
    """Bytes of the pieces listed for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            lists = batch.column("pieces")
            rows = lists.flatten()
            doc = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            at, windows = (rows.field(x).to_numpy(zero_copy_only=False) for x in ("at", "windows"))
            out, last, body = [], -1, b""
            for d, a, w in zip(doc.tolist(), at.tolist(), windows.tolist(), strict=True):
                if d != last:
                    last, body = d, texts[d].as_py()
                out.append(body[a : a + w + length - 1])
            yield pa.record_batch(
                [rows.field("gram"), rows.field("piece"), rows.field("anchor"), pa.array(out, pa.binary())],
                ["gram", "piece", "anchor", "bytes"],
            )

    return run


def shared_windows(
    part: Slice, anchor: np.ndarray, group: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each piece that another piece of its group also has; else -1.

    Pieces are sorted by group. ``order`` lists them by the text that follows the current column,
    ``common`` holds how many bytes each shares with the one before it in that order.
    """
    n = part.n
    size = np.diff(part.starts)
    first, last = np.full(n, -1), np.full(n, -1)
    order, common = np.arange(n), np.zeros(n, np.int64)
    key_of = group.astype(np.int64) * 257
    for column in range(length - 1, gram - length - 1, -1):
        byte = anchor[order] + column
        there = (byte >= 0) & (byte < size[order])
        symbol = np.where(there, part.data[np.where(there, part.starts[order] + byte, 0)].astype(np.int64), 256)
        key = key_of[order] + symbol
        move = np.argsort(key, kind="stable")
        same = np.zeros(n, bool)
        same[1:] = (key[move[1:]] == key[move[:-1]]) & (symbol[move[1:]] != 256)
        to = np.flatnonzero(same)
        low, high = move[to - 1] + 1, move[to]
        least = _range_minima(common, low, high)
        common = np.zeros(n, np.int64)
        common[to] = least + 1
        order = order[move]
        if column <= 0:
            long = common >= length
            long[:-1] |= long[1:]
            hit = order[long]
            place = anchor[hit] + column
            first[hit] = place
            last[hit] = np.where(last[hit] < 0, place, last[hit])
    return first, last


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest of values[low..high] for each pair of ends."""
    if not len(low):
        return np.zeros(0, np.int64)
    level = np.frexp((high - low + 1).astype(float))[1] - 1
    out = values[high].copy()
    table = values
    for k in range(int(level.max()) + 1):
        if k:
            half = 1 << (k - 1)
            table = np.minimum(table[:-half], table[half:])
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[low[at]], table[high[at] - (1 << k) + 1])
    return out


def _matches(length: int, gram: int):
    """Shared windows within each batch, and probes of the groups at its edges."""
    size = length - STEP + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, pieces = (batch.column(x).to_numpy() for x in ("gram", "piece"))
            anchor = batch.column("anchor").to_numpy().astype(np.int64)
            for part in slices(batch.column("bytes")):
                here = slice(part.first, part.first + part.n)
                g, p, a = grams[here], pieces[here], anchor[here]
                group = np.cumsum(np.concatenate(([0], g[1:] != g[:-1])))
                first, last = shared_windows(part, a, group, length, gram)
                hit = np.flatnonzero(first >= 0)
                edge = np.flatnonzero((group == 0) | (group == group[-1]))
                # places in the piece that are a multiple of STEP from its anchor
                begin = a[edge] % STEP
                count = np.maximum((np.diff(part.starts)[edge] - size - begin) // STEP + 1, 0)
                at = np.repeat(begin, count) + STEP * ranges(count)
                owner = np.repeat(edge, count)
                start = part.starts[owner] + at
                probe = part.hashes(start, start + size).view(np.int64)
                yield pa.record_batch(
                    {
                        "gram": np.concatenate((g[hit], g[owner])),
                        "piece": np.concatenate((p[hit], p[owner])),
                        "first": np.concatenate((first[hit], at)).astype(np.int32),
                        "last": np.concatenate((last[hit], at)).astype(np.int32),
                        "probe": pa.array(
                            np.concatenate((np.zeros(len(hit), np.int64), probe)), mask=np.arange(len(hit) + len(at)) < len(hit)
                        ),
                    }
                )

    return run


def _windows(length: int):
    """Windows around the probes listed for each piece.

    A window that repeats in the batch gives the first and last place of each of its pieces at once. One row for each
    different window tells the other batches; ``alone`` marks those whose only place in the batch it is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, pieces = (batch.column(x).to_numpy() for x in ("gram", "piece"))
            for part in slices(batch.column("bytes")):
                lists = batch.column("probes").slice(part.first, part.n)
                probe = lists.flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(part.n), lists.value_lengths().to_numpy())
                # the windows whose first probe this is
                at = (probe[:, None] - np.arange(STEP)).ravel()
                owner = np.repeat(owner, STEP)
                fits = (at >= 0) & (at + length <= np.diff(part.starts)[owner])
                at, owner = at[fits], owner[fits]
                g, p = grams[part.first + owner], pieces[part.first + owner]
                start = part.starts[owner] + at
                # equal windows under different anchors are not compared
                window = mixed(part.hashes(start, start + length) + g.view(np.uint64))
                kinds, some, kind, times = np.unique(window, return_index=True, return_inverse=True, return_counts=True)
                again = np.flatnonzero(times[kind] > 1)
                first, last = np.full(part.n, 2**31 - 1), np.full(part.n, -1)
                np.minimum.at(first, owner[again], at[again])
                np.maximum.at(last, owner[again], at[again])
                hit = np.flatnonzero(last >= 0)
                yield pa.record_batch(
                    {
                        "gram": np.concatenate((grams[part.first + hit], g[some])),
                        "piece": np.concatenate((pieces[part.first + hit], p[some])),
                        "first": np.concatenate((first[hit], at[some])).astype(np.int32),
                        "last": np.concatenate((last[hit], at[some])).astype(np.int32),
                        "window": pa.array(
                            np.concatenate((np.zeros(len(hit), np.int64), kinds.view(np.int64))),
                            mask=np.arange(len(hit) + len(some)) < len(hit),
                        ),
                        "alone": np.concatenate((np.zeros(len(hit), bool), times == 1)),
                    }
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the listed ranges from every text."""
    for batch in batches:
        lists = batch.column("ranges")
        for part in slices(batch.column("text")):
            mine = lists.slice(part.first, part.n)
            owner = np.repeat(np.arange(part.n), mine.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            rows = mine.flatten()
            start, end = (
                part.starts[owner] + rows.field(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in ("from", "to")
            )
            gone = covered(start, end, len(part.data))
            # a run never goes on from one document into the next
            begin, stop = runs(gone)
            cuts = part.starts[1:-1]
            joined = cuts[(cuts > 0) & (cuts < len(gone))]
            joined = np.unique(joined[gone[joined] & gone[joined - 1]])
            spans = np.bincount(
                np.searchsorted(part.starts, np.concatenate((begin, joined)), "right") - 1, minlength=part.n
            )
            left = np.concatenate(([0], np.cumsum(~gone)))[part.starts]
            size = np.diff(part.starts)
            yield pa.record_batch(
                [
                    batch.column("doc_id").slice(part.first, part.n),
                    pa.array(size),
                    pa.array(size - np.diff(left)),
                    pa.array(spans.astype(np.int64)),
                    pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), part.n, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(part.data[~gone])]
                    ).cast(pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts anywhere else.

    Another place in the same document counts, overlapping or not; matches never cross documents,
    and strings are judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept (the remaining UTF-8 bytes; a cut may split a character).
    Null texts count as empty; texts shorter than ``length`` stay whole; every input row gives one
    row, repeated rows and null ids included. Other columns are not read,
    but doc_id may be a struct that carries some.
    """
    keyed = documents.select(
        "doc_id", "text", F.xxhash64("doc_id").alias("doc"), F.hash("text").alias("body")
    )
    pieces = stored(
        keyed.select("doc", "body", "text").mapInArrow(
            _pieces(length, gram), "doc long, body int, at int, windows int, anchor int, gram long, piece long"
        ),
        "pieces",
    )
    one = lambda c: F.first(c).alias(c)
    kinds = stored(
        pieces.groupBy("gram", "piece").agg(F.count("*").alias("n"), *map(one, ("doc", "body", "at", "windows", "anchor"))),
        "piece-kinds",
    )
    several = kinds.groupBy("gram").agg(F.count("*").alias("k")).where("k > 1").select("gram")
    wanted = (
        kinds.join(several, "gram")
        .groupBy("doc", "body")
        .agg(F.collect_list(F.struct("gram", "piece", "at", "windows", "anchor")).alias("pieces"))
    )
    texts = keyed.select("doc", "body", "text").join(wanted, ["doc", "body"]).dropDuplicates(["doc", "body"])
    bytes_of = texts.select("text", "pieces").mapInArrow(
        _contents(length), "gram long, piece long, anchor int, bytes binary"
    )
    with stored_for_now(bytes_of, "piece-bytes") as contents:
        matches = stored(
            contents.repartitionByRange("gram", "piece")
            .sortWithinPartitions("gram", "piece")
            .mapInArrow(_matches(length, gram), "gram long, piece long, first int, last int, probe long"),
            "piece-matches",
        )
        probes = matches.where("probe is not null")
        again = probes.groupBy("gram", "probe").agg(F.count("*").alias("k")).where("k > 1").drop("k")
        listed = (
            probes.join(again, ["gram", "probe"])
            .groupBy("gram", "piece")
            .agg(F.collect_set("first").alias("probes"), F.min("probe").alias("like"))
        )
        # pieces with a probe in common stand together, so that a batch holds most of their windows several times
        windows = stored(
            contents.join(listed, ["gram", "piece"])
            .repartitionByRange("gram", "like", "piece")
            .sortWithinPartitions("gram", "like", "piece")
            .select("gram", "piece", "bytes", "probes")
            .mapInArrow(_windows(length), "gram long, piece long, first int, last int, window long, alone boolean"),
            "piece-windows",
        )
    repeated = windows.groupBy("gram", "window").agg(F.count("*").alias("k")).where("k > 1 and window is not null").drop("k")
    found = ["gram", "piece", "first", "last"]
    partly = (
        matches.where("probe is null").select(found)
        .unionByName(windows.where("window is null").select(found))
        .unionByName(windows.where("alone").join(repeated, ["gram", "window"]).select(found))
        .groupBy("gram", "piece")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    copied = kinds.where("n > 1").select("gram", "piece", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))
    shared = copied.unionByName(partly.join(copied, ["gram", "piece"], "left_anti"))
    spans = (
        pieces.join(shared, ["gram", "piece"])
        .groupBy("doc", "body")
        .agg(
            F.collect_set(
                F.struct((F.col("at") + F.col("first")).alias("from"), (F.col("at") + F.col("last") + length).alias("to"))
            ).alias("ranges")
        )
    )
    schema = keyed.select("doc_id").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    whole = keyed.join(spans, ["doc", "body"], "left").select("doc_id", "text", "ranges")
    return whole.mapInArrow(_cut, schema.add("kept", BinaryType()))
