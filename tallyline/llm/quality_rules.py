"""Text quality rules around repetition, found with suffix arrays.

The words of a document, taken as symbols, are put into suffix order by prefix doubling. Neighbours
in that order share the longest common prefixes, and each interval of neighbours with a common
prefix is a repeated substring. The spans of all maximal repeats are united; a document fails if
they cover too much of it or if one repeat alone is too long. Documents of a batch are ordered
together, with the document as part of the first symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyline.llm.texts import WHITE, Slice, covered, mixed, ranges, slices

WINDOW = 8  # words that a repeat needs to count
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def suffix_repeats(symbols: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the longest repeats of at least ``least`` symbols at each position.

    ``symbols`` must differ between documents; ``ends`` is where each position's document ends.
    ``least`` must be a power of two.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    new = np.concatenate(([True], symbols[order[1:]] != symbols[order[:-1]]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, reach = [rank], 1
    while True:
        # only positions that still share their rank are put into finer order
        size = np.bincount(rank, minlength=n)
        live = np.flatnonzero(size[rank] > 1)
        if not len(live):
            break
        after = live + reach
        inside = after < ends[live]
        second = np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        key = rank[live] * (n + 1) + second
        by = np.argsort(key, kind="stable")
        live, key = live[by], key[by]
        old = rank[live]
        group = np.concatenate(([True], old[1:] != old[:-1]))
        place = np.arange(len(live))
        slot = old + place - np.maximum.accumulate(np.where(group, place, 0))
        finer = np.concatenate(([True], key[1:] != key[:-1]))
        rank = rank.copy()
        rank[live] = np.maximum.accumulate(np.where(finer, slot, 0))
        levels.append(rank)
        reach *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    enough = least.bit_length() - 1
    if len(levels) <= enough:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = suffixes[:-1], suffixes[1:]
    pair = levels[enough][a] == levels[enough][b]
    a, b = a[pair], b[pair]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < ends[a]) & (j < ends[b])
        same = inside & (levels[k][np.where(inside, i, 0)] == levels[k][np.where(inside, j, 0)])
        common += same * (1 << k)
    start, length = np.concatenate((a, b)), np.concatenate((common, common))
    return start, length


def _per_document(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set from each document's start to the next one's."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[starts])


def _duplicate_lines(part: Slice) -> np.ndarray:
    """Per document: lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(part.data == 10)
    start = np.union1d(part.starts[:-1][np.diff(part.starts) > 0], breaks + 1)
    start = start[start < len(part.data)]
    if not len(start):
        return np.zeros(part.n, np.int64)
    doc = np.searchsorted(part.starts, start, "right") - 1
    end = np.append(start[1:], len(part.data))
    end = end - (part.data[end - 1] == 10)
    words = np.concatenate(([0], np.cumsum(~WHITE[part.data])))
    full = words[end] > words[start]
    start, end, doc = start[full], end[full], doc[full]
    lines = mixed(part.hashes(start, end) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.zeros(len(lines), bool)
    first[np.unique(lines, return_index=True)[1]] = True
    return np.bincount(doc[~first], minlength=part.n)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            start, end, first = part.words(WHITE)
            n = np.diff(first)
            doc = np.repeat(np.arange(part.n), n)
            symbols = mixed(part.hashes(start, end) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            at, length = suffix_repeats(symbols, first[doc + 1], WINDOW)
            longest = np.zeros(part.n, np.int64)
            np.maximum.at(longest, doc[at], length)
            hit = covered(at, at + length, len(start))
            yield pa.record_batch(
                [
                    batch.column("doc_id").slice(part.first, part.n),
                    *(
                        pa.array(x.astype(np.int64))
                        for x in (
                            n,
                            _per_document(~WHITE[part.data] & (part.data & 0xC0 != 0x80), part.starts),
                            _per_document(SYMBOLS[part.data], part.starts),
                            _duplicate_lines(part),
                            _per_document(hit, first),
                            longest,
                        )
                    ),
                ],
                ["doc_id", *MEASURES],
            )


def quality_rules(
    documents: DataFrame, min_words: int = 20, max_covered: int = 30, max_longest: int = 20
) -> DataFrame:
    """Measure repetition in every text and say which documents pass.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words covered by
    repeats of eight words or more), longest_repeat (words), base_failed (under ``min_words`` words,
    or repeats cover over ``max_covered`` percent) and kept (false if base_failed, or if one repeat
    is longer than ``max_longest`` percent of the document). A null or empty text has no words and
    fails. Each input row gives one row; columns other than doc_id and text are not
    read, but doc_id may be a struct that carries some.
    """
    rows = documents.select("doc_id", "text")
    schema = rows.drop("text").schema
    for name in MEASURES:
        schema = schema.add(name, LongType())
    measured = rows.mapInArrow(_measured, schema)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_covered * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (100 * F.col("longest_repeat") <= max_longest * F.col("n_words"))
    )
