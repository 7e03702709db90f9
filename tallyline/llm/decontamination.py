"""Find passages of benchmark items in training texts with a suffix automaton.

The automaton holds every substring of the normalised test items. Training words stream through it,
and it keeps the longest run of words that ends here and stands in some item. A run of WINDOW
words is a leak; an item of fewer words leaks as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyline.llm.stored import stored
from tallyline.llm.texts import LOWER, MARKS, runs, slices

WINDOW = 13
# Words of test items in one automaton. More items are searched in blocks, one pass for each.
BLOCK_WORDS = 500_000


class SuffixAutomaton:
    """All word sequences of some items, and the items in which a window stands."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int = WINDOW) -> None:
        items = [(name, words) for name, words in items if len(words)]
        self.window = window
        self.shortest = min((min(len(words), window) for _, words in items), default=window)
        self.vocabulary = np.unique(np.concatenate([words for _, words in items] or [np.zeros(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends: list[tuple[int, str]] = []
        whole: dict[int, set[str]] = {}
        for name, words in items:
            last = 0
            for word in np.searchsorted(self.vocabulary, words).tolist():
                last = self._extend(last, word)
                ends.append((last, name))
            if len(words) < window:
                whole.setdefault(last, set()).add(name)
        self._name_items(ends, whole)

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence of ``last`` with one more word."""
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, self.size[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _split(self, state: int, word: int) -> int:
        """The target of a step, parted from longer sequences that end in other places."""
        to = self.next[state][word]
        if self.size[to] == self.size[state] + 1:
            return to
        new = self._state(dict(self.next[to]), self.size[state] + 1, self.link[to])
        self.link[to] = new
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _state(self, steps: dict[int, int], size: int, link: int) -> int:
        self.next.append(steps)
        self.size.append(size)
        self.link.append(link)
        return len(self.size) - 1

    def _name_items(self, ends: list[tuple[int, str]], whole: dict[int, set[str]]) -> None:
        """For each state: the items of its last WINDOW words, and short items that end with it."""
        n = len(self.size)
        self.holder = [0] * n  # the state of just the last WINDOW words
        self.short: list[tuple[tuple[int, str], ...]] = [()] * n
        for state in sorted(range(1, n), key=self.size.__getitem__):
            up = self.link[state]
            self.holder[state] = self.holder[up] or (state if self.size[state] >= self.window else 0)
            self.short[state] = self.short[up] + tuple((self.size[state], x) for x in sorted(whole.get(state, ())))
        self.items: dict[int, set[str]] = {}
        for state, name in ends:
            if self.holder[state]:
                self.items.setdefault(self.holder[state], set()).add(name)

    def leaks(self, words: list[int]) -> Iterator[tuple[int, int, Iterable[str]]]:
        """(first word, end, items) of every window that stands in ``words``, numbers of the vocabulary."""
        steps, link, size, holder, short, window = self.next, self.link, self.size, self.holder, self.short, self.window
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in steps[state]:
                state = link[state]
                length = size[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            if length >= window:
                yield end - window, end, self.items[holder[state]]
            for n, name in short[state]:
                if n <= length:
                    yield end - n, end, (name,)


def _search(automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree: SuffixAutomaton = automaton.value
        for batch in batches:
            for part in slices(batch.column("text"), LOWER):
                start, end, first = part.words(MARKS)
                hashes = part.hashes(start, end)
                known = np.zeros(len(hashes), bool)
                number = np.searchsorted(tree.vocabulary, hashes)
                if len(tree.vocabulary):
                    number = np.minimum(number, len(tree.vocabulary) - 1)
                    known = tree.vocabulary[number] == hashes
                doc = np.repeat(np.arange(part.n), np.diff(first))
                spans: list[list[dict[str, int]]] = [[] for _ in range(part.n)]
                items: list[set[str]] = [set() for _ in range(part.n)]
                # words of no item part the text into stretches; only long ones can hold a window
                begin, stop = runs(known)
                cuts = first[1:-1]
                cuts = np.unique(cuts[(cuts > 0) & (cuts < len(known))])
                cuts = cuts[known[cuts] & known[cuts - 1]]
                begin, stop = np.sort(np.concatenate((begin, cuts))), np.sort(np.concatenate((stop, cuts)))
                long = stop - begin >= tree.shortest
                for a, b in zip(begin[long].tolist(), stop[long].tolist(), strict=True):
                    d = int(doc[a])
                    reached = -1
                    for x, y, names in tree.leaks(number[a:b].tolist()):
                        x, y = a + x - int(first[d]), a + y - int(first[d])
                        items[d].update(names)
                        if reached >= x and spans[d]:
                            spans[d][-1]["to"] = reached = max(reached, y)
                            spans[d][-1]["from"] = min(spans[d][-1]["from"], x)
                        else:
                            spans[d].append({"from": x, "to": y})
                            reached = y
                yield pa.record_batch(
                    [
                        *(batch.column(x).slice(part.first, part.n) for x in ("row", "doc_id")),
                        pa.array(np.diff(first)),
                        pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    ],
                    ["row", "doc_id", "n_words", "spans", "items"],
                )

    return run


def item_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the normalised words of each text."""
    for part in slices(texts, LOWER):
        start, end, first = part.words(MARKS)
        hashes = part.hashes(start, end)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield hashes[a:b]


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Items of the benchmark, as many at once as one automaton takes."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    for row in rows.where("text is not null").toLocalIterator():
        words = next(item_words(pa.array([row.text])))
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((row.item_id, words))
        size += len(words)
    yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words of every document that repeat a benchmark item (item_id, text).

    Returns doc_id, n_words, n_hit (words inside leaked windows), items (sorted ids of the items that
    leak), spans (word ranges that leak) and contaminated: n_hit is at least five percent of n_words. Null or
    empty texts have no words and are clean; null or empty items leak nowhere; a null item_id is
    reported as an empty name. Each input row gives one row; further columns are not
    read, but doc_id may be a struct that carries some.
    """
    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = rows.drop("text").schema
    for name, kind in (("n_words", "long"), ("spans", "array<struct<from: long, to: long>>"), ("items", "array<string>")):
        schema = schema.add(name, DataType.fromDDL(kind))
    found = [
        rows.mapInArrow(_search(spark.sparkContext.broadcast(SuffixAutomaton(block, window))), schema)
        for block in _blocks(benchmark, block_words)
    ]
    if len(found) == 1:
        leaks = found[0]
    else:
        every = stored(found[0], "leaks")
        for one in found[1:]:
            every = every.unionByName(stored(one, "leaks"))
        leaks = every.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    # ranges in order, each counted from where the ones before it end
    hit = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["to"] - F.greatest(x["from"], s["end"]))).alias("n"),
            F.greatest(s["end"], x["to"]).alias("end"),
        ),
        lambda s: s["n"],
    )
    return leaks.select("doc_id", "n_words", hit.alias("n_hit"), "items", "spans").withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")
    )
