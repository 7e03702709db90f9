"""Groups of words that are spelled almost alike.

Every word is entered in two tries, one read forwards and one backwards. A node of either is an integer, the hash
of the characters that lead to it, so all tasks number nodes alike without asking each other. A word with
one character skipped is then a pair of integers: the node before the gap and the node after it. Two words differ
by one replaced character exactly if they share such a pair, and by one inserted or deleted character if the skipped
pair of the longer is an unskipped pair of the shorter. A join on pairs thus finds all neighbours and nothing else.
As all words of a pair have the same characters around one place, an alphabet's size bounds their number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.stored import stored
from tallyline.llm.texts import ranges, slices

WORD = re.compile("[A-Za-zÀ-ÿ]+")  # letters of Western European languages
LEAST_CHARACTERS = 5
LEAST_COUNT = 3
TIMES_AS_COMMON = 2  # how much more often a form occurs than its variants

# Different words that a task counts before it hands on what it has.
MOST_COUNTED = 300_000

_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) for the texts of a task, each word as rarely as memory allows."""
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in batch.column(0):
            counts.update(WORD.findall((text.as_py() or "").translate(_UPPER)))
            if len(counts) > MOST_COUNTED:
                yield flush()
    yield flush()


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) over all texts: runs of letters with A-Z in lower case, and how often they occur."""
    counted = documents.select("text").mapInArrow(_counted, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node pairs of every word: whole ones, and those around each skipped character.

    ``first`` tells skips that also stand for a deletion. Of equal neighbours, deleting any gives the same word, so only
    one of them counts.
    """
    for batch in batches:
        numbers = batch.column("number").to_numpy()
        for part in slices(batch.column("word")):
            data = part.data
            # places between characters, one more than a word has characters
            begins = np.flatnonzero((data & 0xC0) != 0x80)
            count = np.diff(np.searchsorted(begins, part.starts))
            word = np.repeat(np.arange(part.n), count + 1)
            nth = ranges(count + 1)
            ends = nth == count[word]
            place = np.empty(len(word), np.int64)
            place[~ends] = begins
            place[ends] = part.starts[1:]
            before = part.hashes(part.starts[word], place)
            after = part.hashes(place, part.starts[word + 1])
            skip = np.flatnonzero(~ends)
            character = part.hashes(place[skip], place[skip + 1])
            first = np.ones(len(skip), bool)
            first[1:] = (character[1:] != character[:-1]) | (word[skip[1:]] != word[skip[:-1]])
            yield pa.record_batch(
                {
                    "before": np.concatenate((before, before[skip])).view(np.int64),
                    "after": np.concatenate((after, after[skip + 1])).view(np.int64),
                    "number": numbers[part.first + np.concatenate((word, word[skip]))],
                    "skipped": np.arange(len(word) + len(skip)) >= len(word),
                    "first": np.concatenate((np.zeros(len(word), bool), first)),
                }
            )


def near_words(words: DataFrame) -> DataFrame:
    """(number, near) for all words (word, number) that differ by one inserted, deleted or replaced character.

    Each pair is there both ways. Words and numbers are unique.
    """
    entered = stored(
        words.select("word", "number").mapInArrow(
            _entered, "before long, after long, number long, skipped boolean, first boolean"
        ),
        "trie-nodes",
    )
    pair = ["before", "after"]
    skipped = entered.where("skipped")
    other = lambda rows: rows.select(*pair, F.col("number").alias("near"))
    replaced = skipped.join(other(skipped), pair).where("number <> near").select("number", "near")
    deleted = skipped.where("first").join(other(entered.where("not skipped")), pair).select("number", "near")
    inserted = deleted.select(F.col("near").alias("number"), F.col("number").alias("near"))
    return replaced.unionByName(deleted).unionByName(inserted)


def _roots(forms: DataFrame) -> DataFrame:
    """(number, root) for (number, form): where following forms from each number ends.

    A form is more common than its variant, so there is an end; each round doubles the steps taken.
    """
    reached = stored(forms.select("number", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("number").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root")
        if further.isEmpty():
            return reached
        reached = stored(
            reached.join(onward, "root", "left").select("number", F.coalesce("next", "root").alias("root")), "word-roots"
        )


def group_spellings(
    documents: DataFrame, characters: int = LEAST_CHARACTERS, count: int = LEAST_COUNT, times: int = TIMES_AS_COMMON
) -> DataFrame:
    """The common words of all texts, each with the form that it is probably a variant of.

    Words have at least ``characters`` characters and occur ``count`` times or more. Two are near if one inserted, deleted
    or replaced character makes one the other. A word's form is its most common near word (of equals, the first in
    the order of code points), if that is at least ``times`` as common, ``times`` being over 1; root is where forms lead in
    the end, the word itself if it has none. Returns word, form, root, n, n_near and form_n (n of the form). Null texts have
    no words; a table without common words gives an empty one. Only the column text is read.
    """
    common = word_counts(documents).where((F.char_length("word") >= characters) & (F.col("n") >= count))
    # numbers rise from the most common word to the rarest, so a word's best neighbour has the smallest number
    ranked = common.orderBy(F.desc("n"), "word").withColumn("number", F.monotonically_increasing_id())
    words = stored(ranked, "words")
    best = near_words(words).groupBy("number").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    named = words.select(F.col("number").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = stored(words.join(best, "number", "left").join(named, "best", "left"), "near-words")
    enough = F.col("form_n") >= times * F.col("n")
    roots = _roots(found.where(enough).select("number", F.col("best").alias("form")))
    ends = words.select(F.col("number").alias("root"), F.col("word").alias("root_word"))
    rooted = found.join(roots.join(ends, "root").select("number", "root_word"), "number", "left")
    return rooted.select(
        "word",
        F.when(enough, F.col("form")).alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("form_n")).alias("form_n"),
    )
