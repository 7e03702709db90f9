"""Near-duplicate documents by MinHash signatures in a multi-index Hamming join.

Every document is the set of its word shingles. A signature holds, for SYMBOLS hash functions, the
lowest 16 bits of the smallest hash in the set, so two signatures differ in a symbol with a
probability of about 1 - similarity. Signatures are cut into CHUNKS pieces. If two of them differ in
at most ``2 * CHUNKS - 1`` symbols, the pigeonhole principle leaves a piece with at most one
differing symbol; each piece is therefore filed once per symbol that may be wrong, without that
symbol. Documents filed under one key are candidates, and links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.stored import stored, stored_for_now
from tallyline.llm.texts import LOWER, WHITE, Slice, mixed, ranges, slices

CHUNKS = 10
CHUNK_SYMBOLS = 7
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
PARITY_WORDS = 16  # 64-bit words of a set's parity sketch

_SALTS = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)) | np.uint64(1)


def shingle_sets(part: Slice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all documents in a slice, sorted, and each document's count.

    A document with fewer words than a shingle has its whole word sequence as the only shingle.
    """
    start, end, first = part.words(WHITE)
    n = np.diff(first)
    count = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    at = np.repeat(first[:-1], count) + ranges(count)
    doc = np.repeat(np.arange(part.n), count)
    stop = first[doc + 1]
    word = np.concatenate((part.hashes(start, end), np.zeros(words, np.uint64)))
    shingle = np.zeros(len(at), np.uint64)
    for i in range(words):
        shingle = mixed(shingle * np.uint64(31) + np.where(at + i < stop, word[at + i], np.uint64(0)))
    order = np.lexsort((shingle, doc))
    shingle, doc = shingle[order], doc[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
    return shingle[new], np.bincount(doc[new], minlength=part.n)


def index_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of SYMBOLS keys for each non-empty set: every chunk, each time less one symbol."""
    begin = (np.cumsum(counts) - counts)[counts > 0]
    symbols = np.empty((len(begin), SYMBOLS), np.uint64)
    for j, salt in enumerate(_SALTS):
        least = np.minimum.reduceat((shingles * salt) >> np.uint64(16), begin) if len(begin) else shingles[:0]
        symbols[:, j] = least & np.uint64(0xFFFF)
    keys = np.empty_like(symbols)
    for chunk in range(CHUNKS):
        for wrong in range(CHUNK_SYMBOLS):
            place = chunk * CHUNK_SYMBOLS + wrong
            key = np.full(len(begin), place + 1, np.uint64)
            for i in range(CHUNK_SYMBOLS):
                if i != wrong:
                    key = mixed(key * np.uint64(31) + symbols[:, chunk * CHUNK_SYMBOLS + i])
            keys[:, place] = key
    return keys


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for part in slices(batch.column(1), LOWER):
                shingles, counts = shingle_sets(part, words)
                full = counts > 0
                begin = (np.cumsum(counts) - counts)[full]
                sums = np.zeros((2, part.n), np.uint64)
                if len(begin):
                    sums[0, full] = np.add.reduceat(shingles, begin)
                    sums[1, full] = np.add.reduceat(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)), begin)
                keys = index_keys(shingles, counts).view(np.int64).ravel()
                places = np.concatenate(([0], np.cumsum(full * SYMBOLS))).astype(np.int32)
                yield pa.record_batch(
                    [
                        ids.slice(part.first, part.n),
                        pa.array(counts.astype(np.int64)),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        pa.ListArray.from_arrays(places, pa.array(keys)),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return run


def parity_sketches(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """PARITY_WORDS words for each set: every bit tells whether an odd number of its shingles fall on it.

    Two sketches differ in at most as many bits as the sets differ in shingles.
    """
    sketch = np.zeros((len(counts), PARITY_WORDS), np.uint64)
    doc = np.repeat(np.arange(len(counts)), counts)
    word = (shingles >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(sketch, (doc, word.astype(np.int64)), np.uint64(1) << (shingles & np.uint64(63)))
    return sketch


def _shingles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), LOWER):
                shingles, counts = shingle_sets(part, words)
                places = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                parity = parity_sketches(shingles, counts).view(np.int64).ravel()
                yield pa.record_batch(
                    [
                        batch.column(0).slice(part.first, part.n),
                        pa.ListArray.from_arrays(places, pa.array(shingles.view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(np.arange(part.n + 1, dtype=np.int32) * PARITY_WORDS), pa.array(parity)),
                    ],
                    ["doc", "shingles", "parity"],
                )

    return run


def _confirmed(percent: int):
    """Keeps pairs whose full sets overlap enough: 100 * shared >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("set_of_a"), batch.column("set_of_b")
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = a[i].values.to_numpy(), b[i].values.to_numpy()
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more, directly or in chains.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and kept (true for
    that document). Documents without words, null texts included, belong to no group but their
    own. Rows that repeat a doc_id are one document. Columns other than doc_id and text are not
    read. An empty table gives an empty one.

    Documents with equal sets are joined first and only their smallest doc_id goes on. In each key's
    bucket, all documents are compared with the one that shares most buckets with others, and
    again with the next such one among those not yet grouped, until a round adds no link. That
    joins large groups in proportion to the rows of the index. Buckets that still hold more than one
    group are then searched in full, by the rarest shingles of their documents.
    """
    signatures = documents.select("doc_id", "text").mapInArrow(
        _signatures(words),
        "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>",
    )
    with stored_for_now(signatures, "signatures") as keyed:
        signed = stored(keyed.drop("keys"), "set-hashes")
        full = signed.where("n_shingles > 0")
        classes = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
        firsts = keyed.where("n_shingles > 0").join(
            classes.select(F.col("first_id").alias("doc_id")).where("doc_id is not null").distinct(), "doc_id", "left_semi"
        )
        filed = firsts.select(F.col("doc_id").alias("doc"), F.explode("keys").alias("key"))
        shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        with stored_for_now(filed.join(shared, "key"), "index") as counted:
            central = stored(counted.groupBy("doc").agg(F.sum("n").alias("weight")), "weights")
            filed = stored(counted.join(central, "doc").select("key", "doc", "weight"), "index")
    texts = documents.select("doc_id", "text").join(
        central.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi"
    )
    sets = texts.mapInArrow(_shingles(words), "doc long, shingles array<long>, parity array<long>")
    labels = None
    with stored_for_now(sets, "shingles") as sets:
        links = None
        while True:
            found = stored(_links(_stars(filed, labels), sets, percent), "links")
            if found.isEmpty():
                break
            links = found if links is None else links.unionByName(found)
            labels = stored(connected_components(links), "components")
        found = stored(_links(_rare_pairs(_open(filed, labels), sets, percent), sets, percent), "links")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = stored(connected_components(links), "components")
    groups = classes
    if labels is not None:
        groups = classes.join(
            labels.withColumnRenamed("node", "first_id"), "first_id", "left"
        ).select("set_a", "set_b", F.coalesce("component", "first_id").alias("first_id"))
    out = signed.join(groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept")
    )


def _grouped(filed: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The index with each document's group so far."""
    if labels is None:
        return filed.withColumn("group", F.col("doc"))
    return filed.join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "group", F.coalesce("component", "doc")
    )


def _stars(filed: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Pairs of a bucket's centre with its other members, none of them in one group already."""
    rows = _grouped(filed, labels)
    order = F.struct("weight", "doc", "group")
    centre = rows.groupBy("key").agg(F.max(order).alias("c"), F.min("group").alias("lo"), F.max("group").alias("hi"))
    if labels is not None:
        # the next centre: the most shared document outside of the first centre's group
        outside = rows.join(centre.where("lo < hi").select("key", F.col("c.group").alias("old")), "key")
        centre = outside.where("group <> old").groupBy("key").agg(F.max(order).alias("c"))
    else:
        centre = centre.where("lo < hi")
    pairs = rows.join(centre.select("key", F.col("c.doc").alias("mid"), F.col("c.group").alias("of")), "key")
    return pairs.where("group <> of").select(F.least("doc", "mid").alias("a"), F.greatest("doc", "mid").alias("b")).distinct()


def _open(filed: DataFrame, labels: DataFrame | None) -> DataFrame:
    """(doc, group) of all documents in buckets that hold more than one group."""
    rows = _grouped(filed, labels)
    mixed_keys = rows.groupBy("key").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi")
    return rows.join(mixed_keys.select("key"), "key").select("doc", "group").distinct()


def _rare_pairs(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``docs`` (doc, group) from different groups that can be similar enough.

    With the shingles of every set in one order, rarest first, the first one that two similar sets
    share stands near the start of both: at most ``n - least overlap + 1`` places in. The
    overlap is at least ``percent`` of the larger set, and 2 * percent / (100 + percent) of the smaller
    one. Shingles that only one group has come first; no pair can share them, so they only take
    up places. What a large family has in common comes last.

    Two more tests, both without a miss, keep families of texts that are just too different from making pairs: the
    shingles after the first shared one must be enough for the overlap, and the parity sketches of two sets must not
    differ in more bits than the sets may differ in shingles.
    """
    docs = stored(docs, "open-documents")
    sizes = docs.groupBy("group").agg(F.count("*").alias("members"))
    # sizes are joined before the sets come in, so that those are shuffled once
    rows = docs.join(sizes, "group").join(sets, "doc").withColumn("n", F.size("shingles"))
    with stored_for_now(rows, "open-sets") as docs, stored_for_now(_early_shingles(docs, percent), "rare-shingles") as early:
        return stored(_meeting(early, percent), "rare-pairs")


def _least(percent: int, of: int) -> Column:
    """The smallest overlap that a set of n shingles may have, as percent / of of it."""
    return F.expr(f"({percent} * n + {of} - 1) div {of}")


def _early_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """The shingles of each document that can be the first one it shares with a similar document of another group."""
    held = docs.select("doc", "group", "n", "members", F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("group").alias("lo"),
        F.max("group").alias("hi"),
        F.max(F.struct("members", "group"))["group"].alias("largest"),
    )
    held = held.join(shared.where("lo < hi").drop("lo", "hi"), "shingle")
    of_doc = Window.partitionBy("doc")
    place = F.col("n") - F.count("*").over(of_doc) + F.row_number().over(of_doc.orderBy("holders", "shingle"))
    return (
        held.withColumn("place", place)
        .where(F.col("place") <= F.col("n") - _least(percent, 100) + 1)
        .join(docs.select("doc", "parity"), "doc")
        .select(
            "shingle",
            "doc",
            "group",
            "n",
            "parity",
            (F.col("n") - F.col("place") + 1).alias("left"),
            (F.col("group") == F.col("largest")).alias("in_largest"),
            (F.col("place") <= F.col("n") - _least(2 * percent, 100 + percent) + 1).alias("first"),
        )
    )


def _meeting(early: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that share one of their early shingles and pass both tests."""
    # members of a shingle's largest group don't meet each other
    meets = F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    larger = early.select("shingle", F.explode(meets).alias("in_largest"), *(F.col(c).alias(f"{c}_a") for c in ("doc", "group", "n", "parity", "left")))
    both = F.col("n") + F.col("n_a")
    differ = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("parity_a", F.lit(i)))) for i in range(PARITY_WORDS))
    pairs = larger.join(early.where("first"), ["shingle", "in_largest"]).where(
        (F.col("group_a") != F.col("group"))
        & (F.col("n_a") >= F.col("n"))
        & (100 * F.col("n") >= percent * F.col("n_a"))
        & ((100 + percent) * F.least("left", "left_a") >= percent * both)
        & ((100 + percent) * differ <= (100 - percent) * both)
    )
    return pairs.select(F.least("doc", "doc_a").alias("a"), F.greatest("doc", "doc_a").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    side = lambda c: sets.select(F.col("doc").alias(c), F.col("shingles").alias(f"set_of_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirmed(percent), "a long, b long")
