"""Repeated passages by suffix sorting with a difference cover.

Every byte inside a 200-byte string that also starts elsewhere is removed. Most
of a corpus is settled before any sorting: windows are grouped into runs by
content-defined anchors, an anchor that occurs once cannot hold a repeat, and
runs with equal content are repeats as a whole. What is left are the edges of
repeated passages, where texts share an anchor and then part. One copy of each
such stretch goes to the task of its anchor, which sorts all suffixes of its
stretches: it sorts sampled triples, recurses on their names, merges the
remaining suffixes and compares the prefixes of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.anchors import mix, prefix_hashes, span_hash
from shopflow.llm.expressions import let, read_documents
from shopflow.llm.repeats import BYTE_SYMBOLS, by_key, byte_symbols, cut_bytes, keyed, partitions, store, table_of_runs

WINDOW = 200
CORE = 32
WORD = 8  # bytes that make one symbol of the sorted string
SORTED_BYTES = 1 << 17  # stretches sorted together, so that the arrays stay in the processor's cache
CROWD = 4000  # stretches of one anchor that are sorted together; three ranks must fit in 63 bits


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank of each suffix of a string of at most 2 ** 21 - 4 symbols from 1 to its length."""
    n = len(symbols)
    if n < 3:
        return np.argsort(sorted(range(n), key=lambda i: symbols[i:].tolist())) + 1
    s = np.r_[symbols, 0, 0, 0].astype(np.int64)
    bits = int(max(s.max(), n)).bit_length()
    # The first class gets a sample at n, of zeros only, when it would else run into the second.
    sample = np.r_[np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]
    triples = ((s[sample] << bits | s[sample + 1]) << bits) | s[sample + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    names = suffix_ranks(names + 1) if len(distinct) < len(sample) else names + 1
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names
    sampled = np.empty(len(sample), np.int64)
    sampled[names - 1] = sample
    sampled = sampled[sampled < n]
    # The others are ordered by their first symbol and the rank of what follows, and merged by
    # comparing with each class of samples as far as the next sampled suffix.
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] << bits | rank[rest + 1], kind="stable")]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    less = np.searchsorted(s[ones] << bits | rank[ones + 1], s[rest] << bits | rank[rest + 1])
    less += np.searchsorted((s[twos] << bits | s[twos + 1]) << bits | rank[twos + 2], (s[rest] << bits | s[rest + 1]) << bits | rank[rest + 2])
    out, at = np.empty(n, np.int64), less + np.arange(len(rest))
    free = np.ones(n, bool)
    free[at] = False
    out[rest], out[sampled] = at + 1, np.flatnonzero(free) + 1
    return out


def repeated_starts(data: bytes, valid: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Which of the ``valid`` positions start a string of ``window`` bytes that another of them starts too."""
    n = len(data)
    padded = data + bytes(-(n + window) % WORD + window + WORD)
    # Suffixes in steps of a machine word: all positions of one remainder, then of the next.
    length = (len(padded) - WORD + 1) // WORD
    columns = [np.frombuffer(padded, ">u8", length, offset) for offset in range(WORD)]
    _, symbols = np.unique(np.concatenate(columns), return_inverse=True)
    ranks = suffix_ranks(symbols + 1).reshape(WORD, length)
    order = valid[np.argsort(ranks[valid % WORD, valid // WORD])]
    sums = prefix_hashes(BYTE_SYMBOLS[np.frombuffer(data, np.uint8)])
    prefix = span_hash(sums, order, order + window, order)
    same = prefix[1:] == prefix[:-1]
    out = np.zeros(n + 1, bool)
    out[order[np.r_[same, False] | np.r_[False, same]]] = True
    return out[valid]


def _sort_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by core; all rows of a core are sorted together."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        key, start, stretch = zip(*[(r[1], r[2], r[3]) for r in rows])
        sizes = np.fromiter(map(len, stretch), np.int64, len(stretch))
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes - WINDOW + 1)
        valid = np.arange(len(owner)) + (WINDOW - 1) * owner
        hit = repeated_starts(b"".join(stretch), valid)
        owner, at = owner[hit], valid[hit]
        # Neighbouring starts of one stretch become one span.
        fresh = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(owner) > 0)]) if len(at) else at
        last = np.r_[fresh[1:], len(at)][:len(fresh)] - 1
        begin = np.array(start, np.int64)[owner[fresh]] - first[owner[fresh]]
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(key, np.int64)[owner[fresh]]),
            pa.array((begin + at[fresh]).astype(np.int32)), pa.array((begin + at[last] + WINDOW).astype(np.int32)),
        ], names=["key", "start", "end"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*[batch[name].to_pylist() for name in ("core", "key", "start", "stretch")]):
            if held and size >= SORTED_BYTES and row[0] != held[-1][0]:
                yield settle(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield settle(held)


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of each stretch: a hash of its content and where it starts."""
    for batch in batches:
        for key, start, stretch in zip(*[batch[name].to_pylist() for name in ("key", "start", "stretch")]):
            sums = prefix_hashes(BYTE_SYMBOLS[np.frombuffer(stretch, np.uint8)])
            at = np.arange(len(stretch) - WINDOW + 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(mix(span_hash(sums, at, at + WINDOW, at)).view(np.int64)),
                pa.array(np.full(len(at), key)), pa.array((start + at).astype(np.int32)),
            ], names=["window", "key", "start"])


def _crowded_spans(stretches: DataFrame) -> DataFrame:
    """Repeats among stretches whose anchor is too common for one task: windows are counted one by one."""
    windows = stretches.mapInArrow(_hash_windows, "window long, key long, start int")
    common = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    return windows.join(common, "window").select("key", "start", (F.col("start") + WINDOW).cast("int").alias("end"))


def repeated_spans(rows: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``key`` and ``spans`` of texts with bytes in a window that also starts elsewhere.

    ``rows`` come from ``keyed``; texts without repeats have no row.
    """
    runs = table_of_runs(rows, byte_symbols, WINDOW, CORE).drop("doc_id")
    repeated = runs.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("core")
    hits = store(runs.join(repeated, "core"), "repeated-anchors")
    # Runs with equal content are copies; the first of them stands for all. Equal content implies equal count.
    kinds = store(hits.groupBy("core", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.first("key").alias("key"), F.first("start").alias("start"), F.first("count").alias("count")
    ), "anchor-contents")
    whole = hits.join(kinds.filter("copies > 1").select("core", "content"), ["core", "content"]).select(
        "key", "start", (F.col("start") + F.col("count") + (WINDOW - 1)).cast("int").alias("end")
    )
    # Contents that share their anchor with others may repeat in part, if any of them has no copy.
    mixed = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("contents"), F.min("copies").alias("fewest")).filter("contents > 1 and fewest = 1")
    edges = store(kinds.join(mixed, "core").select("core", "key", "start", "count", (F.col("contents") > crowd).alias("crowded")), "repeat-edges")
    stretches = _stretches(rows, edges)
    sorted_ = stretches.filter("not crowded").repartition(partitions(rows), "core").sortWithinPartitions("core")
    spans = whole.union(sorted_.mapInArrow(_sort_stretches, "key long, start int, end int"))
    if not edges.filter("crowded").isEmpty():
        spans = spans.union(_crowded_spans(stretches.filter("crowded")))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _stretches(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """The bytes that the windows of each edge cover."""
    wanted = edges.groupBy("key").agg(F.collect_list(F.struct("core", "start", "count", "crowded")).alias("edges"))
    cut = let(F.struct(F.col("text").cast("binary").alias("bytes"), F.col("edges")), lambda x: F.transform(x["edges"], lambda e: F.struct(
        e["core"].alias("core"), e["crowded"].alias("crowded"), e["start"].alias("start"),
        F.substring(x["bytes"], e["start"] + 1, e["count"] + (WINDOW - 1)).alias("stretch"),
    )))
    return by_key(rows).join(wanted.hint("shuffle_hash"), "key").select("key", "doc_id", F.explode(cut).alias("e")).select("key", "doc_id", "e.*")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the bytes left of it: doc_id, key, and ``cut`` with kept, n_units, n_removed, n_spans.

    Windows are judged on the input, so all copies of a repeated passage go. A null text is
    empty. Rows with equal id and text are repeats of each other.
    """
    rows = keyed(docs, id_col, text_col)
    return by_key(rows).join(repeated_spans(rows).hint("shuffle_hash"), "key", "left").select("doc_id", "key", cut_bytes("text", "spans").alias("cut"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts; other columns stay.

    A character that a cut splits becomes U+FFFD. Where rows agree in id and text, one of them
    gives the other columns of all.
    """
    others = docs.withColumn("__key", F.xxhash64(F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")))).drop(text_col).dropDuplicates(["__key"])
    cut = cut_repeats(docs, id_col, text_col).select(F.col("key").alias("__key"), F.make_valid_utf8(F.col("cut.kept").cast("string")).alias(text_col))
    return cut.join(others.hint("shuffle_hash"), "__key").select(*docs.columns)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    return cut_repeats(read_documents(spark, root)).select(
        "doc_id", F.col("cut.n_units").alias("n_bytes"), "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
