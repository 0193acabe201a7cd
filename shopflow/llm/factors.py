"""Repeated passages by relative Lempel-Ziv parsing.

Every document is parsed against all documents with a smaller id. The index
holds reference blocks: runs of 50-word windows around one anchor, each named by its
content and kept with the first document that has it. A block that an earlier
document holds whole is one factor. Blocks that share an anchor with earlier ones
but differ are parsed greedily: a factor follows its reference for as long as both
agree, and where it ends, the next reference is looked up. Neighbouring factors
join; words in factors of 50 words or more are removed.

For an anchor with more than ``CROWD`` different blocks, which one task could not
hold, every window is looked up by itself in a shuffled index, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.anchors import mix, prefix_hashes, span_hash
from shopflow.llm.expressions import read_documents
from shopflow.llm.repeats import by_key, cut_words, keyed, partitions, store, table_of_runs, text_parts, word_symbols

WINDOW = 50
CORE = 8
TASK_WINDOWS = 1 << 20  # windows of whole anchors that a task looks up together
CROWD = 20_000  # blocks of one anchor that are parsed in one task

BLOCK = "core long, content long, first long, crowded boolean, windows binary"


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The window hashes of each wanted block, from the texts that hold them."""
    for batch in batches:
        for row, part in text_parts(batch["text"]):
            hashes, lengths = word_symbols(part)
            first_word = np.cumsum(lengths) - lengths
            wanted = batch["blocks"].slice(row, len(part))
            blocks = wanted.flatten()
            if not len(blocks):
                continue
            owner = np.repeat(np.arange(len(part)), wanted.value_lengths().to_numpy(zero_copy_only=False))
            start = first_word[owner] + blocks.field("start").to_numpy()
            sums = prefix_hashes(hashes)
            windows = []
            for low, n in zip(start.tolist(), blocks.field("count").to_pylist()):
                at = np.arange(low, low + n)
                windows.append(mix(span_hash(sums, at, at + WINDOW, at)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [blocks.field(name) for name in ("core", "content", "first", "crowded")] + [pa.array(windows, pa.binary())],
                names=["core", "content", "first", "crowded", "windows"],
            )


def greedy_factors(hashes: np.ndarray, counts: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse blocks against each other: block, first and end word of every factor.

    ``hashes`` are the windows of all blocks, one after the other; ``counts`` and ``document``
    have one entry per block. A factor starts at a window that an earlier document has. It
    follows the earliest such document word by word for as long as both agree, and the next
    factor is looked up where it ends. All blocks take their next step together.
    """
    end = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((document[owner], hashes))
    new = np.r_[True, np.diff(hashes[order]) != 0]
    reference = np.empty(len(order), np.int64)  # the same window in the earliest document
    reference[order] = order[new][np.cumsum(new) - 1]
    # From each place, the next one where a factor can start.
    can_start = np.where(document[owner[reference]] < document[owner], np.arange(len(hashes)), len(hashes))
    following = np.minimum.accumulate(np.r_[can_start, len(hashes)][::-1])[::-1]
    steps = np.arange(counts.max(initial=0))
    block = np.flatnonzero(counts)
    at, factors = (end - counts)[block], [(end[:0],) * 3]
    while len(at):
        at = following[at]
        inside = at < end[block]
        at, block = at[inside], block[inside]
        source = reference[at]
        room = np.minimum(end[block] - at, end[owner[source]] - source)[:, None]
        ahead = np.minimum(steps, room - 1)
        agree = (hashes[at[:, None] + ahead] == hashes[source[:, None] + ahead]) & (steps < room)
        length = np.minimum.accumulate(agree, axis=1).sum(axis=1)
        factors.append((block, at - (end - counts)[block], length))
        at = at + length
    block, begin, length = (np.concatenate(column) for column in zip(*factors))
    return block, begin, begin + length - 1 + WINDOW


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of blocks that earlier documents hold. Rows come ordered by core; blocks of a core are parsed together."""

    def parse(rows: list[tuple]) -> pa.RecordBatch:
        core, content, first, windows = zip(*rows)
        counts = np.array([len(w) // 8 for w in windows])
        block, begin, end = greedy_factors(np.frombuffer(b"".join(windows), np.uint64), counts, np.array(first, np.int64))
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(core, np.int64)[block]), pa.array(np.array(content, np.int64)[block]),
            pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)),
        ], names=["core", "content", "begin", "end"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*[batch[name].to_pylist() for name in ("core", "content", "first", "windows")]):
            if held and size >= TASK_WINDOWS and row[0] != held[-1][0]:
                yield parse(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3]) // 8
    if held:
        yield parse(held)


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for core, content, first, windows in zip(*[batch[name].to_pylist() for name in ("core", "content", "first", "windows")]):
            hashes = np.frombuffer(windows, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), *(pa.array(np.full(len(hashes), x, np.int64)) for x in (core, content, first)), pa.array(np.arange(len(hashes), dtype=np.int32))],
                names=["window", "core", "content", "first", "begin"],
            )


def _crowded_factors(blocks: DataFrame) -> DataFrame:
    """Blocks of an anchor that is too common for one task: each window is looked up by itself."""
    windows = blocks.mapInArrow(_list_windows, "window long, core long, content long, first long, begin int")
    index = windows.groupBy("window").agg(F.min("first").alias("earliest"))
    return windows.join(index, "window").filter("earliest < first").select(
        "core", "content", "begin", (F.col("begin") + WINDOW).cast("int").alias("end")
    )


def factor_spans(rows: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``key`` and ``spans`` (in words) of documents with a window that a smaller id has too.

    ``rows`` come from ``keyed``, with ids that are whole numbers.
    """
    runs = table_of_runs(rows, word_symbols, WINDOW, CORE)
    shared = runs.groupBy("core").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("core")
    hits = store(runs.join(shared, "core"), "shared-anchors")
    index = store(hits.groupBy("core", "content").agg(
        F.min(F.struct("doc_id", "key", "start", "count")).alias("at")
    ).select("core", "content", F.col("at.doc_id").alias("first"), "at.key", "at.start", "at.count"), "reference-blocks")
    whole = hits.join(index.select("core", "content", "first"), ["core", "content"]).filter("doc_id > first").select(
        "key", "start", (F.col("start") + F.col("count") + (WINDOW - 1)).cast("int").alias("end")
    )
    mixed = index.groupBy("core").agg(
        F.count(F.lit(1)).alias("blocks"), F.min("first").alias("low"), F.max("first").alias("high")
    ).filter("low < high").select("core", (F.col("blocks") > crowd).alias("crowded"))
    wanted = store(index.join(mixed, "core"), "factor-ends")
    by_text = wanted.groupBy("key").agg(F.collect_list(F.struct("core", "content", "first", "crowded", "start", "count")).alias("blocks"))
    blocks = by_key(rows).join(by_text.hint("shuffle_hash"), "key").mapInArrow(_read_blocks, BLOCK)
    parts = blocks.filter("not crowded").repartition(partitions(rows), "core").sortWithinPartitions("core").mapInArrow(
        _parse_blocks, "core long, content long, begin int, end int")
    if not wanted.filter("crowded").isEmpty():
        parts = parts.union(_crowded_factors(blocks.filter("crowded")))
    ends = hits.join(parts, ["core", "content"]).select(
        "key", (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("end")
    )
    return whole.union(ends).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def cut_factors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the words left of it: doc_id and ``cut`` with kept, n_units, n_removed, n_spans.

    Windows are judged on the input, so the document with the smallest id keeps a shared
    passage. A null text has no words. Rows with the same id never remove each other's words.
    """
    rows = keyed(docs, id_col, text_col)
    return by_key(rows).join(factor_spans(rows).hint("shuffle_hash"), "key", "left").select("doc_id", cut_words("text", "spans").alias("cut"))


def documents_without_factors(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    return cut_factors(read_documents(spark, root)).select(
        "doc_id", F.col("cut.n_units").alias("n_words"), "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
