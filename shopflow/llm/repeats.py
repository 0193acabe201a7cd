"""What the operators on repeated passages share: tables of runs, and cutting spans out of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructType

from shopflow.llm.anchors import MIX, find_runs, mix, prefix_hashes, span_hash
from shopflow.llm.expressions import plain
from shopflow.sources.landing import new_workspace

BATCH_BYTES = 1 << 21  # text that a task looks at together
BATCH_ROWS = 500  # and texts, as some work holds a fixed amount for each
SPANS = "array<struct<start:int,end:int>>"
CUT = StructType().add("kept", BinaryType()).add("n_units", LongType()).add("n_removed", LongType()).add("n_spans", LongType())
BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

# From a document's texts to 64-bit symbols and how many each text has.
Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text (null as empty) and ``key``, which tells rows apart by id and text."""
    rows = plain(docs, doc_id=id_col, text=text_col).withColumn("text", F.coalesce("text", F.lit("")))
    return rows.withColumn("key", F.xxhash64("doc_id", "text"))


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_SYMBOLS[np.frombuffer(b"".join(texts), np.uint8)], np.fromiter(map(len, texts), np.int64, len(texts))


def word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    edge = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True))
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    hashes = mix(span_hash(prefix_hashes(BYTE_SYMBOLS[data]), start, end, start) + (end - start).astype(np.uint64) * MIX)
    return hashes, np.diff(np.searchsorted(start, ends), prepend=0)


def text_parts(texts: pa.Array, size: int = BATCH_BYTES, rows: int | None = None) -> Iterator[tuple[int, list[bytes]]]:
    """The first row and the UTF-8 texts of runs of rows with about ``size`` bytes and at most ``rows`` texts together."""
    first, part, held = 0, [], 0
    for row, text in enumerate(texts.cast(pa.binary())):
        part.append(text.as_py())
        held += len(part[-1])
        if held >= size or len(part) == rows:
            yield first, part
            first, part, held = row + 1, [], 0
    if part:
        yield first, part


def table_of_runs(rows: DataFrame, symbols: Symbols, window: int, core: int) -> DataFrame:
    """Runs of equal-anchor windows in all texts: key, doc_id, start, count, core, content."""
    schema = rows.select("key", "doc_id").schema.add("start", "integer").add("count", "integer").add("core", "long").add("content", "long")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_parts(batch["text"]):
                runs = find_runs(*symbols(part), window, core)
                owner = pa.array(runs.document + first)
                yield pa.RecordBatch.from_arrays([
                    batch["key"].take(owner), batch["doc_id"].take(owner),
                    pa.array(runs.start.astype(np.int32)), pa.array(runs.count.astype(np.int32)),
                    pa.array(runs.core.view(np.int64)), pa.array(runs.content.view(np.int64)),
                ], names=schema.names)

    return rows.select("key", "doc_id", "text").mapInArrow(find, schema)


def partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_key(rows: DataFrame) -> DataFrame:
    """The texts dealt by key. Both joins with texts use this same exchange, which Spark runs once."""
    return rows.select("key", "doc_id", "text").repartition(partitions(rows), "key")


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table that later steps read several times to the cluster's shared folder."""
    path = new_workspace(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans as maximal spans in order; spans that touch become one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.r_[True, starts[1:] > reach[:-1]]
    return starts[fresh], reach[np.r_[fresh[1:], True]]


def spans_of(row: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Maximal spans of one value of type SPANS; null has none."""
    if not row.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return merge_spans(*[row.values.field(name).to_numpy().astype(np.int64) for name in ("start", "end")])


def _cut(pieces: bytes | list[bytes], starts: np.ndarray, ends: np.ndarray) -> Iterator:
    at = 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        yield pieces[at:start]
        at = end
    yield pieces[at:]


@arrow_udf(CUT)
def cut_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """A text without the bytes in its spans."""
    return _cut_column(texts, spans, lambda text, starts, ends: (b"".join(_cut(text, starts, ends)), len(text)))


@arrow_udf(CUT)
def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """A text's words without those in its spans, with one blank between them."""

    def cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
        words = text.split()
        return b" ".join(word for piece in _cut(words, starts, ends) for word in piece), len(words)

    return _cut_column(texts, spans, cut)


def _cut_column(texts: pa.Array, spans: pa.Array, cut: Callable) -> pa.Array:
    rows = []
    for text, row in zip(texts.cast(pa.binary()), spans):
        starts, ends = spans_of(row)
        kept, units = cut(text.as_py(), starts, ends)
        rows.append((kept, units, int((ends - starts).sum()), len(starts)))
    kept, *counts = zip(*rows) if rows else ([],) * 4
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)], names=["kept", "n_units", "n_removed", "n_spans"]
    )
