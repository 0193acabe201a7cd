"""Ranked lexical search over a length-stratified index.

A term counts for more the fewer documents hold it, and for less the longer the
document is. Length enters the score only through a document's normaliser m, a
whole number, so documents of equal m form a stratum in which a term's impact
depends on its frequency alone and is computed once for each frequency.

Each task indexes a block of documents. A query knows from its terms' highest
impacts what any document of a stratum can reach at most. It visits the strata
from the highest bound down and stops where the bound falls below the
``k``-th best score found so far; what it leaves out cannot be in the result.

Null texts and texts without terms are never found. Rows with equal ids are
ranked as separate documents. Equal scores are ranked by id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shopflow.llm.expressions import plain, read_documents
from shopflow.llm.repeats import store

TOP = 20
BASE, SLOPE = 75, 25  # m = 75 for an empty text and 100 for one of mean length
BLOCK_DOCUMENTS = 50_000  # documents indexed together
BLOCK_POSTINGS = 4_000_000  # and their terms that queries ask for
ITEMS_PER_BATCH = 1000  # queries whose answers are returned together
QUERY_CHARS = 1 << 24  # text of the queries that are answered in one pass over the index
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lowered.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class Queries:
    """Queries as sparse rows: item ``i`` asks for ``term[first[i]:first[i + 1]]``, each ``times`` often."""

    items: list
    vocabulary: dict[bytes, int]
    first: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def read(cls, rows: list[tuple]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        first, term, times = [0], [], []
        for _, text in rows:
            for word, n in Counter(terms(text)).items():
                term.append(vocabulary.setdefault(word, len(vocabulary)))
                times.append(n)
            first.append(len(term))
        return cls([item for item, _ in rows], vocabulary, *(np.array(a, np.int64) for a in (first, term, times)))


def in_passes(queries: DataFrame) -> Iterator[Queries]:
    """The queries in parts of bounded size, so that any number of them can be asked."""
    held, size = [], 0
    for row in queries.toLocalIterator():
        held.append(tuple(row))
        size += len(row[1] or "") + 16
        if size >= QUERY_CHARS:
            yield Queries.read(held)
            held, size = [], 0
    if held:
        yield Queries.read(held)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, ``n`` (terms with repeats), and ``term`` and ``tf`` of those in the vocabulary; no row without terms."""
    schema = docs.select("doc_id").schema.add("n", "long").add("term", ArrayType(IntegerType())).add("tf", ArrayType(IntegerType()))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # at most QUERY_CHARS of text

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                row, n, ends, term, tf = [], [], [0], [], []
                for i, text in enumerate(batch["text"]):
                    found = terms(text.as_py())
                    if not found:
                        continue
                    counts = Counter(found)
                    asked = counts.keys() & known.keys()
                    row.append(i)
                    n.append(len(found))
                    term.extend(map(known.__getitem__, asked))
                    tf.extend(map(counts.__getitem__, asked))
                    ends.append(len(term))
                ends = pa.array(ends, pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (term, tf)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(n, pa.int64()), *lists], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges that start at ``first`` and hold ``size`` each."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class Index:
    """Postings of a block of documents by term, stratum and frequency."""

    def __init__(self, m: np.ndarray, documents: np.ndarray, term: np.ndarray, tf: np.ndarray):
        self.strata, stratum = np.unique(m, return_inverse=True)
        stratum = stratum[documents]
        order = np.lexsort((tf, stratum, term))
        self.document = documents[order]
        term, stratum, tf = term[order], stratum[order], tf[order]
        same = np.zeros(len(term), bool)
        same[1:] = (term[1:] == term[:-1]) & (stratum[1:] == stratum[:-1])
        run = ~same  # one impact for each term, stratum and frequency
        run[1:] |= tf[1:] != tf[:-1]
        at = np.flatnonzero(run)
        impacts = 1_000_000_000 * tf[at] // (1000 * tf[at] + 12 * self.strata[stratum[at]])
        self.impact = np.repeat(impacts, np.diff(np.r_[at, len(term)]))
        # A list holds a term's postings in one stratum; its last posting has the highest impact.
        self.first = np.flatnonzero(~same)
        self.size = np.diff(np.r_[self.first, len(term)])
        self.list_stratum, self.highest = stratum[self.first], self.impact[self.first + self.size - 1]
        self.list_term = term[self.first]

    def best(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (by place in the block) that can be among the ``k`` best, and their scores."""
        low, high = np.searchsorted(self.list_term, term), np.searchsorted(self.list_term, term, "right")
        lists, weight = spans(low, high - low), np.repeat(weight, high - low)
        bounds = np.zeros(len(self.strata), np.int64)
        np.add.at(bounds, self.list_stratum[lists], weight * self.highest[lists])
        visits = np.argsort(-bounds, kind="stable")
        place = np.empty(len(visits), np.int64)
        place[visits] = np.arange(len(visits))
        turn = place[self.list_stratum[lists]]
        order = np.argsort(turn, kind="stable")
        lists, weight, turn = lists[order], weight[order], turn[order]
        documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, step = 0, 1
        while done < len(visits) and bounds[visits[done]] > 0:
            if len(scores) >= k and bounds[visits[done]] < np.partition(scores, -k)[-k]:
                break
            part = slice(*np.searchsorted(turn, [done, done + step]))
            size = self.size[lists[part]]
            posting = spans(self.first[lists[part]], size)
            seen, where = np.unique(self.document[posting], return_inverse=True)
            score = np.zeros(len(seen), np.int64)
            np.add.at(score, where, np.repeat(weight[part], size) * self.impact[posting])
            documents, scores = np.r_[documents, seen], np.r_[scores, score]
            if len(scores) > k:
                kept = scores >= np.partition(scores, -k)[-k]
                documents, scores = documents[kept], scores[kept]
            done, step = done + step, 2 * step
        return documents[scores > 0], scores[scores > 0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows, postings = [], 0, 0
    for whole in batches:
        for at in range(0, len(whole), 5000):
            held.append(whole.slice(at, 5000))
            rows, postings = rows + len(held[-1]), postings + len(held[-1]["term"].flatten())
            if rows >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                yield pa.Table.from_batches(held)
                held, rows, postings = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def search(counted: DataFrame, queries: Queries, k: int = TOP) -> DataFrame:
    """item (its place among the queries), doc_id and score of what each block of documents has to offer."""
    schema = counted.select(F.lit(0).alias("item"), "doc_id").schema.add("score", "long")
    total, length = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(queries.vocabulary), np.int64)  # one count for each term of the queries
    for term, n in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    asked = counted.sparkSession.sparkContext.broadcast((queries.first, queries.term, weight[queries.term] * queries.times))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, term, weights = asked.value
        for block in _blocks(batches):
            m = np.array([BASE + SLOPE * n * total // length for n in block["n"].to_pylist()], np.int64)
            held = block["term"].combine_chunks()
            index = Index(m, held.value_parent_indices().to_numpy(), *(c.flatten().to_numpy().astype(np.int64) for c in (held, block["tf"].combine_chunks())))
            ids = block["doc_id"].combine_chunks()
            for start in range(0, len(first) - 1, ITEMS_PER_BATCH):
                ends = first[start:start + ITEMS_PER_BATCH + 1].tolist()
                found = [index.best(term[low:high], weights[low:high], k) for low, high in zip(ends, ends[1:])]
                item = np.repeat(np.arange(start, start + len(found), dtype=np.int32), [len(scores) for _, scores in found])
                documents, scores = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(documents)), pa.array(scores)], names=schema.names)

    return counted.mapInArrow(answer, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each query; fewer if fewer score above 0."""
    spark = docs.sparkSession
    docs = plain(docs, doc_id=id_col, text=text_col)
    asked = plain(queries, item_id=item_col, text=item_text_col)
    found = spark.createDataFrame([], asked.select("item_id").schema.add("doc_id", docs.schema["doc_id"].dataType).add("score", "long"))
    for part in in_passes(asked):
        counted = store(count_terms(docs, part.vocabulary), "term-counts")
        items = spark.createDataFrame(list(enumerate(part.items)), asked.select(F.lit(0).alias("item"), "item_id").schema)
        found = found.union(search(counted, part, k).join(items, "item").select("item_id", "doc_id", "score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that come nearest to each benchmark item."""
    return rank_documents(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
