"""Near-duplicate documents by b-bit MinHash.

A document is its set of word shingles. Bands of minima propose which documents
may be alike; a few packed bits of all minima estimate how alike, corrected for
chance agreement, and sort out most false proposals; the full sets decide.
Linked documents form components.

Large groups of copies stay cheap: equal sets are one class, each band first
compares its members with one pivot only, and members are compared among each
other only where that leaves a band in several components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, LongType

from shopflow.llm.anchors import HALF, MIX, mix
from shopflow.llm.expressions import plain, read_documents
from shopflow.llm.repeats import BATCH_ROWS, partitions, store, text_parts, word_symbols

SHINGLE = 5
SIMILARITY = 80  # percent
BAND_ROWS = 4
BANDS = 28  # a pair at 80% shares a band with probability 1 - 4e-7
MINIMA = 1024
BITS = 2  # kept of a hash of each minimum
LOWEST = 0x5555555555555555  # the lower of each two bits
DOUBT = 0.075  # five standard deviations of the estimated similarity
BLOCK = 2000  # members of a band that are compared with each other in one piece
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FACTORS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> HALF).astype(np.uint32) | np.uint32(1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, ordered by text and hash, and how many each text has.

    A text with fewer than ``size`` words has its whole sequence as one shingle; one without words has none.
    """
    words, lengths = word_symbols([text.translate(LOWER) for text in texts])
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) + (np.cumsum(lengths) - lengths - np.cumsum(counts) + counts)[owner]
    padded, end = np.r_[words, np.zeros(size, np.uint64)], np.cumsum(lengths)[owner]
    hashes = np.zeros(len(at), np.uint64)
    for i in range(size):
        hashes = mix(hashes * MULTIPLIER + np.where(at + i < end, padded[at + i], np.uint64(i)))
    order = np.lexsort((hashes, owner))
    hashes = hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(texts))


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MINIMA 32-bit minima for each non-empty set."""
    first = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((MINIMA, len(first)), np.uint32)
    hashes = (hashes >> HALF).astype(np.uint32)
    for i, factor in enumerate(FACTORS if len(first) else ()):
        out[i] = np.minimum.reduceat(hashes * factor, first)
    return out.T.astype(np.uint64)


def kept_bits(minima: np.ndarray) -> np.ndarray:
    """BITS bits of a mixed hash of each minimum and its position.

    The low bits of a minimum itself follow from those of its shingle alone, so unlike minima
    of two small sets would agree in all positions or in none.
    """
    return mix(minima + (np.arange(MINIMA, dtype=np.uint64) << HALF)) >> np.uint64(64 - BITS)


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_parts(batch["text"], rows=BATCH_ROWS):
                hashes, counts = shingle_sets(part, size)
                minima = signatures(hashes, counts)
                full = counts > 0
                bands = np.zeros((len(minima), BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    bands = mix(bands * MULTIPLIER + minima[:, i:BANDS * BAND_ROWS:BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
                low = kept_bits(minima).reshape(len(minima), MINIMA * BITS // 64, 64 // BITS)
                packed = np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)
                whole = np.zeros(len(part), np.uint64)
                if len(minima):
                    whole[full] = np.add.reduceat(mix(hashes ^ MIX), (np.cumsum(counts) - counts)[full]) + counts[full].astype(np.uint64)

                def lists(values: np.ndarray) -> pa.Array:
                    ends = np.r_[0, np.cumsum(np.where(full, values.shape[1], 0))].astype(np.int32)
                    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().view(np.int64)))

                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(part)), pa.array(counts.astype(np.int64)), pa.array(whole.view(np.int64)), lists(bands), lists(packed),
                ], names=["doc_id", "n_shingles", "whole", "bands", "bits"])

    return sketch


def sketches(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, ``whole`` (hash of the set), ``bands`` and ``bits`` (the packed signature)."""
    schema = docs.select("doc_id").schema.add("n_shingles", "long").add("whole", "long")
    for name in ("bands", "bits"):
        schema = schema.add(name, ArrayType(LongType()))
    return docs.select("doc_id", "text").mapInArrow(_sketch(size), schema)


def similarity(unequal: Column | np.ndarray) -> Column | np.ndarray:
    """Estimated similarity from the number of minima with unequal bits, less what agrees by chance."""
    chance = 1 / (1 << BITS)
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Estimated similarity of two packed signatures."""
    differ = F.transform(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), lambda x: x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(LOWEST)))
    return similarity(F.aggregate(differ, F.lit(0), lambda n, x: n + F.bit_count(x).cast("int")))


def _compare_members(percent: int):
    """Pairs (a, b) of one piece's members from different components whose sizes and signatures allow a link.

    A pair that shares several bands is given by the first of them only.
    """

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        _, band, crossed, block, ids, component, n, bits, bands = zip(*rows)
        ids, component, block, n, bits = np.array(ids), np.array(component), np.array(block), np.array(n), np.array(bits, np.int64).view(np.uint64)
        bands = np.array(bands)
        found_a, found_b = [ids[:0]], [ids[:0]]
        for i in range(len(ids)):
            sized = 100 * np.minimum(n[i + 1:], n[i]) >= percent * np.maximum(n[i + 1:], n[i])
            other = np.flatnonzero(sized & (component[i + 1:] != component[i]) & ((block[i + 1:] != block[i]) == crossed[0])) + i + 1
            differ = bits[other] ^ bits[i]
            unequal = np.bitwise_count((differ | (differ >> np.uint64(1))) & np.uint64(LOWEST)).sum(1, dtype=np.int64)
            near = other[similarity(unequal) >= percent / 100 - DOUBT]
            first = (bands[near] == bands[i]).argmax(1)
            near = ids[near[bands[i][first] == band[0]]]
            found_a.append(np.minimum(near, ids[i]))
            found_b.append(np.maximum(near, ids[i]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found_a)), pa.array(np.concatenate(found_b))], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*[batch[name].to_pylist() for name in ("piece", "band", "crossed", "block", "doc_id", "component", "n_shingles", "bits", "bands")]):
                if held and row[0] != held[-1][0]:
                    yield settle(held)
                    held = []
                held.append(row)
        if held:
            yield settle(held)

    return compare


def _pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """Likely pairs within each band of ``members`` (band, doc_id, component, n_shingles, bits, bands) that span two components.

    A band is compared in pieces of two blocks, so that no task holds a whole crowded band.
    """
    sizes = members.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    pieces = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("piece"),
        "band", (F.col("block") != F.col("other")).alias("crossed"), "block", "doc_id", "component", "n_shingles", "bits", "bands",
    )
    return pieces.repartition(partitions(members), "piece").sortWithinPartitions("piece").mapInArrow(
        _compare_members(percent), "a long, b long").distinct()


def _confirm(size: int, percent: int):
    @arrow_udf(BooleanType())
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        texts = pa.concat_arrays([a, b]).dictionary_encode()  # a document is in many pairs and is read once
        hashes, counts = shingle_sets(texts.dictionary.cast(pa.binary()).to_pylist(), size)
        ends = np.cumsum(counts)
        sets = [hashes[end - n:end] for n, end in zip(counts, ends)]
        out = []
        for x, y in texts.indices.to_numpy().reshape(2, -1).T.tolist():
            both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            out.append(100 * both >= percent * (len(sets[x]) + len(sets[y]) - both))
        return pa.array(out, pa.bool_())

    return alike


def _likely(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sizes and signatures allow a link."""
    known = sketched.select("doc_id", "n_shingles", "bits")
    return (
        pairs.join(known.toDF("a", "n_a", "bits_a"), "a").join(known.toDF("b", "n_b", "bits_b"), "b")
        .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .filter(estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - DOUBT).select("a", "b")
    )


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are alike."""
    texts = docs.repartition(partitions(docs), "doc_id")
    first = pairs.join(texts.toDF("a", "text_a"), "a")
    return first.join(texts.toDF("b", "text_b"), "b").filter(_confirm(size, percent)("text_a", "text_b")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in the links (a, b).

    Each round a node takes the smallest label around it, and then that label's own label.
    """
    both = store(links.union(links.select("b", "a")).toDF("node", "other").distinct(), "links")
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("seen")), "other").groupBy("node").agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "seen").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        moved = lower.join(ahead, "next", "left").select(
            "node", F.least("next", "jump").alias("component"), (F.least("next", "jump") < F.col("component")).alias("changed")
        ).checkpoint()
        labels = moved.select("node", "component")
        if moved.filter("changed").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = SIMILARITY,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id that links reach) of every document.

    Two documents are linked if their sets share at least ``percent`` of their union. Null and
    blank texts have no shingles and no links. Rows with the same id count as one document
    where links are followed.
    """
    docs = plain(docs, doc_id=id_col, text=text_col).withColumn("text", F.coalesce("text", F.lit("")))
    sketched = store(sketches(docs, size), "sketches")
    full = sketched.filter("n_shingles > 0")
    # Equal sets are one class, led by its smallest id.
    classes = store(full.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("leader")), "classes")
    leaders = full.join(classes.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("most")).filter("pivot < most").select("band", "pivot")
    shared = store(banded.join(pivots, "band"), "shared-bands")
    to_pivots = shared.filter("pivot < doc_id").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    stars = store(_linked(_likely(to_pivots, leaders, percent), docs, size, percent), "links-to-pivots")
    near = components(stars)
    # Bands whose members are not all connected yet: compare those of different components.
    placed = shared.join(near.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
    apart = store(placed.join(split, "band"), "split-bands")
    rest = store(_pairs_apart(apart.join(leaders.select("doc_id", "n_shingles", "bits", "bands"), "doc_id"), percent), "pairs-apart")
    links = stars.union(store(_linked(rest, docs, size, percent), "links-across"))
    found = components(links)
    return (
        sketched.join(classes, ["whole", "n_shingles"], "left")
        .join(found.withColumnRenamed("node", "leader"), "leader", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "leader", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that a near copy with a smaller id stands for.

    Of rows with equal id and text, as after a redelivery, one is kept.
    """
    copies = near_duplicates(docs, id_col=id_col, text_col=text_col).filter("doc_id > component_id").select(F.col("doc_id").alias(id_col)).distinct()
    repeats = Window.partitionBy(f"`{id_col}`", f"`{text_col}`").orderBy(f"`{id_col}`")
    return (
        docs.join(copies, id_col, "left_anti").withColumn("__repeat", F.row_number().over(repeats))
        .filter("__repeat = 1").select(*[f"`{name}`" for name in docs.columns])
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents, by shingles of four words."""
    return near_duplicates(read_documents(spark, root), size=4).withColumn("kept", F.expr("doc_id = component_id"))
