"""Equal-size shards by histogram sort.

Every document has a place in one total order: the hash of its text, then the
hash of its id. Equal texts therefore lie next to each other. The boundaries
between shards are found without sorting: each round counts the exact bytes
between candidate boundaries over all partitions, and narrows the range around
each wanted boundary until it is close enough. Only then do the documents move,
once and with their texts, into a folder for each shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.expressions import plain, read_documents
from shopflow.sources.landing import new_workspace

KEY_END = 1 << 63  # both order keys lie in [0, KEY_END)
SLICES = 256  # slot counters per shard; each is one sort group of the final exchange


def text_size(text: Column) -> Column:
    """UTF-8 length of the text plus 8 bytes; a null text counts as empty."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 8).cast("long")


def text_checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")))


def with_order_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, text and order keys of every document."""
    return plain(docs, doc_id=id_col, text=text_col).select(
        "doc_id", "text",
        F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1).alias("text_key"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("row_key"),
    )


def order_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, size and order keys of every document, without its text."""
    return with_order_keys(docs, id_col, text_col).select("doc_id", text_size(F.col("text")).alias("size"), "text_key", "row_key")


@dataclass
class _Search:
    """The range that still holds one wanted boundary, and the bytes below its low end."""

    target: float
    low: int = 0
    high: int = KEY_END
    below: int = 0
    text_key: int | None = None  # set while cutting inside a group of equal texts
    found: tuple[int, int] | None = None

    @property
    def range(self) -> tuple[int, int, int]:
        return (-1 if self.text_key is None else self.text_key, self.low, self.high)

    def settle(self, edge: int) -> None:
        self.found = (edge, 0) if self.text_key is None else (self.text_key, edge)


def _histogram(keys: DataFrame, ranges: list[tuple[int, int, int]], bins: int) -> dict:
    """Bytes, rows and key bounds of each equal-width bin of each range (at most ranges x bins rows)."""
    place = F.lit(None).cast("struct<r:int,b:long>")
    for i, (text_key, low, high) in enumerate(ranges):
        key = "text_key" if text_key < 0 else "row_key"
        inside = (F.col(key) >= low) & (F.col(key) < high) if high < KEY_END else F.col(key) >= low
        if text_key >= 0:
            inside &= F.col("text_key") == text_key
        width = -(-(high - low) // bins)
        place = F.when(inside, F.struct(F.lit(i).alias("r"), F.expr(f"({key} - {low}L) div {width}L").alias("b"))).otherwise(place)
    key = F.when(F.element_at(F.array(*[F.lit(t >= 0) for t, _, _ in ranges]), F.col("p.r") + 1), F.col("row_key")).otherwise(F.col("text_key"))
    rows = (
        keys.select("*", place.alias("p")).filter("p is not null")
        .groupBy("p.r", "p.b")
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min(key).alias("least"), F.max(key).alias("most"))
        .collect()
    )
    out: dict = {}
    for row in sorted(rows, key=lambda x: (x.r, x.b)):
        out.setdefault(ranges[row.r], []).append(row)
    return out


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.005, bins: int = 256) -> list[tuple[int, int]]:
    """The ``shards - 1`` order keys at which shards of near equal bytes begin.

    A boundary is accepted once it is within ``tolerance`` of a shard's size from its
    ideal place. A group of equal texts is cut only if no boundary beside it is that close.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    searches = [_Search(total * j / shards) for j in range(1, shards)]
    while total and (open_ := [s for s in searches if s.found is None]):
        counted = _histogram(keys, sorted({s.range for s in open_}), bins)
        for s in open_:
            below = s.below
            for row in counted[s.range]:
                if below + row["size"] >= s.target or row is counted[s.range][-1]:
                    break
                below += row["size"]
            edges = [(abs(s.target - below), row.least), (abs(below + row["size"] - s.target), row.most + 1)]
            off, edge = min(edges)
            if off <= slack or row.n == 1:
                s.settle(edge)
            elif row.least < row.most:
                s.below, s.low, s.high = below, row.least, row.most + 1
            elif s.text_key is None:
                s.below, s.low, s.high, s.text_key = below, 0, KEY_END, row.least
            else:  # repeated rows: nothing tells them apart
                s.settle(edge)
    return sorted(s.found or (0, 0) for s in searches)


def _shard_of(splitters: list[tuple[int, int]]) -> Column:
    """How many boundaries lie at or below the row."""
    passed = [f"int(text_key > {a}L or (text_key = {a}L and row_key >= {b}L))" for a, b in splitters if a < KEY_END]
    return F.expr(" + ".join(passed) if passed else "0").cast("int")


def place_in_shards(rows: DataFrame, shards: int, tolerance: float = 0.005, keys: DataFrame | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to rows that carry order keys.

    The order keys are read several times: pass a stored or checkpointed frame, or the stored
    ``keys`` of wider rows, which then move once. Slots follow the hash of the id, so neighbours
    in a shard are unrelated. An empty input gives no rows.
    """
    keys = rows if keys is None else keys
    place = {
        "shard": _shard_of(find_splitters(keys, shards, tolerance)),
        "slice": F.shiftright("row_key", 55).cast("int"),
    }
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.withColumns(place).groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("shard", "slice").orderBy("row_key", "text_key")
    # The counters have at most shards x SLICES rows. Ranges keep a shard's rows in few tasks.
    return (
        rows.withColumns(place).repartitionByRange("shard", "slice")
        .withColumn("in_slice", F.row_number().over(inside))
        .join(F.broadcast(starts), ["shard", "slice"])
        .withColumn("slot", F.col("start") + F.col("in_slice") - 1)
        .drop("slice", "start", "in_slice")
    )


def write_shards(docs: DataFrame, path: str, shards: int, tolerance: float = 0.005,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write doc_id, text and slot of every document to the folder ``shard=N`` of its shard under ``path``."""
    keys = order_keys(docs, id_col, text_col).drop("doc_id").checkpoint()
    place_in_shards(with_order_keys(docs, id_col, text_col), shards, tolerance, keys).select("doc_id", "text", "shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The documents that ``write_shards`` has written: doc_id, text, slot, shard."""
    return spark.read.schema(f"doc_id {id_type}, text string, slot long, shard int").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to 24 shards of near equal bytes; size and checksum are those of the written texts."""
    docs = read_documents(spark, root)
    path = f"{new_workspace(spark, 'shards')}/documents"
    write_shards(docs, path, 24)
    return read_shards(spark, path, docs.schema["doc_id"].dataType.simpleString()).select(
        "doc_id", text_size(F.col("text")).alias("size"), text_checksum(F.col("text")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
