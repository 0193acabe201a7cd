"""I-Match fingerprints: hashes of a document's telling terms.

Terms that occur in too many documents, or in one alone, say little about what
a text shares with others. Only terms inside a band of document frequency
count. Their sorted set is hashed as a whole, and again over many small random
subsets of the lexicon: an edit changes the subsets that its terms fall into
and leaves the others equal, so the share of equal subsets tells how alike two
texts are.

Frequencies are exact and count each distinct text once, however many copies it
has. The lexicon is a table that grows with the vocabulary. Texts are dealt once
and stay where they are: only their rarer terms visit the lexicon, and only those
found not to be telling come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.expressions import let, plain, words
from shopflow.llm.repeats import partitions, store

CELL_BITS = 18  # hash bits above these choose a term's subset
SUBSETS = 32
DIGITS = 4  # hexadecimal digits kept of each subset's hash
EMPTY = "." * DIGITS
SLOTS = 1 << 24  # bits of the map of repeated texts
FREQUENT = 1 << 21  # no more terms than this are broadcast as frequent; natural texts have far fewer
SPOTS = 1 << 16  # texts of one place that share a spot share the list of terms to leave out


def _hashes(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def _terms(text: Column) -> Column:
    return F.array_distinct(_hashes(text))


def _distinct(texts: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct texts, given the count of each text's ``hash``. Only texts that may have copies are shuffled."""
    slot = F.pmod(F.col("hash"), F.lit(SLOTS))
    bits = seen.filter("count > 1").groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumn("hash", F.xxhash64("text")).withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket", "left").select(
        "text", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias("repeated")
    )
    return marked.filter("not repeated").select("text").union(marked.filter("repeated").select("text").distinct())


def lexicon(docs: DataFrame, text_col: str = "text", min_documents: int = 2, max_share: float = 0.01) -> DataFrame:
    """``term`` (a hash), ``telling`` and ``count`` of every term that at least ``min_documents`` distinct texts hold.

    A term is telling unless more than the share ``max_share`` of all distinct texts hold it.
    """
    texts = plain(docs, text=text_col).select(F.coalesce("text", F.lit("")).alias("text"))
    seen = store(texts.groupBy(F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")).count(), "texts")
    limit = max(seen.count() * max_share, min_documents)
    counts = _distinct(texts, seen.groupBy("hash").agg(F.sum("count").alias("count"))).select(_terms(F.col("text")).alias("terms")).select(F.explode_outer("terms").alias("term")).groupBy("term").count()
    return store(counts.filter(F.col("term").isNotNull() & (F.col("count") >= min_documents)).select("term", (F.col("count") <= limit).alias("telling"), "count"), "lexicon")


def fingerprint_texts(rows: DataFrame, terms: DataFrame, text_cols: tuple[str, ...] = ("text",), id_col: str = "doc_id", place_col: str | None = None) -> DataFrame:
    """The rows with each of the named texts replaced by its fingerprint, given the lexicon ``terms``.

    A text without telling terms is fingerprinted by all its terms; null and blank texts are all equal.
    Rows that were already dealt by ``place_col`` with ``repartition`` into as many partitions as shuffles have stay in place.
    """
    n = partitions(rows)
    placed, place = rows, place_col or "__place"
    if place_col is None:
        placed = rows.withColumn(place, F.pmod(F.xxhash64(id_col, *text_cols), F.lit(n)).cast("int")).repartition(n, place)
    placed = placed.withColumn("__spot", F.pmod(F.xxhash64(id_col), F.lit(SPOTS)).cast("int"))

    # Frequent terms are few whatever the corpus holds, but most of what texts consist of. They need no look-up:
    # all are telling but the common ones.
    least = (terms.agg(F.sum("count")).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(terms.filter(~F.col("telling") | (F.col("count") > least)).select("term"))
    telling = terms.filter(F.col("telling") & (F.col("count") <= least)).select("term")
    # An outer explode, as for a plain one Spark also filters by the size of the array, for which it reads the terms twice.
    held = F.array_distinct(F.concat(*[_hashes(F.col(name)) for name in text_cols]))
    mute = (
        placed.select(place, "__spot", held.alias("__held")).select(place, "__spot", F.explode_outer("__held").alias("term")).filter("term is not null").join(frequent, "term", "left_anti")
        .join(telling.hint("merge"), "term", "left_anti")
        .repartition(n, place).groupBy(place, "__spot").agg(F.collect_set("term").alias("__mute"))
    )
    # Each list is sorted before the texts of its spot. A text without a list may get that of an earlier spot,
    # which changes nothing, as no text counts those terms.
    order = Window.partitionBy(place).orderBy("__spot", "__is_text")
    met = mute.withColumn("__is_text", F.lit(False)).unionByName(placed.withColumn("__is_text", F.lit(True)), allowMissingColumns=True)
    met = met.withColumn("__mute", F.coalesce(F.last("__mute", ignorenulls=True).over(order), F.expr("cast(array() as array<bigint>)"))).filter("__is_text")
    common = terms.filter("not telling").agg(F.collect_list("term").alias("__common"))
    found = met.crossJoin(F.broadcast(common)).withColumns({f"__terms_{i}": _hashes(F.col(name)) for i, name in enumerate(text_cols)})
    held = F.concat(*[F.col(f"__terms_{i}") for i in range(len(text_cols))])
    found = found.withColumn("__telling", F.array_except(F.array_except(held, "__mute"), "__common")).withColumns(
        {f"__telling_{i}": F.array_intersect(f"__terms_{i}", "__telling") for i in range(len(text_cols))}
    )
    return found.withColumns({
        name: fingerprint(F.when(F.size(f"__telling_{i}") > 0, F.col(f"__telling_{i}")).otherwise(F.array_distinct(f"__terms_{i}"))) for i, name in enumerate(text_cols)
    }).select(*rows.columns)


def fingerprint(terms: Column) -> Column:
    """The fingerprint of a set of terms as a string.

    It holds the level (how finely the lexicon is split for this many terms), the hash of all
    terms, and the subset hashes at this level and the next finer one.
    """

    def cell(h: Column, cells: Column) -> Column:
        return F.shiftrightunsigned(h, CELL_BITS) % cells

    def low(terms: Column, cells: Column) -> Column:
        return F.filter(terms, lambda h: cell(h, cells) < SUBSETS)

    def subsets(terms: Column, cells: Column) -> Column:
        kept = F.filter(F.transform(terms, lambda h: F.struct(cell(h, cells).alias("cell"), h.alias("h"))), lambda c: c["cell"] < SUBSETS)
        return let(kept, lambda k: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda j: let(
            F.filter(k, lambda c: c["cell"] == j),
            lambda own: F.when(F.size(own) == 0, F.lit(EMPTY)).otherwise(F.right(F.lpad(F.hex(F.xxhash64(own)), 16, "0"), F.lit(DIGITS))),
        )), ""))

    def write(terms: Column) -> Column:
        level = F.when(F.size(terms) == 0, 0).otherwise(F.floor(F.log2(F.size(terms).cast("double"))) + 1)
        # Terms in the finer level's subsets are also in this level's, so most terms are read once.
        return let(level.cast("int"), lambda n: let(F.pow(F.lit(2.0), n).cast("long"), lambda cells: let(low(terms, cells), lambda kept: F.concat(
            F.lpad(n.cast("string"), 2, "0"), F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), subsets(kept, cells), subsets(kept, cells * 2),
        ))))

    return let(F.sort_array(F.coalesce(terms, F.expr("cast(array() as array<bigint>)"))), write)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal subsets among those that either fingerprint fills, from 0 to 1.

    Fingerprints more than one level apart (one text has over twice the terms) have likeness 0.
    """
    width = SUBSETS * DIGITS

    def level(x: Column) -> Column:
        return F.substring(x, 1, 2).cast("int")

    def compare(top: Column) -> Column:
        def at(x: Column, j: Column) -> Column:
            return F.substring(x, F.lit(19) + (top - level(x)) * width + j * DIGITS, F.lit(DIGITS))

        pairs = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda j: F.struct(at(a, j).alias("a"), at(b, j).alias("b")))
        return let(F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY)),
                   lambda p: F.when(F.size(p) == 0, 0.0).otherwise(F.size(F.filter(p, lambda x: x["a"] == x["b"])) / F.size(p)))

    return F.when(a == b, 1.0).when(F.abs(level(a) - level(b)) > 1, 0.0).otherwise(let(F.greatest(level(a), level(b)), compare))
