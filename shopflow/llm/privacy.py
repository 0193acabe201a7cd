"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form. They are the protected
entities. Other words can reveal them all the same: a name that stands beside one
number wherever it occurs tells whose number was removed. How much a term tells
about an entity is estimated from the whole corpus as the share of the entity's
information that their co-occurrence carries,

    disclosure = pmi(term, entity) / -log p(entity) = 1 - log(n(term) / n(term, entity)) / log(N / n(entity)),

which is 1 for a term that occurs only beside the entity and falls to 0 for one that
occurs everywhere. Terms above one threshold are generalised and above a higher one
removed, in all documents. Counts are of distinct passages, the term with its neighbours,
so copies of a text are no evidence; a term needs a number of them beside the entity.

Null texts have no findings and stay null. Repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.expressions import let, plain, read_documents
from shopflow.llm.repeats import store
from shopflow.llm.spans import find_all, replace_spans

# Each pattern starts only where a run of its first characters starts or the last match ended,
# which finds the same matches without trying every place in a long run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{N}]+"
CONTEXT_CHARS = 80  # read on each side of an entity
CONTEXT_TERMS = 5  # and used of them
SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"
FOUND = "array<struct<start:int,place:int,end:int,kind:string,entity:string,before:string,after:string>>"


@dataclass(frozen=True)
class Thresholds:
    """Shares of an entity's information, and in how many passages a term must stand beside it."""

    generalise: float = 0.90
    remove: float = 0.97
    passages: int = 3


def _digits(match: Column) -> Column:
    return F.translate(match, "+ ().-", "")


def is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        numbers = F.transform(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(numbers, lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255")))
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def protected_entities(text: Column) -> Column:
    """All valid matches by start, then kind, with the texts beside them."""
    nothing = F.expr(f"cast(array() as {FOUND})")

    def matches(place: int, kind: str) -> Column:
        found = find_all(text, PATTERNS[kind], nothing, lambda match, before, after, start, end: F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), match.alias("entity"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"), F.left(after, F.lit(CONTEXT_CHARS)).alias("after")))
        return F.filter(found, lambda f: is_valid(kind, f["entity"]))

    return F.sort_array(F.concat(*[matches(place, kind) for place, kind in enumerate(PATTERNS)]))


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _in_passages(terms: Column) -> Column:
    """Each term that has a letter, with a hash of it and the two terms on either side."""

    def describe(found: Column) -> Column:
        return F.transform(found, lambda term, i: F.struct(
            term.alias("term"), F.xxhash64(*[F.get(found, i + step) for step in range(-2, 3)]).alias("passage")))

    return F.filter(let(terms, describe), lambda t: t["term"].rlike(r"\p{L}"))


def _disclosure(total: int, with_term: Column, together: Column, of_entity: Column) -> Column:
    carried = F.log(F.greatest(with_term / together, F.lit(1.0))) / F.log(F.lit(float(total)) / of_entity)
    return F.when(of_entity < total, 1 - carried).otherwise(0.0)


def revealing_terms(docs: DataFrame, found: DataFrame, thresholds: Thresholds) -> DataFrame:
    """``key`` and the ``removed`` and ``generalised`` terms of the documents that hold any.

    ``docs`` has key and text, ``found`` their protected entities.
    """
    total = max(docs.select(F.xxhash64("text")).distinct().count(), 2)
    mentions = found.select(F.explode("found").alias("f")).select(
        F.xxhash64("f.kind", F.lower("f.entity")).alias("entity"),
        F.concat(F.slice(F.reverse(_terms(F.col("f.before"))), 1, CONTEXT_TERMS), F.array(F.lit("")), F.slice(_terms(F.col("f.after")), 1, CONTEXT_TERMS)).alias("terms"),
    ).distinct()
    beside = mentions.select("entity", F.explode(_in_passages(F.col("terms"))).alias("t")).select("entity", "t.term", "t.passage").distinct()
    of_entity = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("of_entity"))
    together = beside.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together")).filter(F.col("together") >= thresholds.passages)
    # A term has at least the passages beside all entities; most are ruled out by that, before the corpus is read.
    near = beside.select("term", "passage").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("near"))
    candidates = together.join(of_entity, "entity").join(near, "term").filter(
        _disclosure(total, F.col("near"), F.col("together"), F.col("of_entity")) >= thresholds.generalise).select("term", "together", "of_entity")
    # Stored first: its size is then known, and Spark sends it to all tasks only if it is small.
    candidates = store(candidates, "revealing-candidates")
    held = docs.select("key", F.explode(_in_passages(_terms(F.col("text")))).alias("t")).select("key", "t.term", "t.passage")
    hits = store(held.join(candidates.select("term").distinct(), "term"), "candidate-terms")
    with_term = hits.select("term", "passage").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    judged = candidates.join(with_term, "term").groupBy("term").agg(
        F.max(_disclosure(total, F.col("with_term"), F.col("together"), F.col("of_entity"))).alias("disclosure")).filter(F.col("disclosure") >= thresholds.generalise)
    removed = F.col("disclosure") >= thresholds.remove
    return hits.select("key", "term").distinct().join(judged, "term").groupBy("key").agg(
        F.collect_set(F.when(removed, F.col("term"))).alias("removed"), F.collect_set(F.when(~removed, F.col("term"))).alias("generalised"))


def term_spans(text: Column, removed: Column, generalised: Column) -> Column:
    """Where the given terms stand in a text."""
    def describe(match: Column, before: Column, after: Column, start: Column, end: Column) -> Column:
        term = F.lower(match)
        out = F.array_contains(removed, term)
        return F.struct(start.alias("start"), F.when(out, 4).otherwise(5).alias("place"), end.alias("end"),
                        F.when(out, "term").when(F.array_contains(generalised, term), "hint").alias("kind"))

    found = find_all(text, TERM, F.expr(f"cast(array() as {SPANS})"), describe)
    return F.filter(found, lambda f: f["kind"].isNotNull())


def personal_data(docs: DataFrame, thresholds: Thresholds = Thresholds(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``key`` (of id and text) and ``spans`` of every row: protected entities and revealing terms by start."""
    rows = plain(docs, id=id_col, text=text_col).withColumn("key", F.xxhash64("id", "text"))
    found = store(rows.select("id", "key", protected_entities(F.col("text")).alias("found")), "protected-entities")
    revealing = revealing_terms(rows.select("key", "text"), found.select("found").filter(F.size("found") > 0), thresholds)
    added = rows.join(store(revealing, "revealing-terms"), "key").select(
        "key", term_spans(F.col("text"), F.col("removed"), F.col("generalised")).alias("added")).dropDuplicates(["key"])
    base = F.transform("found", lambda f: F.struct(f["start"].alias("start"), f["place"].alias("place"), f["end"].alias("end"), f["kind"].alias("kind")))
    nothing = F.expr(f"cast(array() as {SPANS})")
    return found.join(added, "key", "left").select("id", "key", F.sort_array(F.concat(F.coalesce(base, nothing), F.coalesce("added", nothing))).alias("spans"))


def sanitise(docs: DataFrame, thresholds: Thresholds = Thresholds(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with protected entities and hints generalised to their kind, and revealing terms taken out."""
    marked = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.when(s["kind"] == "term", "").when(s["kind"] == "hint", "[word]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))).alias("mark")))
    spans = personal_data(docs, thresholds, id_col, text_col).filter(F.size("spans") > 0).dropDuplicates(["key"]).select(
        F.col("key").alias("__key"), marked.alias("__spans"))
    text = F.col(f"`{text_col}`")
    rows = docs.withColumn("__key", F.xxhash64(F.col(f"`{id_col}`"), text)).join(spans, "__key", "left")
    return rows.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(replace_spans(text, F.col("__spans")))).select(*[f"`{c}`" for c in docs.columns])


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and revealing terms in all documents."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return personal_data(read_documents(spark, root)).select(
        F.col("id").alias("doc_id"), *map(count, PATTERNS), F.sha2(_listing(base), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans"))
