"""Secret scans with an incremental ledger of scanned contents.

Every version of every document is addressed by the SHA-256 of its text. The
ledger remembers which rules, in which version, have read which content. A run
scans only pairs of content and rule that are not in it, one copy of each text
however many documents hold it, and joins the findings back to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.expressions import let, plain, read_documents
from shopflow.llm.spans import find_all, replace_spans
from shopflow.sources.landing import new_workspace

FINDINGS = "array<struct<start:int,end:int,place:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if group ``value`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    value: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key up to its END line. Without one, the header lines and base64 text that follow;
# short base64 text counts only at the end of a line. Line breaks may be written as \n.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])++(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{20,}+|[A-Za-z0-9+/=]++(?=[ \t]*+(?:[\r\n\\]|$))))*+)"
)

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
)


def _find(text: Column, rule: Rule, place: int) -> Column:
    """Matches of one rule in order, from left to right without overlap; positions in code points."""

    def describe(match: Column, before: Column, after: Column, start: Column, end: Column) -> Column:
        value = F.length(F.regexp_extract(match, rule.pattern, rule.value)) if rule.value else end - start
        return F.struct(start.alias("start"), end.alias("end"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), value.alias("chars"))

    nothing = F.expr("cast(array() as array<struct<start:int,end:int,place:int,kind:string,chars:int>>)")
    counted = F.filter(find_all(text, rule.pattern, nothing, describe), lambda f: f["chars"] >= rule.min_chars)
    return F.transform(counted, lambda f: f.dropFields("chars"))


def content_address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows: content, rules that have read it, findings. Empty if there is none yet."""
    schema = f"content binary, rules array<string>, findings {FINDINGS}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                  id_col: str = "doc_id", text_col: str = "text") -> None:
    """Scan what no rule version in the ledger has read yet and append it.

    Null texts are empty, rows with a null id are scanned like any other, and equal texts are
    read once. A run that stops before its append is repeated in full; one that stops after it
    finds nothing new.
    """
    spark = versions.sparkSession
    docs = plain(versions, id=id_col, text=text_col).withColumn("content", content_address(F.col("text")))
    known = read_ledger(spark, ledger).select("content", F.explode("rules").alias("rule")).groupBy("content").agg(F.collect_set("rule").alias("done"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    # One holder of each content; its text is then the only copy that moves and is read.
    pending = (
        docs.groupBy("content").agg(F.min("id").alias("id")).join(known, "content", "left")
        .withColumn("todo", F.array_except(wanted, F.coalesce("done", F.expr("cast(array() as array<string>)"))))
        .filter(F.size("todo") > 0).select("id", "content", "todo")
    )
    nothing = F.expr(f"cast(array() as {FINDINGS})")
    found = [F.when(F.array_contains("todo", r.key), _find(F.coalesce("text", F.lit("")), r, i)).otherwise(nothing) for i, r in enumerate(rules)]
    held = pending.select(F.col("id").alias("holder"), F.col("content").alias("wanted"), "todo").hint("shuffle_hash")
    scanned = docs.join(held, F.col("id").eqNullSafe(F.col("holder")) & (F.col("content") == F.col("wanted")))
    scanned.select("content", F.col("todo").alias("rules"), F.sort_array(F.concat(*found)).alias("findings")).write.mode("append").parquet(ledger)


def with_findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                  column: str = "findings") -> DataFrame:
    """The given rows with their findings by start in ``column``; an empty array if there are none.

    A column of that name in the input is replaced; all others stay.
    """
    current = {r.kind: r.key for r in rules}
    valid = reduce(lambda a, b: a | b, [F.array_contains("rules", k) & (F.col("f.kind") == kind) for kind, k in current.items()])
    found = (
        read_ledger(versions.sparkSession, ledger).filter(F.size("findings") > 0)
        .select(F.col("content").alias("__content"), "rules", F.explode("findings").alias("f")).filter(valid)
        .groupBy("__content").agg(F.sort_array(F.collect_set("f")).alias("__found"))
    )
    rows = versions.withColumn("__content", content_address(F.col(f"`{text_col}`"))).join(found, "__content", "left")
    return rows.withColumn(column, F.coalesce("__found", F.expr(f"cast(array() as {FINDINGS})"))).drop("__content", "__found")


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with every found span, or run of overlapping spans, replaced by ``mark``."""
    spans = F.transform(findings, lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), F.lit(mark).alias("mark")))
    return let(spans, lambda s: replace_spans(text, s, one_mark=True))


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every secret in their texts replaced and all their columns.

    Null texts stay null; repeated rows and rows with a null id are redacted like any other.
    """
    ledger = new_workspace(docs.sparkSession, "secret-ledger")
    update_ledger(docs, ledger, text_col=text_col)
    found = with_findings(docs, ledger, text_col=text_col, column="__secrets")
    return found.withColumn(text_col, redact(F.col(f"`{text_col}`"), F.col("__secrets"))).select(*[f"`{c}`" for c in docs.columns])


def _listing(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents, scanned through a new ledger."""
    docs = read_documents(spark, root)
    ledger = new_workspace(spark, "secret-ledger")
    update_ledger(docs, ledger)
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return with_findings(docs.select("doc_id", "text"), ledger).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listing(base), 256).alias("base_sha256"), _listing(F.col("findings")).alias("spans"),
    )
