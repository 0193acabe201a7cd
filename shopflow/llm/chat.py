"""Chat training examples by prefix-target expansion.

Every assistant turn becomes one example: all turns before it are the context
and only its own text is trainable. The examples of a conversation share their
context, so it is stored once: each turn is one segment of the conversation's
stream, and an example names its context as the stream's first
``context_chars`` code points. Output therefore grows with the input and not
with the square of a conversation's length; ``render_examples`` writes whole
examples out where a trainer wants them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.expressions import code_points, plain

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def escape(text: Column) -> Column:
    """Write ``<|`` inside texts so that no control string can be read there."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def _header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))


def expand_targets(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn; rows with ``example`` set are training examples.

    Columns: conv_id, position (from 1), segment (the turn as formatted), context_chars
    (length of the stream before it), example (number of the assistant turn, else null),
    loss_start and loss_chars (the trainable part of the segment, from 0; length 0 if none).

    Turns are ordered by turn, null first; ties by role and text. Null roles and texts are
    empty. Repeated rows stay separate turns.
    """
    rows = plain(turns, conv_id=conv_col, turn=turn_col, role=role_col, text=text_col).withColumns({
        "role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit("")),
    })
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    target = F.col("role") == "assistant"
    return (
        rows.withColumn("segment", F.concat(_header(F.col("role")), escape(F.col("text")), F.lit(TURN_END + "\n")))
        .select(
            "conv_id",
            F.row_number().over(order).alias("position"),
            "segment",
            (F.sum(code_points(F.col("segment"))).over(so_far) - code_points(F.col("segment"))).alias("context_chars"),
            F.when(target, F.sum(target.cast("int")).over(so_far)).alias("example"),
            code_points(_header(F.col("role"))).alias("loss_start"),
            F.when(target, code_points(escape(F.col("text")))).otherwise(0).alias("loss_chars"),
        )
    )


def _conversations(segments: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order and the stream that they make."""
    turn = F.struct("position", "segment", "context_chars", "example", "loss_start", "loss_chars")
    return segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).withColumn(
        "stream", F.array_join(F.transform("turns", lambda t: t.segment), ""))


def _examples(conversations: DataFrame, *kept: str) -> DataFrame:
    """A row for each assistant turn with all text up to its end, and where its reply lies.

    Examples are cut from the stream one by one, so the repeated contexts of a long
    conversation never stand in memory together. Without assistant turns, one row has nulls.
    """
    targets = F.transform(F.filter("turns", lambda t: t.example.isNotNull()), lambda t: F.struct(
        t.example.alias("example"), t.context_chars.cast("int").alias("context_chars"),
        (t.context_chars + t.loss_start).cast("int").alias("loss_start"), t.loss_chars.cast("int").alias("loss_chars"),
        (t.context_chars + F.length(t.segment)).cast("int").alias("chars"),
    ))
    rows = conversations.select("conv_id", "stream", *kept, F.explode_outer(targets).alias("target"))
    return rows.select("conv_id", *kept, "target.*", F.col("stream").substr(F.lit(1), F.col("target.chars")).alias("text"))


def _reply() -> Column:
    return F.col("text").substr(F.col("loss_start") + 1, F.col("loss_chars"))


def render_examples(segments: DataFrame) -> DataFrame:
    """Whole examples: conv_id, example, context, header and reply as text.

    Contexts repeat in every later example of the conversation, so written output grows with
    the square of a conversation's length.
    """
    return _examples(_conversations(segments)).filter("example is not null").select(
        "conv_id", "example",
        F.col("text").substr(F.lit(1), F.col("context_chars")).alias("context"),
        F.col("text").substr(F.col("context_chars") + 1, F.col("loss_start") - F.col("context_chars")).alias("header"),
        _reply().alias("reply"),
    )


def _read_turn(segment: Column) -> Column:
    """Role, text and a line feed after each, parsed from a formatted turn."""
    inner = segment.substr(F.lit(len(TURN_START) + 1), F.length(segment) - len(TURN_START + TURN_END) - 1)
    role = F.substring_index(inner, "\n", 1)
    text = inner.substr(F.length(role) + 2, F.length(inner))
    return F.concat(unescape(F.replace(role, F.lit("&#10;"), F.lit("\n"))), F.lit("\n"), unescape(text), F.lit("\n"))


def read_back(segments: DataFrame) -> DataFrame:
    """Digests of each conversation's turns, and of the trainable text of its expanded examples."""
    conversations = _conversations(segments).withColumns({
        "n_turns": F.size("turns").cast("long"),
        "turns_sha256": F.sha2(F.array_join(F.transform("turns", lambda t: _read_turn(t.segment)), ""), 256),
        "formatted_chars": code_points(F.col("stream")),
    })
    facts = "n_turns", "turns_sha256", "formatted_chars"
    replies = _examples(conversations, *facts).select("conv_id", *facts, "example", unescape(_reply()).alias("reply"))
    return replies.groupBy("conv_id").agg(
        *[F.first(name).alias(name) for name in facts],
        F.sort_array(F.collect_list(F.struct("example", F.coalesce("reply", F.lit("")).alias("reply")))).alias("replies"),
    ).withColumn("loss", F.array_join(F.transform("replies", lambda r: r.reply), "")).select(
        "conv_id", "n_turns", "turns_sha256", code_points(F.col("loss")).alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def read_conversations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/conversations.parquet")
