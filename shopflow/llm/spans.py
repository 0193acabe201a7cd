"""Matches of a pattern with their positions, and replacement of spans, as column expressions.

Positions count code points. Work on a text is done in blocks of matches, so that
texts with many thousands of them take time in proportion to their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.llm.expressions import let

EDGE, STAND_IN = "\x01", "\x02"  # marks the ends of matches; texts that hold it are read with another control character
BLOCK = 64  # matches handled together


def running_totals(values: Column, first: Column) -> Column:
    """``first`` and then the total after each value."""
    return F.aggregate(values, F.array(first), lambda totals, x: F.concat(totals, F.array(F.element_at(totals, -1) + x)))


def find_all(text: Column, pattern: str, empty: Column, describe: Callable[[Column, Column, Column, Column, Column], Column]) -> Column:
    """An array with ``describe(match, before, after, start, end)`` of each match, from left to right without overlap.

    ``before`` and ``after`` are the texts up to the neighbouring matches. ``empty`` is the result without matches.
    """
    marked = F.regexp_replace(F.translate(text, EDGE, STAND_IN), F.lit(pattern), F.lit(f"{EDGE}$0{EDGE}"))

    def in_block(block: Column, start: Column) -> Column:
        # Pieces alternate: text between matches, then a match.
        places = F.sequence(F.lit(1), F.size(block) - 2, F.lit(2))
        return let(running_totals(F.transform(block, lambda piece: F.length(piece)), start), lambda at: F.transform(places, lambda j: describe(
            F.get(block, j), F.get(block, j - 1), F.get(block, j + 1), F.get(at, j), F.get(at, j + 1))))

    def read(pieces: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 3) / (2 * BLOCK)).cast("int"))
        blocks = F.transform(numbers, lambda i: F.slice(pieces, i * (2 * BLOCK) + 1, F.lit(2 * BLOCK + 1)))

        def length(block: Column) -> Column:  # a block's last piece is the next one's first
            return F.aggregate(F.slice(block, F.lit(1), F.size(block) - 1), F.lit(0), lambda n, piece: n + F.length(piece))

        return let(blocks, lambda b: let(running_totals(F.transform(b, length), F.lit(0)), lambda starts: F.flatten(
            F.zip_with(b, F.slice(starts, F.lit(1), F.size(b)), in_block))))

    return let(marked, lambda m: F.when(F.contains(m, F.lit(EDGE)), read(F.split(m, EDGE))).otherwise(empty))


def replace_spans(text: Column, spans: Column, one_mark: bool = False) -> Column:
    """The text with each span (``start``, ``end``, ``mark``) replaced by its mark.

    Spans come by start; where several overlap, nothing between them is kept and their marks follow
    each other, or with ``one_mark`` only the first one's stands.
    """

    def in_block(block: Column, start: Column, reach: Column) -> Column:
        # Only the part of the text that the block covers is searched for its spans.
        part = F.substring(text, start + 1, reach - start)

        def step(state: Column, span: Column) -> Column:
            mark = F.when(span["start"] >= state["at"], span["mark"]).otherwise("") if one_mark else span["mark"]
            between = F.substring(state["part"], state["at"] - start + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            return F.struct(state["part"].alias("part"), F.greatest(state["at"], span["end"]).alias("at"),
                            F.concat(state["out"], F.array(between, mark)).alias("out"))

        first = F.struct(part.alias("part"), start.alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
        return F.aggregate(block, first, step, lambda state: F.array_join(state["out"], ""))

    def write(blocks: Column) -> Column:
        # Where each block begins: after the furthest end of those before it.
        ends = F.transform(blocks, lambda b: F.array_max(F.transform(b, lambda s: s["end"])))
        reached = F.aggregate(ends, F.array(F.lit(0)), lambda at, end: F.concat(at, F.array(F.greatest(F.element_at(at, -1), end))))
        return let(reached, lambda at: F.concat(
            F.array_join(F.transform(blocks, lambda b, i: in_block(b, F.get(at, i), F.get(at, i + 1))), ""),
            F.substring(text, F.element_at(at, -1) + 1, F.length(text)),
        ))

    numbers = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / BLOCK).cast("int"))
    cut = F.transform(numbers, lambda i: F.slice(spans, i * BLOCK + 1, F.lit(BLOCK)))
    return F.when(F.size(spans) > 0, let(cut, write)).otherwise(text)
