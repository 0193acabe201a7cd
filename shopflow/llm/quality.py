"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0). How far each rule can be trusted is not set by hand:
expectation-maximisation over the counts of all vote patterns estimates how
often good and bad documents draw each rule's bad vote, and gives every pattern
the probability that a document with it is good. One odd property therefore
does not reject a document unless the corpus shows that it goes with others.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.expressions import SPACES, code_points, let, plain, read_documents, words

SYMBOLS = "#*$%&|<>"
PUNCTUATION = SYMBOLS + ".,;:!?'\"()[]{}/\\@^_`~+=-"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
INITIAL_TRUST = 0.9  # first guess that a document with a bad vote is bad, or one without is good


def _repeated_word_count(w: Column) -> Column:
    """Words covered by a window of three words that occurs at least twice in the text."""
    hashes = F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
    )

    def covered(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        starts = let(ranked, lambda r: F.sort_array(F.transform(
            F.filter(r, lambda x, i: F.coalesce(F.get(r, i + 1).h == x.h, F.lit(False))
                     | F.coalesce(F.when(i > 0, F.get(r, i - 1).h == x.h), F.lit(False))),
            lambda x: x["at"])))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda a, x: a + x))

    # Most texts repeat nothing; a hash set tells so without sorting.
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _repeated_line_count(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    return let(F.transform(lines, lambda x: F.xxhash64(x)), lambda h: F.size(h) - F.size(F.array_distinct(h)))


def text_statistics(text: Column) -> Column:
    """Counts of one whole text as a struct; null and blank texts have zeros."""
    text = F.coalesce(text, F.lit(""))
    counted = let(words(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_word_count(w).alias("r")))

    def among(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")

    return F.struct(
        counted.n.cast("long").alias("n_words"),
        code_points(F.translate(text, SPACES, "")).alias("word_chars"),
        among(SYMBOLS).alias("n_symbols"),
        _repeated_line_count(text).cast("long").alias("n_dup_lines"),
        counted.r.cast("long").alias("n_repeat_words"),
        among(CAPITALS).alias("n_capitals"),
        among("!?").alias("n_shouts"),
        among(PUNCTUATION).alias("n_punctuation"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
    )


def base_failed(s: Column) -> Column:
    """Too short to judge, or mostly repetition."""
    return (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEAT_PERCENT * s.n_words)


def _vote(value: Column, good_to: float, bad_from: float) -> Column:
    return F.when(value <= good_to, 1).when(value >= bad_from, -1).otherwise(0)


def votes(s: Column) -> Column:
    """One vote per rule, as an array."""
    n = F.greatest(s.n_words, F.lit(1))
    chars = F.greatest(s.word_chars, F.lit(1))
    return F.array(
        _vote(s.n_symbols / n, 0.02, 0.15),
        _vote(s.n_punctuation / chars, 0.05, 0.1),
        _vote(s.n_capitals / chars, 0.15, 0.4),
        _vote(s.n_shouts / n, 0.05, 0.3),
        _vote(s.n_repeat_words / n, 0.05, 0.25),
        _vote(s.n_dup_lines / s.n_lines, 0.1, 0.3),
        F.when(chars / n > 14, -1).when(chars / n < 10, 1).otherwise(0),
    )


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of "good": a constant, and per rule the evidence of its bad and of its good vote."""

    prior: float
    weights: list[tuple[float, float]]

    def probability(self, vote_array: Column) -> Column:
        """The posterior probability that a document with these votes is good."""
        odds = F.lit(self.prior)
        for i, (bad, good) in enumerate(self.weights):
            vote = F.get(vote_array, F.lit(i))
            odds += F.when(vote < 0, bad).when(vote > 0, good).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def of(self, pattern: tuple[int, ...]) -> float:
        odds = self.prior + sum(w[vote > 0] for w, vote in zip(self.weights, pattern) if vote)
        return 1 / (1 + exp(-odds))


def fit_rules(vote_counts: dict[tuple[int, ...], int], rounds: int = 50) -> QualityModel:
    """Expectation-maximisation over counts of vote patterns (at most 3 ** rules of them).

    Abstaining is no evidence. A first guess sets where the search starts; after that only the
    votes count. What keeps the classes from changing their meaning is that a bad vote never
    speaks for a document, nor a good one against it: a rule that would is ignored. Without
    documents, every posterior is one half.
    """
    rules = len(next(iter(vote_counts), ()))
    good = {p: 1 - INITIAL_TRUST if -1 in p else INITIAL_TRUST for p in vote_counts}
    model = QualityModel(0.0, [])
    for _ in range(rounds if vote_counts else 0):
        mass = sum(n * good[p] for p, n in vote_counts.items())
        weights = []
        for rule in range(rules):
            # Documents by class and vote, one added to each so that no vote is proof.
            seen = {(c, v): 1 + sum(n * (good[p] if c else 1 - good[p]) for p, n in vote_counts.items() if p[rule] == v)
                    for c in (0, 1) for v in (-1, 1)}
            share = {c: seen[c, -1] / (seen[c, -1] + seen[c, 1]) for c in (0, 1)}
            weights.append((min(log(share[1] / share[0]), 0.0), max(log((1 - share[1]) / (1 - share[0])), 0.0)))
        model = QualityModel(log((mass + 1) / (sum(vote_counts.values()) - mass + 1)), weights)
        good = {p: model.of(p) for p in vote_counts}
    return model


def learn(statistics: DataFrame, column: str = "stats") -> QualityModel:
    """Fit the rules' weights to a frame with a column of text statistics."""
    judged = statistics.filter(~base_failed(F.col(column)))
    rows = judged.groupBy(votes(F.col(column)).alias("votes")).count().collect()
    return fit_rules({tuple(r.votes): r["count"] for r in rows})


def judge(statistics: DataFrame, model: QualityModel, threshold: float = 0.5, column: str = "stats") -> DataFrame:
    """Add ``base_failed``, ``good_probability`` and ``kept``."""
    s = F.col(column)
    return statistics.withColumns({
        "base_failed": base_failed(s), "good_probability": model.probability(votes(s)),
    }).withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents judged good, with their own columns. Texts are read twice and never shuffled."""
    statistics = docs.select(F.struct("*").alias("row"), text_statistics(F.col(f"`{text_col}`")).alias("stats"))
    return judge(statistics, learn(statistics)).filter("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = plain(read_documents(spark, root), doc_id="doc_id", text="text")
    statistics = docs.select("doc_id", text_statistics(F.col("text")).alias("stats")).checkpoint()
    return judge(statistics, learn(statistics)).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        "base_failed", "kept", "good_probability",
    )
