import random
import re

from pyspark.sql import functions as F

from shopflow.llm import spans

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def entities(text):
    found = [(m.start(), place, m.end(), kind) for place, (kind, pattern) in enumerate(KINDS.items()) for m in re.finditer(pattern, text or "", re.ASCII) if passes(kind, m.group())]
    return sorted(found)


def made_up_texts():
    """No real data: random texts over the characters that the patterns are made of."""
    rng = random.Random(0)
    parts = ["a@b.c", "@", ".", "_", "+", "-", " ", "(", ")", "1", "22", "255", "256", "007", "x", "é", "🙂", "\n", "\x01", "4111 1111 1111 1111", "+1 (068) 555-2748", "10.0.0.1", "%"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)] + ["a@b.c_d@e.f a@b@c.d", "1.2.3.4.5.6.7.8", "0" * 60 + "1.1.1.1", "9" * 5000]


def test_spans_are_replaced_by_their_marks(spark):
    text = "é123456789" * 300
    rng = random.Random(1)
    starts = sorted(rng.sample(range(len(text)), 500))
    cut = [(s, min(s + rng.randint(1, 12), len(text)), f"[{i}]") for i, s in enumerate(starts)]
    expected, at = "", 0
    for start, end, mark in cut:
        expected += text[at:max(start, at)] + mark
        at = max(at, end)
    rows = spark.createDataFrame([(text, cut), (text, [])], "text string, spans array<struct<start:int,end:int,mark:string>>")
    assert [r[0] for r in rows.select(spans.replace_spans(F.col("text"), F.col("spans"))).collect()] == [expected + text[at:], text]
