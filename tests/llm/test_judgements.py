import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shopflow.llm import fingerprints, quality, secrets
from shopflow.sources.landing import new_workspace


def test_statistics_of_small_texts(spark):
    # Made up: three repeated words, a repeated line and symbols.
    rows = spark.createDataFrame([("a b c x a b c\nx# y\nx# y",), ("",), (None,)], "text string")
    full, *empty = [r.s for r in rows.select(quality.text_statistics(F.col("text")).alias("s")).collect()]
    assert (full.n_words, full.word_chars, full.n_symbols, full.n_dup_lines, full.n_repeat_words) == (11, 13, 2, 1, 6)
    assert all((s.n_words, s.word_chars, s.n_dup_lines, s.n_repeat_words) == (0, 0, 0, 0) for s in empty)


def test_rules_that_agree_outweigh_one_odd_vote():
    model = quality.fit_rules({(1, 1, 1): 800, (-1, -1, 1): 100, (1, 1, -1): 5})
    assert model.of((1, 1, 1)) > 0.9 and model.of((-1, -1, 1)) < 0.1
    assert quality.fit_rules({}).prior == 0


def test_estimated_trust_beats_rejecting_every_bad_vote():
    # Made up: 20,000 documents whose quality is known, and five rules that err and abstain at different rates.
    rng = np.random.default_rng(8)
    good = rng.random(20_000) < 0.8
    wrong, silent = np.array([0.02, 0.05, 0.1, 0.2, 0.3]), np.array([0.1, 0.3, 0.1, 0.5, 0.2])
    votes = np.where(good[:, None] ^ (rng.random((len(good), 5)) < wrong), 1, -1) * (rng.random((len(good), 5)) >= silent)
    patterns = [tuple(v) for v in votes.tolist()]
    model = quality.fit_rules(Counter(patterns[:10_000]))
    held_out = list(zip(patterns[10_000:], good[10_000:]))
    assert np.mean([(model.of(p) >= 0.5) == g for p, g in held_out]) > 0.97 > 0.8 > np.mean([(-1 not in p) == g for p, g in held_out])
    assert [bad for bad, _ in model.weights] == sorted(bad for bad, _ in model.weights)


def test_redaction_hides_whole_private_keys(spark):
    # Made up: no real keys, only text in their format.
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\n".join(["MIIEabcd+/" * 6] * 400 + ["Zm9v="])
    texts = {
        f"a\n{begin}\n{body}\n{end}\nb": "a\n[secret]\nb",
        f"a {begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}\n{end} b {begin}\n{body}\n{end}": "a [secret] b [secret]",
        f"a\n{begin}\n{body}\n\nand more text": "a\n[secret]\n\nand more text",
        f"a\n{begin}\r\nProc-Type: 4,ENCRYPTED\r\n\r\n{body}": "a\n[secret]",
        "{'key': '" + f"{begin}\n{body}\n{end}\n".replace("\n", "\\n") + "'}": "{'key': '[secret]\\n'}",
        f"{begin} opens a key - as a line": "[secret] opens a key - as a line",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in secrets.redact_secrets(rows).collect()} == dict(enumerate(texts.values()))


def test_secrets_equal_a_plain_scan(spark):
    # Made up: random runs of pieces from which assignments, keys and hexadecimal text can form, on rows that repeat or lack an id.
    pieces = ["token", "Secret", "api_key", "\"", " ", "=", ": ", "abcdefgh", "x1", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef", "é", "\n", "\x01", "\x02"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(pieces, rng.integers(0, 60))) for _ in range(300)] + ["".join(rng.choice(pieces, 40_000))]
    rows = [(i if i % 3 else None, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, findings long")
    rules = secrets.RULES[:3]

    def spans(text):
        found = [(m.start(), m.end(), place, rule.kind) for place, rule in enumerate(rules)
                 for m in re.finditer(rule.pattern, text) if len(m[rule.value]) >= rule.min_chars]
        return sorted(found)

    def hidden(text):
        out, at = [], 0
        for start, end, *_ in spans(text):
            out += [text[at:start], "[secret]"] if start >= at else []
            at = max(at, end)
        return "".join(out) + text[at:]

    ledger = new_workspace(spark, "test-ledger")
    secrets.update_ledger(docs, ledger, rules)
    found = secrets.with_findings(docs, ledger, rules, column="found").collect()
    assert len(found) == len(texts) + 20 and all([tuple(f) for f in r.found] == spans(r.text) for r in found)
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns and {r.findings: r.text for r in clean.collect()} == {i: hidden(t) for i, t in enumerate(texts)}


def test_copies_do_not_hide_what_an_edited_text_shares(spark):
    # Made up: texts over one vocabulary, 50 copies of the first, and the first with another ending.
    rng = np.random.default_rng(0)
    texts = [[f"w{w}" for w in rng.integers(0, 20_000, 90)] for _ in range(1000)]
    rows = [*texts, *[texts[0]] * 50, texts[0][:60] + texts[1][:30]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    prints = fingerprints.fingerprint_texts(docs, fingerprints.lexicon(docs)).filter(F.col("doc_id").isin(0, 1049, 1050))
    first, copy, edited = [r.text for r in prints.orderBy("doc_id").collect()]
    assert first == copy and spark.range(1).select(fingerprints.likeness(F.lit(first), F.lit(edited))).first()[0] > 0.3


def test_fingerprints_shuffle_little_more_than_the_texts(spark):
    # Made up: texts of words over one vocabulary, where a few words are in most texts.
    rng = np.random.default_rng(1)
    texts = [" ".join(f"{w * 2654435761 % 2**32:x}" for w in (5_000 * rng.random(300) ** 3).astype(int)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)

    def shuffled():
        stages = spark.sparkContext._jsc.sc().statusStore().stageList(None, False, False, spark.sparkContext._gateway.new_array(spark._jvm.double, 0), None)
        return sum(stages.apply(i).shuffleWriteBytes() for i in range(stages.size()))

    path = new_workspace(spark, "test-texts")
    docs.write.parquet(path)
    docs, before = spark.read.parquet(path), shuffled()
    fingerprints.fingerprint_texts(docs, fingerprints.lexicon(docs)).write.format("noop").mode("overwrite").save()
    assert shuffled() - before < 1.3 * sum(map(len, texts))
