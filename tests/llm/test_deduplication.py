import numpy as np
import pytest

from shopflow.llm import factors, neardup, suffixes


def test_suffix_ranks_equal_sorted_suffixes():
    rng = np.random.default_rng(0)
    for n in range(60):
        symbols = rng.integers(1, 3, n)
        expected = sorted(range(n), key=lambda i: symbols[i:].tolist())
        assert np.argsort(suffixes.suffix_ranks(symbols)).tolist() == expected


def test_greedy_factors_equal_a_plain_parse():
    # Made up: short blocks over few different windows, so that references part and meet again.
    rng = np.random.default_rng(7)
    for _ in range(200):
        counts, document = rng.integers(0, 9, 12), rng.permutation(12)
        blocks = [rng.integers(0, 6, n).tolist() for n in counts]
        expected = []
        for block, mine in enumerate(blocks):
            at = 0
            while at < len(mine):
                held = [(document[o], i, o) for o, other in enumerate(blocks) for i, w in enumerate(other) if w == mine[at]]
                owner, i, other = min(held)
                n = 0
                while owner < document[block] and at + n < len(mine) and blocks[other][i + n:i + n + 1] == [mine[at + n]]:
                    n += 1
                expected += [(block, at, at + n - 1 + factors.WINDOW)] if n else []
                at += max(n, 1)
        hashes = np.array([w for block in blocks for w in block], np.uint64)
        assert sorted(zip(*[c.tolist() for c in factors.greedy_factors(hashes, counts, document)])) == expected


def test_short_near_copies_at_the_limit_are_linked(spark):
    # Made up: pairs that share 4 of 5, 8 of 10 or 12 of 15 shingles.
    rng, rows = np.random.default_rng(0), []
    for i in range(900):
        n, first, second = [(8, slice(7), slice(8)), (13, slice(12), slice(1, 13)), (18, slice(15), slice(18))][i % 3]
        words = [str(w) for w in rng.integers(0, 1 << 40, n)]
        rows += [(2 * i, words[first]), (2 * i + 1, words[second])]
    sets = [{tuple(words[at:at + 4]) for at in range(len(words) - 3)} for _, words in rows]
    assert all(100 * len(a & b) == 80 * len(a | b) for a, b in zip(sets[::2], sets[1::2]))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, size=4).collect()}
    assert found == {i: i - i % 2 for i, _ in rows}
