"""Near words and usual spellings, against a comparison of all words."""

from collections import Counter

import numpy as np
import pytest

from tickwise.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def some_words(n, seed):
    rng = np.random.default_rng(seed)
    return sorted({"".join(rng.choice(list("abé"), rng.integers(5, 9))) for _ in range(n)})


def test_bit_sets_find_all_near_pairs():
    words = some_words(300, 1)
    want = {(a, b) for a in words for b in words if one_apart(a, b)}
    got = []
    for short in range(4, 10):
        part = np.array([w for w in words if len(w) in (short, short + 1)])
        if len(part):
            for half in ("first", "last"):
                one, other = spelling.near_pairs(part, short, half)
                got += zip(part[one].tolist(), part[other].tolist(), strict=True)
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize(("cell", "block"), [(4096, 16_384), (50, 20)])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, cell, block):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = np.random.default_rng(2)
    counts = Counter({w: int(n) for w, n in zip(some_words(250, 3), 1 + rng.pareto(0.7, 250) * 2, strict=False)})
    spoken = [w.upper() if k % 7 == 0 and w.isascii() else w for w, n in counts.items() for k in range(min(n, 300))]
    counts = Counter({w: min(n, 300) for w, n in counts.items() if n >= 3})
    rng.shuffle(spoken)
    texts = [", ".join(spoken[k::20]) for k in range(20)] + [None, "", " \n", "abcd abcd abcd abcd", "z" * 50_000]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    near = {w: sorted((o for o in counts if one_apart(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] if o and counts[o[0]] >= 2 * counts[w] else None for w, o in near.items()}
    want = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    got = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(r.root not in (r.word, r.form) for r in got)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b c",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
