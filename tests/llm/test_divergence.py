"""How sources differ, against a plain count of all terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickwise.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "lang string, source string, text string, term string, n int"


def plain_divergence(rows, least, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, *_ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = set()
    for lang, found in documents.items():
        kept = [t for t in found if found[t] >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return [1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept]

        own = {s: shares(c) for (la, s), c in counts.items() if la == lang}
        overall = shares(sum((c for (la, _), c in counts.items() if la == lang), Counter()))
        for source, p in own.items():
            pairs = sorted((-sum(abs(a - b) for a, b in zip(p, own[o], strict=True)), o.encode()) for o in own if o != source)
            terms = sorted((q - a, t.encode()) for t, a, q in zip(kept, p, overall, strict=True) if counts[lang, source][t] and a > q)
            for part, ranked in (("pair", pairs), ("term", terms[:top])):
                result |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(ranked)}
    return result


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = np.array([f"{a}{b}" for a in "aBcdÉ漢" for b in "uvwxyz"] + ["x-y", "d'or", "3rd", "é–è"])
    made = []
    for k in range(400):
        lang, source = [("en", "hot"), ("en", f"s{k % 5}"), ("fr", None), (None, "hot")][k % 4]
        weights = np.arange(1, len(words) + 1) ** (1.0 + k % 5 / 4)
        made.append((lang, source, " ".join(rng.choice(words, 20, p=weights / weights.sum())), "clash", 1))
    made += [("en", "empty", None, None, None), ("en", "", "", "t", 2), ("de", "rare", "one two", "t", 3), ("de", "other", None, "t", 3),
             ("es", "long", "uno " * 50_000 + "x" * 100_000, "t", 3)]
    return [*made, made[0], made[0]]


@pytest.mark.parametrize("bits", [64, 3])  # with three bits most terms share a digest
def test_divergence_equals_plain_counts(spark, rows, bits):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = source_divergence(docs, least_documents=12, top_terms=6, digest_bits=bits).collect()
    want = plain_divergence(rows, 12, 6)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_empty_table(spark, rows):
    assert source_divergence(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0
