"""Fingerprints of equal, edited, blank and repeated texts, and groups of near copies."""

import random

from tidewater.llm.spot_signatures import compare, likeness, near_copies, signatures
from tidewater.llm.texts import word_hashes


def test_likeness_follows_the_share_of_common_text(spark):
    rng = random.Random(1)
    word = lambda: rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.3 else "".join(rng.choices("abcdef", k=5))
    one, other = ([word() for _ in range(400)] for _ in range(2))
    rows = [(1, " ".join(one), " ".join(one[:300] + other[:100])), (2, "", None), (3, " ", "x"), (4, "Same Words", "same words"), (4, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    got = {(r.doc_id, r.fingerprint): r.near_other for r in compare(docs, ("other",)).collect()}
    assert 0.5 < next(near for (i, _), near in got.items() if i == 1) < 0.75
    assert got[2, ""] == 1 and got[3, ""] == 0 and got[4, ""] == 0 and len(got) == 5
    assert compare(docs.limit(0), ("other",)).count() == 0


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", "one", "one"]
    for _ in range(8):
        base = [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else str(rng.randrange(10**6)) for _ in range(rng.randint(50, 300))]
        for changes in range(8):
            copy = list(base)
            for _ in range(changes * len(base) // 100):
                copy[rng.randrange(len(copy))] = str(rng.randrange(10**6))
            texts.append(" ".join(copy))
    sets = [signatures(words) for words in word_hashes([(text or "").encode() for text in texts])]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i]) and likeness(sets[i], sets[j]) >= 0.8:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == dict(enumerate(group))
