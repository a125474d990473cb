"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from tidewater.llm import near_dedup
from tidewater.llm.components import components


def plain_groups(texts, words, percent):
    sets = {}
    for i, text in texts:
        tokens = (text or "").encode().lower().split()
        n = max(1, len(tokens) - words + 1) if tokens else 0
        sets[i] = {tuple(tokens[k : k + words]) for k in range(n)}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in sets)


def made_up_texts():
    """Random words: bases, copies with more and more changes, exact copies and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \t", "One", "one", "one two", "ONE TWO", "one two three", "x " * 3000]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 300))]
        for changes in range(12):
            copy = list(base)
            for _ in range(changes * len(base) // 100):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * 3
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("words,percent,block", [(3, 85, 1_000_000), (5, 80, 2_000)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, n_shingles int")
    got = sorted(map(tuple, near_dedup.near_duplicates(docs, words, percent).collect()))
    assert got == plain_groups(texts, words, percent)


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(203, 202), (202, 205), (205, 203)]
    links += [(7, 7), (300, 300), (203, 202), (None, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, **{i: 202 for i in (202, 203, 205)}}
