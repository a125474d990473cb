"""Language-model scores against plain counting."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import ngram_scores


def test_packing_is_exact():
    for n in (1, 2, 5000):
        hashes = np.unique(np.random.default_rng(n).integers(0, 2**56, n, dtype=np.uint64))
        assert (ngram_scores.unpacked(ngram_scores.packed(hashes)) == hashes).all()


@pytest.mark.parametrize("block_ids", [3, 4096])
def test_scores_equal_plain_counting(spark, monkeypatch, block_ids):
    monkeypatch.setattr(ngram_scores, "BLOCK_IDS", block_ids)
    texts = ["the cat sat on the mat", "The dog sat on the cat", None, "", "the cat", "a dog and a cat and a dog", "new words here"] * 4
    rows = [(i, text, i % 7 != 6, i % 7 == 1, 0) for i, text in enumerate(texts)] + [(0, texts[0], True, False, 0)]
    tokens = lambda text: (text or "").lower().split() + ["\n"]
    words, pairs = Counter(), Counter()
    for _, text, learned, *_ in rows:
        if learned:
            words.update(tokens(text))
            pairs.update(zip(["\n", *tokens(text)], tokens(text)))
    kept = {}
    fit = ngram_scores.mixture_weights
    monkeypatch.setattr(ngram_scores, "mixture_weights", lambda cells, types: kept.setdefault("weights", fit(cells, types)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean, aside boolean, block int")
    got = sorted(map(tuple, ngram_scores.score(docs).collect()))
    n, v, weights = words.total(), len(words), kept["weights"]
    assert np.allclose(weights.sum(1), 1)
    for (doc_id, n_tokens, n_known, base, score, total), (_, text, *_) in zip(got, sorted(rows, key=lambda r: r[0])):
        own = tokens(text)
        assert (n_tokens, n_known, total) == (len(own), sum(w in words for w in own), n)
        assert math.isclose(base, sum(math.log10((words[w] + 1) / (n + v + 1)) for w in own))
        want = 0
        for before, word in zip(["\n", *own], own):
            a, b, c = weights[int(ngram_scores.frequency_bucket(np.array([words[before]]))[0])]
            want += math.log10(a * pairs[before, word] / max(words[before], 1) + b * words[word] / n + c / (v + 1))
        assert math.isclose(score, want), (doc_id, score, want)


def test_model_beats_single_words_on_unseen_texts_and_empty_tables_work(spark, data_dir):
    scores = ngram_scores.document_scores(spark, data_dir)
    row = scores.where("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).head()
    assert row.score > row.base
    assert scores.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    empty = spark.createDataFrame([], "doc_id long, text string, learned boolean, aside boolean")
    assert ngram_scores.score(empty).count() == 0
