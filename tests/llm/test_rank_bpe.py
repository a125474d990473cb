"""Byte-level BPE against the tiktoken library, and odd rows."""

import os

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from tidewater.llm import rank_bpe

TEXTS = ["Hello,  world\n\n it's 12345 é漢字🙂", "a" * 5000, " \t x", "x = foo(bar);  # " * 300, "", None, "hello", "hello"]


@pytest.fixture(scope="module")
def library():
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], rank_bpe.RANK_FILE))
    return tiktoken.Encoding("plain", pat_str=rank_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("remembered,together", [(400_000, 3_000_000), (3, 10)])
def test_round_trip_equals_the_library(spark, library, remembered, together):
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(TEXTS)], "doc_id long, text string, token_ids int")
    ranks = rank_bpe.read_ranks()
    encoded = rank_bpe.encode(docs, ranks, remembered=remembered, together=together)
    assert {row.doc_id: row.token_ids for row in encoded.collect()} == {i: library.encode_ordinary(text or "") for i, text in enumerate(TEXTS)}
    decoded = {row.doc_id: bytes(row.content).decode() for row in rank_bpe.decode(encoded, ranks).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(TEXTS)}


def test_empty_table(spark):
    assert rank_bpe.encode(spark.createDataFrame([], "doc_id long, text string"), rank_bpe.read_ranks()).count() == 0
