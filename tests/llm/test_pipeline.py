"""The corpus pipeline end to end, and the tokenizer against the reference library."""

import base64
import hashlib
import os

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import rank_bpe


def test_every_stage_works_on_what_the_one_before_kept(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
        docs = corpus_pipeline.stored(docs, "pipeline-test")
        counts.append(docs.count())
        assert name == "tokens" or docs.columns == list(corpus_pipeline.COLUMNS)
    assert counts[0] >= counts[1] > 0.97 * counts[0] and counts[1] > counts[2] == counts[3] > counts[4] == counts[5] > 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, data_dir):
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(40))
    ids_and_texts = [
        (1, text(1)), (1, text(1)), (2, text(1)), (3, text(3)), (3, text(4)), (None, text(5)), (None, text(5)), (None, text(6)), (None, text(3)),
        (7, ""), (7, ""), (8, ""), (8, None), (None, None), (None, None),
    ]
    rows = [(i, text, "en", "src0", 1, 1) for i, text in ids_and_texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, repeats long")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, data_dir).collect()]
    want = [(1, text(1)), (3, text(3)), (3, text(4)), (None, text(5)), (None, text(6)), (7, ""), (8, ""), (8, None), (None, None)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_redacted_contacts_keep_their_share_and_push_out_no_others(spark, data_dir):
    # Made-up addresses and numbers.
    contacts = ["write to jo.doe@example.com soon", "call +1 (555) 010-4477 today"]
    rows = [(i, contacts[i % 2] if i < 10 else "nothing but plain prose here", "en", "src0", 30, 1) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, repeats long")
    mixed = corpus_pipeline.mix_to_targets(spark, corpus_pipeline.redact_private_data(spark, docs, data_dir), data_dir)
    encoded = corpus_pipeline.encode_texts(spark, mixed, data_dir)
    repeats = {r.doc_id: r.repeats for r in encoded.select("doc_id", "repeats").collect()}
    assert mixed.where(F.col("text").contains("@") | F.col("text").contains("555")).isEmpty()
    assert 30 <= sum(repeats.get(i, 0) for i in range(10)) <= 50 and len(repeats) > 900


def test_token_ids_equal_the_library(spark, tmp_path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_bpe.read_ranks().splitlines())}
    library = tiktoken.Encoding("test", pat_str=rank_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "a  b \n\n c", "<|endoftext|> it's 2024!", "é😀漢字 \x85 x" * 9, "ab" * 9000, "The quick brown fox " * 99, "x" * 5000 + " \t y", "####=====####" * 40]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in rank_bpe.document_tokens(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
