"""Language identification: held-out accuracy, and rows without anything to go by."""

import os

from pyspark.sql import functions as F

from tidewater.llm import language


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = language.document_languages(spark, data_dir)
    assert found.count() == docs.count()
    marks = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = marks.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).head()[0]
    assert right > 0.97, right
    assert found.where("score < 0 or score > 1").isEmpty()


def test_texts_without_letters_and_tables_without_labels(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 %% _ 7 ½ ² ①", "en"), (4, "the cat", None), (4, "the cat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit(5))
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs.where("doc_id = 4"))).collect()} == {"und"}
    labelled = spark.createDataFrame([("the cat and the dog " * 3, "en"), ("der Hund und die Katze", "de")] * 30, "text string, lang string")
    got = [(r.doc_id, r.lang_pred) for r in language.identify(docs, language.fit(labelled)).collect()]
    assert sorted(got) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert language.identify(docs.limit(0), language.fit(labelled)).count() == 0
