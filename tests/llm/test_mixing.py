"""Raking meets the targets, and the draw follows the weights."""

from pyspark.sql import functions as F

from tidewater.llm import mixing


def test_weighted_shares_meet_all_targets(spark, data_dir):
    docs = mixing.mixed_documents(spark, data_dir)
    total = docs.agg(F.sum(F.col("tokens") * F.col("weight"))).head()[0]
    for name, shares in mixing.TARGETS.items():
        value = F.when(F.col(name).isin(list(shares)), F.col(name)).otherwise("*")
        got = {r.value: r.share / total for r in docs.groupBy(value.alias("value")).agg(F.sum(F.col("tokens") * F.col("weight")).alias("share")).collect()}
        present = sum(shares[v] for v in got)
        assert all(abs(got[v] - shares[v] / present) < 1e-6 for v in got), (name, got)
    kept = docs.agg(F.sum(F.col("sampled").cast("int")), F.sum("probability"), F.count("*")).head()
    assert abs(kept[0] - kept[1]) < 4 * kept[2] ** 0.5


def test_nulls_unknown_values_and_empty_tables(spark):
    rows = [(1, None, 5, "x"), (2, "a", 5, "x"), (2, "a", 5, "x"), (3, "b", 10, "x"), (None, "b", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long, weight string")
    got = mixing.mix(docs, {"source": {"a": 0.8, "missing": 0.1, "*": 0.1}})
    assert got.count() == 5 and got.where("weight is null or sampled is null").isEmpty()
    assert {r.source: round(r.probability, 6) for r in got.where("source = 'a'").collect()} == {"a": 1.0}
    assert mixing.mix(docs.limit(0), {"source": {"a": 1.0}}).count() == 0
    assert mixing.topic(F.lit(None).cast("string")) is not None


def test_one_rare_value_leaves_the_sample_of_the_others(spark):
    targets = {"lang": {"en": 0.7, "de": 0.25, "*": 0.05}}
    rows = [(i, "en" if i % 2 else "de", 100) for i in range(2000)]
    schema = "doc_id long, lang string, tokens long"
    sample = lambda rows: {r.doc_id: r.repeats for r in mixing.mix(spark.createDataFrame(rows, schema), targets).where("sampled").collect()}
    before, after = sample(rows), sample([*rows, (2000, None, 100)])
    # The rare document fills its own 5 % by repeats; the others give up that much and no more.
    assert abs(after.pop(2000) - 0.05 * 2001) <= 1
    assert set(after) <= set(before) and len(after) > 0.93 * len(before)
    assert abs(sum(before.values()) - 2000) < 100 and abs(sum(after.values()) - 0.95 * 2001) < 100
