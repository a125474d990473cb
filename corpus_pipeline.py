"""From raw documents to token ids: language, copies, personal data, mixture, tokens.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents for the next one. ``run``
writes what a stage returns as Parquet in the shared folder and hands the next stage what it reads
there, so that a lost executor costs no finished stage. ``repeats`` says how often a document goes
into the training set; its text is stored and encoded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, mixing, near_dedup, private_data, rank_bpe
from tidewater.llm.texts import stored, table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars", "repeats")

# Documents whose language is less certain than this go.
LEAST_CERTAIN = 0.5


def with_long_texts(spark: SparkSession) -> None:
    """Rows that Spark hands to Python at once; its default of 10,000 suits numbers, not whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sets every document's language; those without a clear one go."""
    with_long_texts(spark)
    found = language.language_of(language.fit(docs))
    docs = docs.withColumn("found", found("text")).where(F.col("found.lang_pred") != language.UNKNOWN)
    docs = docs.where(F.col("found.score") >= LEAST_CERTAIN)
    return docs.withColumns({"lang": F.col("found.lang_pred"), "repeats": F.lit(1).cast("long")}).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, the one with the smallest id.

    Rows are told apart by a number of their own. So a row with a null id stays unless it is a copy,
    and rows of equal id and text become one, blank ones too. Other blank texts are no copies.
    """
    with_long_texts(spark)
    rows = stored(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_dedup.near_duplicates(rows, id_col="row_id").withColumnRenamed("doc_id", "row_id")
    ids = rows.select("row_id", "doc_id", F.xxhash64("text").alias("text_key"))
    blank = F.col("n_shingles") == 0
    group = [F.when(~blank, F.col("component_id")), F.when(blank, F.col("doc_id")), F.when(blank, F.col("text_key"))]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    kept = groups.join(ids, "row_id").groupBy(*group).agg(first.alias("first")).select("first.row_id")
    return rows.join(kept, "row_id", "left_semi").select(*COLUMNS)


def redact_private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return private_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics have their target shares, repeats counted."""
    text = F.col("text")
    rows = docs.withColumns({"topic": mixing.topic(text), "tokens": mixing.tokens(text)})
    return mixing.mix(rows, mixing.TARGETS).where("sampled").select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every document, and how often it counts.

    The coder remembers less than by default, since workers of earlier stages still hold memory.
    """
    with_long_texts(spark)
    return rank_bpe.encode(docs, rank_bpe.read_ranks(), keep=("repeats",), remembered=200_000, together=1_000_000)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", redact_private_data),
    ("mixture", mix_to_targets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the whole ``documents`` table."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
