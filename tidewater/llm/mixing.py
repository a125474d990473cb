"""Mixing a corpus to target shares of sources, languages and topics.

Target shares are known for each property by itself, not for their combinations. Iterative
proportional fitting ("raking") finds the weights that meet all of them at once and change the
corpus least. The sample has a stated size. A document is in it as often as its weight asks: with a
weight below one perhaps, with a larger one several times. A rare value that has to fill a large
share so repeats its own documents and doesn't push out the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import table

# All values of a property that the targets don't name share one target.
REST = "*"

# Marks by which a text's topic is told, in order; the first that it holds decides. Redacted texts
# have tags in place of their contacts.
TOPIC_MARKS = {
    "tables": (" | ",), "code": (' = "', "();", "{\n"), "contacts": ("@", "+1 (", "<EMAIL>", "<PHONE>"), "markup": ("###", "***")
}

# Shares of tokens in the mixture.
TARGETS = {
    "source": {"src0": 0.25, REST: 0.75},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.10, REST: 0.05},
    "topic": {"tables": 0.03, "code": 0.01, "contacts": 0.03, "markup": 0.02, REST: 0.91},
}
DRAWS = 1 << 52


def topic(text: Column) -> Column:
    """The topic whose marks the whole text holds; ``prose`` for all others, null texts too."""
    found = F.lit("prose")
    for name, marks in reversed(TOPIC_MARKS.items()):
        has = F.lit(False)
        for mark in marks:
            has = has | text.contains(mark)
        found = F.when(has, name).otherwise(found)
    return found


def tokens(text: Column) -> Column:
    """About how many tokens a text makes: one for four bytes, at least one."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def rake(cells: dict[tuple[str, ...], float], targets: list[dict[str, float]], rounds: int = 500) -> dict[tuple[str, ...], float]:
    """Weight of each cell, so that every property's shares of the weighted total are its targets.

    Targets of values that no cell has are shared out in proportion among the others. Where no
    weights can meet all targets, the last property's are met and the others come near.
    """
    total = sum(cells.values())
    weights = dict.fromkeys(cells, 1.0)
    for _ in range(rounds):
        most = 0.0
        for i, shares in enumerate(targets):
            sums: dict[str, float] = {}
            for cell, size in cells.items():
                sums[cell[i]] = sums.get(cell[i], 0.0) + size * weights[cell]
            present = sum(shares[value] for value in sums)
            factors = {value: shares[value] / present * total / sums[value] if sums[value] and present else 1.0 for value in sums}
            weights = {cell: weight * factors[cell[i]] for cell, weight in weights.items()}
            most = max([most, *(abs(factor - 1) for factor in factors.values())])
        if most < 1e-10:
            break
    return weights


def mix(
    docs: DataFrame, targets: dict[str, dict[str, float]], token_col: str = "tokens", id_col: str = "doc_id", seed: int = 1, size: float = 1.0
) -> DataFrame:
    """Adds weight, probability, repeats and sampled to every row.

    The sample has about ``size`` times the tokens of ``docs``, repeats counted. A row is in it
    ``repeats`` times: the whole part of weight times ``size``, and once more with the rest as
    probability. ``probability`` is that of being in it at all, and ``sampled`` tells whether it is.

    ``targets`` has shares per column; every positive share counts, and values that aren't named,
    null too, fall under ``*`` (share 0 if missing). The driver sees one sum per combination of
    named values. The draw depends on the id and the seed alone, so that repeated rows are kept or
    left together. Columns of the new names are replaced.
    """
    targets = {name: {REST: 0.0, **shares} for name, shares in targets.items()}
    docs = docs.drop("weight", "probability", "repeats", "sampled")

    def named(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.when(value.isin([x for x in targets[name] if x != REST]), value).otherwise(REST)

    cell = F.concat_ws("\x01", *map(named, targets))
    sizes = {row.cell: float(row.size) for row in docs.groupBy(cell.alias("cell")).agg(F.sum(token_col).alias("size")).collect()}
    weights = rake({tuple(key.split("\x01")): size for key, size in sizes.items()}, list(targets.values()))
    if not weights:
        weights = {("",): 1.0}
    pairs = [F.lit(x) for key, weight in weights.items() for x in ("\x01".join(key), float(weight))]
    draw = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(DRAWS)) / DRAWS
    times = F.col("weight") * size
    return (
        docs.withColumn("weight", F.element_at(F.create_map(*pairs), cell))
        .withColumn("probability", F.least(times, F.lit(1.0)))
        .withColumn("repeats", F.floor(times) + (draw < times - F.floor(times)).cast("long"))
        .withColumn("sampled", F.col("repeats") > 0)
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixing weight and draw of every document in the ``documents`` table."""
    docs = table(spark, base_dir, "documents")
    docs = docs.select("doc_id", "source", "lang", topic(F.col("text")).alias("topic"), tokens(F.col("text")).alias("tokens"))
    return mix(docs, TARGETS)
