"""Personal data in texts, by weak supervision over patterns, name lists and context.

Matches of strict patterns that pass their checks are always personal data. Further candidates
come from wider patterns. Several labelers vote on every candidate: the checks of its kind, words
before it that announce it, words that speak of something else, and a list of names. Nobody labels
examples; expectation-maximisation estimates from agreements how reliable each labeler is. What it
believes trains a logistic classifier, which decides on the wider candidates.

Everything that touches texts is a SQL expression. The driver only sees how often each
combination of kind and votes occurs, which has a few hundred values at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import digits, markable, marked, passes_luhn, spans
from tidewater.llm.texts import stored, table

# A match may start where the last one ended or where no longer match could have started. That,
# and the possessive quantifiers, keep long runs of letters or digits from taking quadratic time.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra"
GIVEN_NAMES = (
    "Anna|Carlos|David|Elena|Emma|Hans|James|Jean|John|Juan|Julia|Karl|Laura|Linda|Maria|Marie|Mary|Michael|"
    "Paul|Peter|Pierre|Robert|Sarah|Sofia|Thomas|William"
)
WIDE_PATTERNS = {
    "phone": r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "name": rf"(?<!\p{{L}})(?:(?:{TITLES})\.?|{GIVEN_NAMES})\x20\p{{Lu}}\p{{Ll}}+",
}
KINDS = ("email", "ip", "card", "phone", "id", "name")

# Words right before a candidate that announce personal data, or something else with such a shape.
CUES = r"(?i)(?:phone|tel|call|fax|mobil|mail|contact|card|visa|ssn|social security|name|dear|born|signed|address)[^\n]{0,12}$"
COUNTER_CUES = r"(?i)(?:order|invoice|isbn|version|release|section|page|part|serial|total|street|avenue|saint)[^\n]{0,12}$"
CONTEXT = 30

LABELERS = ("checks", "cue", "counter", "names")
FOUND = "array<struct<kind:int,start:int,end:int,base:boolean,checks:int,cue:int,counter:int,names:int>>"


def checks(kind: str, value: Column) -> Column:
    """Whether a match of the kind's base pattern is valid."""
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) > 3) & ~F.exists(
            F.split(value, r"\."), lambda part: F.coalesce(F.right(part, F.lit(9)).cast("int"), F.lit(0)) > 255
        )
    if kind == "card":
        return F.length(digits(value)).between(13, 19) & passes_luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def votes(kind: str, found: Column, wide: bool) -> Column:
    """Every match with its kind, place, and the labelers' votes: 1 for, -1 against, 0 for none."""
    def vote(span: Column) -> Column:
        before = span.before
        if not wide:
            valid = checks(kind, span.value)
        elif kind == "name":
            valid = F.lit(None).cast("boolean")
        else:
            valid = ~span.value.rlike(r"^\(?(?:000|666|9..-..-)|-00-|0000$")
        names = F.when(span.value.rlike(rf"^(?:{GIVEN_NAMES})\b"), 1).otherwise(0) if kind == "name" else F.lit(0)
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), span.start.alias("start"), span.end.alias("end"),
            (F.lit(not wide) & F.coalesce(valid, F.lit(False))).alias("base"),
            F.when(valid, 1).when(~valid, -1).otherwise(0).alias("checks"),
            F.when(before.rlike(CUES), 1).otherwise(0).alias("cue"),
            F.when(before.rlike(COUNTER_CUES), -1).otherwise(0).alias("counter"), names.alias("names"),
        )

    return F.transform(found, vote)


def candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``found``: all matches of all patterns in the whole text, with their votes."""
    patterns = [(kind, pattern, wide) for wide, each in enumerate((BASE_PATTERNS, WIDE_PATTERNS)) for kind, pattern in each.items()]
    # The given columns travel as one, so that none of them can clash with those made here.
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given")
    rows = docs.select(given, markable(F.col(text_col)).alias("safe"))
    rows = rows.select("*", *(marked(F.col("safe"), p).alias(f"m{i}") for i, (_, p, _) in enumerate(patterns)))
    rows = rows.select("given", *(spans(F.col(f"m{i}"), CONTEXT).alias(f"m{i}") for i in range(len(patterns))))
    found = [votes(kind, F.col(f"m{i}"), bool(wide)) for i, (kind, _, wide) in enumerate(patterns)]
    return rows.select("given.*", F.concat(*found).cast(FOUND).alias("found"))


def reliabilities(patterns: list[tuple[tuple[int, ...], int, int]], rounds: int = 50) -> list[float]:
    """How likely each combination of votes is personal data, by expectation-maximisation.

    ``patterns`` has votes, kind and number. Labelers are taken to err independently; a labeler's
    reliability is how often it gives each vote to either class. The start is the majority.
    """
    belief = [min(0.9, max(0.1, 0.5 + 0.3 * sum(votes))) for votes, *_ in patterns]
    for _ in range(rounds):
        sums = [1.0, 1.0]
        tables = [{vote: [1.0, 1.0] for vote in (-1, 0, 1)} for _ in LABELERS]
        for p, (votes, _, n) in zip(belief, patterns):
            for side, weight in enumerate((n * (1 - p), n * p)):
                sums[side] += weight
                for labeler, vote in zip(tables, votes):
                    labeler[vote][side] += weight
        new = []
        for votes, *_ in patterns:
            odds = math.log(sums[1] / sums[0])
            for labeler, vote in zip(tables, votes):
                odds += math.log(labeler[vote][1] / (sums[1] + 2)) - math.log(labeler[vote][0] / (sums[0] + 2))
            new.append(1 / (1 + math.exp(-max(-30, min(30, odds)))))
        belief = new
    return belief


def features(kind: int, votes: tuple[int, ...]) -> list[float]:
    return [1.0, *(float(kind == k) for k in range(len(KINDS))), *(float(v) for v in votes)]


def fit_classifier(patterns: list[tuple[tuple[int, ...], int, int]], rounds: int = 400) -> list[float]:
    """Logistic weights for kind and votes, fitted to what the labelers' agreement suggests."""
    weights = [0.0] * (1 + len(KINDS) + len(LABELERS))
    belief = reliabilities(patterns)
    total = sum(math.sqrt(n) for *_, n in patterns) or 1
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for target, (votes, kind, n) in zip(belief, patterns):
            x = features(kind, votes)
            error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - target
            for i, value in enumerate(x):
                slope[i] += math.sqrt(n) / total * error * value
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``spans`` to every row: kind (an index in KINDS), start, end and base, sorted.

    All valid matches of the base patterns are there; wider candidates are where the classifier
    accepts them and no span before them overlaps. Null and empty texts have none. Repeated
    rows are searched each, and all columns stay; one named ``found`` or ``spans`` is replaced.
    """
    return decided(candidates(docs.drop("found", "spans"), text_col))


def decided(rows: DataFrame) -> DataFrame:
    """Turns the ``found`` candidates of all rows into ``spans``, after learning from them."""
    rows = stored(rows, "private-data")
    seen = rows.select(F.explode("found").alias("x")).groupBy("x.kind", *(f"x.{name}" for name in LABELERS)).count().collect()
    patterns = [(tuple(row[name] for name in LABELERS), row.kind, row["count"]) for row in seen]
    weights = fit_classifier(sorted(patterns))

    def accepted(span: Column) -> Column:
        """Whether to add a candidate; what fails the checks of its kind only served to learn."""
        by_kind = F.element_at(F.array(*map(F.lit, weights[1 : 1 + len(KINDS)])), span.kind + 1)
        total = weights[0] + by_kind + sum(w * span[name] for w, name in zip(weights[1 + len(KINDS) :], LABELERS))
        return ~span.base & (span.checks >= 0) & (total > 0)

    plain = lambda span: F.struct(span.kind.alias("kind"), span.start.alias("start"), span.end.alias("end"), span.base.alias("base"))
    base = F.filter("found", lambda span: span.base)
    more = F.filter("found", accepted)
    free = F.filter(more, lambda span: ~F.exists(
        F.filter("found", lambda other: other.base | (accepted(other) & ((other.start < span.start) | (other.start == span.start) & (other.kind < span.kind)))),
        lambda other: (other.start < span.end) & (span.start < other.end),
    ))
    return rows.withColumn("spans", F.array_sort(F.transform(F.concat(base, free), plain))).drop("found")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Puts the kind in angle brackets in place of all personal data; other columns stay.

    Where base spans overlap, what the earlier one covers is replaced once.
    """
    kind = lambda span: F.element_at(F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS)), span.kind + 1)
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        parts = F.when(span.start < state.at, state.parts).otherwise(F.concat(state.parts, F.array(before, kind(span))))
        return F.struct(F.greatest(state.at, span.end).alias("at"), parts.alias("parts"))

    by_place = F.array_sort("spans", lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(b.end - a.end))
    whole = F.aggregate(by_place, start, step, lambda state: F.concat(F.array_join(state.parts, ""), F.substring(text, state.at + 1, F.length(text))))
    rows = find(docs, text_col)
    return rows.withColumn(text_col, F.when(F.size("spans") > 0, whole).otherwise(text)).drop("spans")


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span.kind + 1)
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", name(s), s.start.cast("string"), s.end.cast("string"))), ",")


def document_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every whole text of the ``documents`` table."""
    docs = table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = candidates(docs).select("doc_id", "found")
    found = decided(rows)
    base = F.filter("spans", lambda span: span.base)
    number = lambda kind: F.size(F.filter(base, lambda span: span.kind == KINDS.index(kind))).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
