"""SpotSigs fingerprints: chains of content words that follow common words.

Common words are spread evenly over prose and rare in menus and lists, so that what follows them
stands for the text itself (Theobald et al., 2008). Texts are alike if their sets of chains are.
Sets can only be alike if their sizes are, so that the search for near copies compares sets of
neighbouring size classes alone, and skips pairs whose sizes rule a match out.
"""

from __future__ import annotations

import base64
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.near_dedup import links_within
from tidewater.llm.texts import map_batches, mix, stored, word_hashes

# The most common function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was were with "
    "als am auf das dem den der des die ein eine im ist mit nicht sich sie und von zu "
    "au aux ce dans du elle est et il la le les ne pas pour que qui sur un une "
    "al como con de del el en es las los no para por se su y"
)
ANCHORS = np.unique(np.concatenate(list(word_hashes([COMMON_WORDS.encode()]))))

# Content words in a chain, and the part of other words that serve as anchors too, chosen by their
# hash: texts of other languages, lists and tables so have chains as well.
CHAIN = 2
OTHER_ANCHORS = 16
TEXT_START = np.uint64(1)


def signatures(words: np.ndarray) -> np.ndarray:
    """Sorted distinct chains of a text, as 32-bit hashes; the text's start is an anchor too."""
    if not len(words):
        return np.empty(0, np.uint32)
    at = np.minimum(np.searchsorted(ANCHORS, words), len(ANCHORS) - 1)
    anchor = (ANCHORS[at] == words) | (words % np.uint64(OTHER_ANCHORS) == 0)
    content = np.append(words[~anchor], np.zeros(CHAIN, np.uint64))
    first = np.append(0, np.cumsum(~anchor)[anchor])
    chains = np.append(TEXT_START, words[anchor])
    for i in range(CHAIN):
        chains = mix(chains + content[np.minimum(first + i, len(content) - 1)])
    return np.unique((chains >> np.uint64(32)).astype(np.uint32))


def as_text(chains: np.ndarray) -> str:
    return base64.b64encode(chains.tobytes()).decode()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard likeness of two sets; two empty ones are equal."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both / (len(one) + len(other) - both)


def compare(docs: DataFrame, others: tuple[str, ...] = (), text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprints of every whole text and its likeness to the texts in the columns ``others``.

    Columns: those of ``keep``, fingerprint, and for each other column ``c`` c_fingerprint and
    near_c. A null or blank text has an empty fingerprint; two such texts have likeness 1, and one
    of them has likeness 0 to any other. Equal texts have equal fingerprints.
    """
    names = [*keep, "fingerprint", *(f"{kind}{c}{end}" for c in others for kind, end in (("", "_fingerprint"), ("near_", "")))]

    def fingerprint(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [batch.column(len(keep) + i).cast(pa.binary()).to_pylist() for i in range(1 + len(others))]
        own, *rest = ([signatures(words) for words in word_hashes(column)] for column in texts)
        columns = [pa.array(map(as_text, own), pa.string())]
        for other in rest:
            columns += [pa.array(map(as_text, other), pa.string()), pa.array(map(likeness, own, other), pa.float64())]
        return pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], names)

    kinds = [docs.schema[c].dataType.simpleString() for c in keep] + ["string"] + ["string", "double"] * len(others)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds))
    return map_batches(docs.select(*keep, text_col, *others), fingerprint, schema)


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents whose fingerprints are alike to ``percent`` or more.

    Returns doc_id and component_id, the smallest doc_id that links reach, for every row. Equal
    fingerprints are one class from the start; empty ones are linked with nothing.
    """
    marked = stored(compare(docs), "fingerprints")
    classes = marked.where("fingerprint != ''").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def keyed(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Size class, and those chains of which alike sets share one: the smallest by hash."""
        sets = [np.frombuffer(base64.b64decode(text.as_py()), np.uint32) for text in batch.column(1)]
        prefix = [s[: len(s) - math.ceil(len(s) * percent / 100) + 1].astype(np.int64) for s in sets]
        size_class = [int(math.log(len(s)) / math.log(100 / percent)) for s in sets]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(size_class, pa.int64()), pa.array(prefix, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "size_class", "chains"],
        )

    sets = map_batches(classes.select("first_id", "fingerprint"), keyed, "doc_id long, n_shingles long, size_class long, chains array<long>")
    sets = stored(sets, "fingerprint-keys")
    # Alike sets are in one size class or in neighbouring ones, so each set also joins the next.
    keys = sets.withColumn("size_class", F.explode(F.array("size_class", F.col("size_class") + 1)))
    keys = keys.select("doc_id", "size_class", F.explode("chains").alias("chain"))
    first = keys.groupBy("size_class", "chain").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    found = components(keys.join(first, ["size_class", "chain"]).select(F.col("doc_id").alias("a"), "b"))
    members = stored(found.select(F.col("node").alias("doc_id"), F.col("component").alias("cloud")).join(sets.select("doc_id", "n_shingles"), "doc_id"), "cloud-members")

    def widened(batch: pa.RecordBatch) -> pa.RecordBatch:
        wide = [np.frombuffer(base64.b64decode(text.as_py()), np.uint32).astype(np.uint64).tobytes() for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(wide, pa.binary())], ["doc_id", "shingles"])

    sets_of = lambda ids: map_batches(marked.select("doc_id", "fingerprint").join(ids, "doc_id", "left_semi"), widened, "doc_id long, shingles binary")
    groups = components(links_within(members, sets_of, percent))
    grouped = classes.join(groups, classes.first_id == groups.node, "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(grouped, "fingerprint", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
