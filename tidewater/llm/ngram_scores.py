"""Language-model scores by deleted interpolation of word pairs, words and a uniform share.

The probability of a word mixes how often it follows the word before, how often it occurs at all,
and one part in the size of the vocabulary. The mixture depends on how often the word before was
seen. Its weights are learned by expectation-maximisation on documents set aside, whose own counts
are deleted from the statistics while they are looked at.

Counting and looking up cost one compact exchange each. Documents are dealt into blocks by their
id. Every block sends its distinct words and pairs, as sorted 56-bit hashes, to shards of the hash
range; a shard adds them up and answers with the totals in the same order. A frequent word is thus
one entry per block, however many documents hold it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language import held_out
from tidewater.llm.texts import leaving_no_memory, mix, small_batches, stored, table, word_hashes

BITS = 56
END = np.uint64(0x5EED)  # stands for the end of a text, and for what precedes its first word

# Neighbouring ids in a block, and documents that each shard stands for.
BLOCK_IDS = 2048
SHARD_DOCS = 2000

# Bytes of a block's texts that are hashed and scored at once.
PORTION = 1_000_000

# Levels of a halving of a relative frequency that the mixture weights are learned on.
STEPS = 4
FREQUENCY_BUCKETS = 24

PART = "block long, shard long, hashes binary, counts binary"


def words_and_pairs(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of each with the token before, and the tokens of each text.

    The lowest bit tells words (1) from pairs (0).
    """
    tokens = [np.append(words, END) for words in word_hashes(texts)]
    sizes = np.array([len(words) for words in tokens], np.int64)
    joined = np.concatenate(tokens) if tokens else np.empty(0, np.uint64)
    before = np.concatenate([[END], joined[:-1]]).astype(np.uint64)[: len(joined)]
    cut = np.uint64(64 - BITS)
    return mix(joined) >> cut | np.uint64(1), mix(before * np.uint64(3) + mix(joined)) >> cut & ~np.uint64(1), sizes


def packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, in as few bytes each as the largest needs.

    All lowest bytes come first and the highest last, since these are mostly zero and compress.
    """
    steps = np.diff(hashes, prepend=np.uint64(0))
    width = max(1, math.ceil(int(steps.max()).bit_length() / 8))
    return bytes([width]) + steps.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, : data[0]] = planes.T
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def shard_edges(shards: int) -> np.ndarray:
    return np.array([(i << BITS) // shards for i in range(shards + 1)], np.uint64)


def block_parts(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """For each shard the distinct hashes of a block, with their counts in training texts."""

    def parts(block: int, texts: list[bytes | None], learned: list[bool]) -> pa.RecordBatch:
        words, pairs, sizes = words_and_pairs(texts)
        weight = np.tile(np.repeat(learned, sizes), 2)
        hashes, at = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        counts = np.bincount(at, weight, len(hashes)).astype(np.uint32)
        cuts = np.searchsorted(hashes, shard_edges(shards))
        full = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([block] * len(full), pa.int64()), pa.array([i for i, *_ in full], pa.int64()),
                pa.array([packed(hashes[a:b]) for _, a, b in full], pa.binary()),
                pa.array([counts[a:b].tobytes() for _, a, b in full], pa.binary()),
            ],
            ["block", "shard", "hashes", "counts"],
        )

    waiting: dict[int, tuple[list, list]] = {}
    size = 0
    for batch in batches:
        for block, text, learned in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            texts, marks = waiting.setdefault(block, ([], []))
            texts.append(text)
            marks.append(learned)
            size += len(text or b"")
            if size > 8_000_000:  # what has gathered of a block is a part of it; shards join them
                yield from (parts(key, *value) for key, value in waiting.items())
                waiting, size = {}, 0
    yield from (parts(key, *value) for key, value in waiting.items())


def shard_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers each block with the totals of its hashes; one more row has the shard's own sums."""
    for shard, group in groupby(rows_of(batches), key=lambda row: row[0]):
        asked: dict[int, list[np.ndarray]] = {}
        counts = []
        for _, block, hashes, own in group:
            asked.setdefault(block, []).append(unpacked(hashes))
            counts.append(np.frombuffer(own, np.uint32))
        sent = np.concatenate([part for parts in asked.values() for part in parts])
        known, at = np.unique(sent, return_inverse=True)
        totals = np.bincount(at, np.concatenate(counts), len(known)).astype(np.int64)
        is_word = known & np.uint64(1) == 1
        blocks, answers = [None], [None]
        for block, parts in asked.items():
            hashes = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
            blocks.append(block)
            answers.append(totals[np.searchsorted(known, hashes)].tobytes())
        n = len(blocks)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(blocks, pa.int64()), pa.array([shard] * n, pa.int64()), pa.array(answers, pa.binary()),
                pa.array([int(np.count_nonzero(totals[is_word]))] + [0] * (n - 1), pa.int64()),
                pa.array([int(totals[is_word].sum())] + [0] * (n - 1), pa.int64()),
            ],
            ["block", "shard", "totals", "types", "tokens"],
        )


def with_totals(docs: DataFrame, totals: DataFrame) -> DataFrame:
    """The answers for each block, in order of shards, followed by the block's documents."""
    answers = totals.where("block is not null").select(
        "block", "shard", "totals", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text")
    )
    asking = docs.select("block", F.lit(None).cast("long").alias("shard"), F.lit(None).cast("binary").alias("totals"), "doc_id", "text")
    return (
        answers.unionByName(asking)
        .repartition("block").sortWithinPartitions("block", F.col("shard").asc_nulls_last())
        .select("block", "totals", "doc_id", F.col("text").cast("binary").alias("text"))
    )


def portions(texts: list[bytes | None]) -> list[slice]:
    """Neighbouring texts of about ``PORTION`` bytes together, or one longer text."""
    sizes = np.cumsum([len(text or b"") for text in texts])
    cuts = [0, *(np.flatnonzero(np.diff(sizes // PORTION)) + 1).tolist(), len(texts)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in small_batches(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))


def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per part of a block: ids, tokens of each text, and per token its word and pair with their totals."""
    for _, group in groupby(rows_of(batches), key=lambda row: row[0]):
        answers, ids, texts = [], [], []
        for _, totals, doc_id, text in group:
            if totals is not None:
                answers.append(totals)
            else:
                ids.append(doc_id)
                texts.append(text)
        parts = []
        for part in portions(texts):
            words, pairs, sizes = words_and_pairs(texts[part])
            own, at = np.unique(np.concatenate([words, pairs]), return_inverse=True)
            parts.append((ids[part], sizes, own, at.astype(np.int32)))
        cuts = np.cumsum([len(own) for *_, own, _ in parts])[:-1]
        _, places = np.unique(np.concatenate([own for *_, own, _ in parts]), return_inverse=True)
        totals = np.frombuffer(b"".join(answers), np.int64)
        for (own_ids, sizes, _, at), place in zip(parts, np.split(places, cuts)):
            at = place[at]
            yield own_ids, sizes, at[: len(at) // 2], at[len(at) // 2 :], totals


def before_each(values: np.ndarray, sizes: np.ndarray, end: float) -> np.ndarray:
    """The value of the token before each one; ``end`` before the first token of a text."""
    moved = np.concatenate([[end], values[:-1]])[: len(values)]
    moved[np.cumsum(sizes) - sizes] = end
    return moved


def frequency_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the logarithm of its count, up to a last one."""
    return np.minimum(np.where(counts > 0, np.log2(np.maximum(counts, 1)) + 1, 0).astype(int), FREQUENCY_BUCKETS - 1)


def deleted_estimates(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.RecordBatch]:
    """Counts of tokens by context bucket and by levels of both estimates without the own text."""
    cells: dict[int, int] = {}

    def level(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """0 for a frequency of zero, else 1 for one and more the smaller it is."""
        share = part / np.maximum(whole, 1)
        return np.where(share > 0, 1 - np.round(STEPS * np.log2(np.where(share > 0, share, 1))), 0).astype(int)

    for _, sizes, words, pairs, totals in looked_up(batches):
        stops = np.cumsum(sizes)
        for start, stop in zip(stops - sizes, stops):
            rest = []
            for at in (words[start:stop], pairs[start:stop]):
                _, place, own = np.unique(at, return_inverse=True, return_counts=True)
                rest.append(totals[at] - own[place])
            word, pair = rest
            context = before_each(word, np.array([stop - start]), word[-1])
            key = (frequency_bucket(context) * 1000 + level(pair, context)) * 1000 + level(word, np.array([tokens]))
            for cell, n in zip(*(x.tolist() for x in np.unique(key, return_counts=True))):
                cells[cell] = cells.get(cell, 0) + n
    yield pa.RecordBatch.from_arrays([pa.array(cells.keys(), pa.int64()), pa.array(cells.values(), pa.int64())], ["cell", "n"])


def mixture_weights(cells: list[tuple[int, int]], types: int, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and uniform share for every bucket, by expectation-maximisation.

    A bucket without any token set aside keeps equal weights.
    """
    weights = np.full((FREQUENCY_BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    if not cells:
        return weights
    cell, n = np.array(sorted(cells), np.int64).T
    bucket = cell // 1_000_000
    estimate = lambda level: np.where(level > 0, 2.0 ** ((1 - level) / STEPS), 0)
    odds = np.stack([estimate(cell // 1000 % 1000), estimate(cell % 1000), np.full(len(cell), 1 / (types + 1))], 1)
    for _ in range(rounds):
        shares = weights[bucket] * odds
        shares *= (n / shares.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, part, FREQUENCY_BUCKETS) for part in shares.T], 1)
        seen = sums.sum(1) > 0
        weights[seen] = sums[seen] / sums[seen].sum(1, keepdims=True)
    # No weight reaches zero for good: what the texts set aside lack may yet come.
    weights = 0.9999 * weights + 0.0001 * np.array([0, 0, 1])
    return weights


SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score_blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, tokens: int, types: int) -> Iterator[pa.RecordBatch]:
    """Both scores of each text, from the totals of its words and pairs."""
    for ids, sizes, words, pairs, totals in looked_up(batches):
        word, pair = totals[words].astype(float), totals[pairs].astype(float)
        starts = np.cumsum(sizes) - sizes
        context = before_each(word, sizes, word[-1])  # the last token is an end, with its total
        mixed = weights[frequency_bucket(context)]
        odds = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(tokens, 1) + mixed[:, 2] / (types + 1)
        add = lambda values: pa.array(np.add.reduceat(values, starts))
        base = np.log10((word + 1) / (tokens + types + 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes), add((word > 0).astype(np.int64)), add(base), add(np.log10(odds))],
            [field.split()[0] for field in SCORES.split(", ")],
        )


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under a model of the rows marked ``learned``.

    ``docs`` has doc_id, text, learned (counted) and aside (the counted rows that the mixture is
    learned on). Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    counted texts), base_score (words alone, one added to each count), score and train_tokens.
    Letters A-Z count as small. A null text is empty and has its end only, a null mark is false,
    and repeated rows are counted and scored each.
    """
    aside = F.coalesce("aside", F.lit(False)) & F.coalesce("learned", F.lit(False))
    # Odd blocks hold what is set aside, and are as large as the others.
    block = F.floor(F.coalesce("doc_id", F.lit(0)) / F.when(aside, 6 * BLOCK_IDS).otherwise(BLOCK_IDS)) * 2 + aside.cast("long")
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("learned", F.lit(False)).alias("learned"), aside.alias("aside"), block.alias("block")
    )
    shards = max(8, math.ceil(docs.count() / SHARD_DOCS))
    parts = docs.select("block", "text", "learned").mapInArrow(leaving_no_memory(lambda batches: block_parts(batches, shards)), PART)
    totals = stored(
        parts.repartition(shards, "shard").sortWithinPartitions("shard", "block").select("shard", "block", "hashes", "counts")
        .mapInArrow(leaving_no_memory(shard_totals), "block long, shard long, totals binary, types long, tokens long"),
        "ngram-totals",
    )
    sums = totals.agg(F.coalesce(F.sum("types"), F.lit(0)).alias("types"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")).head()
    types, tokens = sums.types, sums.tokens
    cells = with_totals(docs.where("aside"), totals.where("block % 2 = 1")).mapInArrow(leaving_no_memory(lambda batches: deleted_estimates(batches, tokens)), "cell long, n long")
    weights = mixture_weights([tuple(row) for row in cells.groupBy("cell").agg(F.sum("n")).collect()], types)
    scores = with_totals(docs, totals).mapInArrow(leaving_no_memory(lambda batches: score_blocks(batches, weights, tokens, types)), SCORES)
    return scores.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores the whole ``documents`` table; a seventh, set aside by id, is never counted."""
    part = held_out("doc_id", 7)
    docs = table(spark, base_dir, "documents")
    scores = score(docs.select("doc_id", "text", (part != 2).alias("learned"), (part == 3).alias("aside")))
    return scores.select(
        "doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
