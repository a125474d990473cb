"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

Every merge rank has a bucket with the positions of the pairs that it would merge. A bitmap of
two levels marks the ranks whose bucket isn't empty, so that the lowest one is found with two
find-first-set steps instead of a scan over the text. The parts of a pre-token form a linked
list; a merge links out one part and queues the two new pairs, and entries whose pair has
changed since are skipped when they come up. A pre-token of n bytes thus takes about n log n
steps, also where a long run without spaces makes it very large.

Pre-tokens don't affect each other. Many short ones therefore share one queue: the upper bitmap
picks the lowest 256 ranks that are waiting, and each pre-token merges its own lowest entry among
them, all in one step over arrays. Every pre-token so sees its merges in its own order of ranks.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import leaving_no_memory, map_batches, small_batches, table

# The pattern that cuts a text into pre-tokens, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pieces of text whose ids a worker remembers, and characters that it looks at together. More of both
# costs memory and saves time.
REMEMBERED = 400_000
TOGETHER = 3_000_000

# Pre-tokens of more bytes get a queue of their own.
LONG = 200

BLANK_AFTER_SPACE = re.compile(r" \s").search


class RankQueue:
    """What waits for each rank: a bucket for each, and bitmaps of those that aren't empty."""

    def __init__(self) -> None:
        self.buckets: dict[int, list] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def bucket(self, rank: int) -> list:
        """The rank's bucket, to put something in; marks the rank as waiting."""
        if rank not in self.buckets:
            self.buckets[rank] = []
            word = rank >> 8
            self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
            self.top |= 1 << word
        return self.buckets[rank]

    def lowest(self) -> int:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        return (word << 8) + (bits & -bits).bit_length() - 1

    def remove(self, rank: int) -> list:
        word = rank >> 8
        self.words[word] ^= 1 << (rank & 255)
        if not self.words[word]:
            self.top ^= 1 << word
        return self.buckets.pop(rank)


class BytePairCoder:
    """Encodes and decodes by one rank file; remembers the ids of frequent pieces of text."""

    def __init__(self, rank_lines: bytes, remembered: int = REMEMBERED, together: int = TOGETHER) -> None:
        self.remembered, self.together = remembered, together
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.names = {rank: str(rank) for rank in self.tokens}
        self.ids = {rank: rank for rank in self.tokens}  # one object for each id, however often it is remembered
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, tuple[int, ...]] = {}
        joins = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[pair] for pair in self.pairs.tolist()], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens would make, or -1."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.joined[at], -1)

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token, by a queue of its own."""
        n, ranks = len(piece), self.ranks
        after, before = [*range(1, n + 1), n], [*range(-1, n)]
        current = [ranks.get(piece[i : i + 2]) for i in range(n - 1)] + [None]
        queue = RankQueue()
        for i, rank in enumerate(current):
            if rank is not None:
                heappush(queue.bucket(rank), i)
        while queue.top:
            rank = queue.lowest()
            i = heappop(queue.buckets[rank])
            if not queue.buckets[rank]:
                queue.remove(rank)
            if current[i] != rank:
                continue
            gone = after[i]
            after[i] = end = after[gone]
            before[end] = i
            current[gone] = None
            for start, stop in ((before[i], end), (i, after[end] if end < n else n)):
                if start >= 0:
                    current[start] = new = ranks.get(piece[start:stop]) if start < i or end < n else None
                    if new is not None:
                        heappush(queue.bucket(new), start)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return tuple(ids)

    def merge_all(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of many pre-tokens, by one queue that they share."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(pieces)), sizes)
        token = self.bytes[np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)]
        token[ends - 1] = -1  # between two pre-tokens; merges with nothing
        after = np.arange(1, len(token) + 1)
        before = np.arange(-1, len(token) - 1)
        current = np.append(self.rank_of(token[:-1], token[1:]), -1)
        buckets: dict[int, list[np.ndarray]] = {}
        top = 0

        def put(at: np.ndarray) -> int:
            at = at[current[at] >= 0]
            word = current[at] >> 8
            order = np.argsort(word, kind="stable")
            at, word = at[order], word[order]
            starts = np.flatnonzero(np.diff(word, prepend=-1)).tolist()
            marks = 0
            for i, j in zip(starts, [*starts[1:], len(at)]):
                buckets.setdefault(w := int(word[i]), []).append(at[i:j])
                marks |= 1 << w
            return marks

        top |= put(np.arange(len(token)))
        while top:
            word = (top & -top).bit_length() - 1
            at = np.concatenate(buckets.pop(word))
            at = np.sort(at[current[at] >> 8 == word])  # else the pair has changed since it was queued
            top ^= 1 << word
            if not len(at):
                continue
            starts = np.flatnonzero(np.diff(owner[at], prepend=-1))
            first = np.minimum.reduceat(current[at] << 40 | at, starts) & (1 << 40) - 1
            if len(first) < len(at):
                buckets[word] = [at]
                top |= 1 << word
            at = first
            gone = after[at]
            end = after[gone]
            token[at], token[gone] = current[at], -2
            after[at], before[end], current[gone] = end, at, -1
            current[at] = self.rank_of(token[at], token[end])
            left = before[at]
            left = left[left >= 0]
            current[left] = self.rank_of(token[left], token[after[left]])
            top |= put(np.concatenate([at, left]))
        kept = token >= 0
        counts = np.add.reduceat(kept, ends - sizes) if len(pieces) else np.empty(0, int)
        ids = [*map(self.ids.__getitem__, token[kept].tolist())]
        stops = np.cumsum(counts).tolist()
        return [tuple(ids[i:j]) for i, j in zip([0, *stops], stops)]

    def cut(self, text: str) -> list[str]:
        """Pieces that can be split into pre-tokens each by itself.

        No pre-token has a space behind its first character unless it is white space alone. A
        text without white space right after a space can thus be cut before every space.
        """
        if BLANK_AFTER_SPACE(text):
            return self.split(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def parts(self, piece: str) -> list[str]:
        """The piece's pre-tokens; plain words are one, which needs no pattern."""
        return [piece] if piece.isascii() and piece.lstrip(" ").isalpha() else self.split(piece)

    def learn(self, pieces: set[str]) -> None:
        """Finds the ids of pieces that aren't known yet.

        Where too many are known, those that come up again now stay and the others go.
        """
        new = list(pieces.difference(self.known))
        if len(self.known) + len(new) > self.remembered:
            self.known = {piece: self.known[piece] for piece in pieces.intersection(self.known)}
        parts = [*map(self.parts, new)]
        words = {part: part.encode() for part in set(chain.from_iterable(parts))}
        ids = {part: (self.ranks[word],) for part, word in words.items() if word in self.ranks}
        short = [part for part, word in words.items() if part not in ids and len(word) <= LONG]
        ids.update(zip(short, self.merge_all([words[part] for part in short])))
        ids.update((part, self.merge_long(word)) for part, word in words.items() if part not in ids)
        for piece, own in zip(new, parts):
            self.known[piece] = ids[own[0]] if len(own) == 1 else tuple(chain.from_iterable(map(ids.__getitem__, own)))

    def encode_all(self, texts: Iterable[str]) -> Iterable[list[int]]:
        """The ids of each text; texts are looked at together up to a bounded length."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(self.cut(text))
            size += len(text)
            if size >= self.together:
                yield from self.look_up(waiting)
                waiting, size = [], 0
        yield from self.look_up(waiting)

    def look_up(self, cuts: list[list[str]]) -> Iterable[list[int]]:
        self.learn(set(chain.from_iterable(cuts)))
        for pieces in cuts:
            yield list(chain.from_iterable(map(self.known.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def coder(rank_lines: bytes, remembered: int = REMEMBERED, together: int = TOGETHER) -> BytePairCoder:
    """One coder per worker process and rank file."""
    return BytePairCoder(rank_lines, remembered, together)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's lines; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(
    docs: DataFrame, rank_lines: bytes, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (),
    remembered: int = REMEMBERED, together: int = TOGETHER,
) -> DataFrame:
    """Token ids of every whole text, as ``id_col`` and ``token_ids``, then the columns of ``keep``.

    A null text counts as empty and gives no ids. Repeated rows are encoded each; other columns
    are left out. Smaller ``remembered`` and ``together`` spare memory.
    """

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(rank_lines, remembered, together)
        for batch in small_batches(batches):
            ids = list(code.encode_all(text.as_py() or "" for text in batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), *batch.columns[2:]], [id_col, "token_ids", *keep]
            )
        code.known.clear()

    kind = lambda name: f"`{name}` {docs.schema[name].dataType.simpleString()}"
    schema = ", ".join([kind(id_col), "token_ids array<int>", *map(kind, keep)])
    return docs.select(id_col, text_col, *keep).mapInArrow(leaving_no_memory(every), schema)


def decode(encoded: DataFrame, rank_lines: bytes, id_col: str = "doc_id") -> DataFrame:
    """The bytes that each row's ``token_ids`` stand for, as ``id_col`` and ``content``."""

    def content_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        content = [coder(rank_lines).decode(ids.as_py() or []) for ids in batch.column(1)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(content, pa.binary())], [id_col, "content"]
        )

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_batches(encoded.select(id_col, "token_ids"), content_of, f"`{id_col}` {kind}, content binary")


def digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Encodes and decodes every text in one pass and returns counts and digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (the ids in decimal, joined by a space) and
    decoded_sha256 (the decoded bytes). A null text counts as empty.
    """

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        code = coder(rank_lines)
        counts, of_ids, of_content = [], [], []
        for ids in code.encode_all(text.as_py() or "" for text in batch.column(1)):
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(" ".join(map(code.names.__getitem__, ids)).encode()).hexdigest())
            of_content.append(hashlib.sha256(code.decode(ids)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_content, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        digest,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the whole ``documents`` table."""
    return digests(table(spark, base_dir, "documents"), read_ranks())
