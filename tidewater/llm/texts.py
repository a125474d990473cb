"""Word splitting, hashing and small storage helpers shared by the corpus operators.

Words are runs of characters other than space and the five ASCII control spaces. On UTF-8
bytes ``bytes.split()`` cuts at exactly those six, so texts needn't be decoded.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_dir

# Multipliers of the shingle hash; odd, so that multiplication modulo 2**64 loses nothing.
MULTIPLIERS = np.random.default_rng(17).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

BLANKS = b" \t\n\v\f\r"
IS_BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS, np.uint8))
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Bytes of text that are hashed in one go.
TOGETHER = 1_000_000

# Bytes of a batch that a function is given at once: Spark's own batches are cut by rows, and texts
# are long.
BATCH_BYTES = 8_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash's base and of its inverse, modulo 2**64."""
    factors = np.full((2, n), [[BASE], [INVERSE]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def hashed_together(texts: list[bytes]) -> Iterator[np.ndarray]:
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined, np.uint8)
    up, down = powers(max(TOGETHER * 2, 1 << len(data).bit_length()))
    edges = np.flatnonzero(np.diff(IS_BLANK[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    return iter(np.split(words, bounds[:-1]))


def word_hashes(texts: Iterable[bytes | None], fold_case: bool = True) -> Iterator[np.ndarray]:
    """64-bit hashes of each text's words, in order; a null text has none.

    A word's hash is a polynomial of its bytes, taken as a difference of running sums, so that
    the words of many texts are hashed by a few steps over arrays.
    """
    waiting, size = [], 0
    for text in texts:
        text = text or b""
        waiting.append(text.translate(FOLDED) if fold_case else text)
        size += len(text) + 1
        if size >= TOGETHER:
            yield from hashed_together(waiting)
            waiting, size = [], 0
    if waiting:
        yield from hashed_together(waiting)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` neighbouring words, in text order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n] * MULTIPLIERS[0]
    for j in range(1, length):
        total = total + hashes[j : j + n] * MULTIPLIERS[j]
    return mix(total)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text's words; fewer words than ``length`` give one."""
    if 0 < len(words) < length:
        return runs(words, len(words)) + np.uint64(len(words))
    return np.unique(runs(words, length))


def utf8_values(batch: pa.RecordBatch, column: int = 1) -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes, without decoding them."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_BYTES``, or of one row where that is longer."""
    for batch in batches:
        if batch.num_rows < 2 or batch.nbytes <= BATCH_BYTES:
            yield batch
        else:
            half = batch.num_rows // 2
            yield from small_batches([batch.slice(0, half), batch.slice(half)])


Batches = Iterator[pa.RecordBatch]


def leaving_no_memory(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Gives freed memory back to the system after each partition.

    Spark keeps Python workers for later tasks, and what they hold on to would add up beside the JVM.
    """

    def run(batches: Batches) -> Batches:
        try:
            yield from function(batches)
        finally:
            powers.cache_clear()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
            if trim:
                trim(0)

    return run


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Applies ``function`` to small Arrow batches of every partition."""
    return df.mapInArrow(leaving_no_memory(lambda batches: map(function, small_batches(batches))), schema)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back, which cuts its lineage.

    Later steps then survive lost executors without repeating the work before this point.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a few numbers each that may be sent whole to every executor (about 30 MB).
BROADCAST_ROWS = 500_000


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has few rows; otherwise Spark shuffles both sides."""
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
