"""Line-first cleaning: drop lines that fail a rule, then documents that lose too much text.

Each line is judged by itself, so that a good article keeps its prose when a menu, a banner or
a cookie notice is cut away. A document is rejected if the lines that remain hold too small a
part of its words, or if it is too short or repeats itself too much as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import BLANKS, map_batches, runs, table, utf8_values, word_hashes

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL_LETTERS = CAPITALS.lower()
SENTENCE_MARKS = (b".", b"!", b"?", b":", b";", "…".encode(), "。".encode(), "！".encode(), "？".encode(), "।".encode())
SEPARATORS = (b"|", b" > ", "»".encode(), "•".encode(), "·".encode())

# Phrases of notices and page furniture, in lower case.
BOILERPLATE = (
    b"accept all cookies", b"all rights reserved", b"cookie policy", b"enable javascript", b"log in to",
    b"lorem ipsum", b"privacy policy", b"share this", b"sign up for", b"skip to content", b"subscribe to",
    b"terms of use",
)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules. Shares are parts of the line's or the document's words."""

    min_words: int = 20
    window: int = 8
    max_repeated_percent: int = 30
    max_lost: float = 0.50
    max_symbols: float = 0.30
    notice_words: int = 40


def line_fault(line: bytes, n_words: int, rules: Rules) -> str | None:
    """The rule that a line with words breaks, or None.

    ``symbols``: mark-up characters or doubled exclamation marks at many of its words.
    ``capitals``: more capitals than small letters (scripts without case pass).
    ``navigation``: a list of short entries, cut by separators.
    ``punctuation``: several words and no mark that ends or joins a sentence.
    ``boilerplate``: a short line with a phrase that notices and menus use.
    """
    marked = len(line) - len(line.translate(None, SYMBOLS))
    if marked and n_words > 2 and sum(map(line.count, SEPARATORS)) * 4 > n_words:
        return "navigation"
    if max(marked, line.count(b"!!")) > rules.max_symbols * n_words and n_words > 2:
        return "symbols"
    if n_words > 2 and len(line.translate(None, CAPITALS)) < len(line.translate(None, SMALL_LETTERS)):
        return "capitals"
    if n_words > 5 and not any(mark in line for mark in SENTENCE_MARKS):
        return "punctuation"
    if n_words <= rules.notice_words:
        small = line.lower()
        if any(phrase in small for phrase in BOILERPLATE):
            return "boilerplate"
    return None


def repeated_words(words: np.ndarray, window: int) -> int:
    """Words, given as hashes, that lie in a window which the text holds at least twice."""
    hashes = runs(words, window)
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    twice = order[np.append(same, False) | np.insert(same, 0, False)]
    starts[twice] += 1
    starts[twice + window] -= 1
    return int(np.count_nonzero(np.cumsum(starts)))


def cleaned(text: bytes, words: np.ndarray, rules: Rules = Rules()) -> tuple[bytes, dict[str, int | bool]]:
    """The text without its failing lines, and the figures and verdict of the document.

    ``words`` has the hashes of the text's words.
    """
    kept, seen, kept_words, with_words = [], set(), 0, 0
    for line in text.split(b"\n"):
        n = len(line.split())
        if n:
            with_words += 1
            seen.add(line)
        if not n or line_fault(line, n, rules) is None:
            kept.append(line)
            kept_words += n
    n_repeat = repeated_words(words, rules.window) if len(words) > rules.window else 0
    failed = len(words) < rules.min_words or 100 * n_repeat > rules.max_repeated_percent * len(words)
    return b"\n".join(kept), {
        "n_words": len(words),
        "word_chars": len(text.translate(None, BLANKS + CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": with_words - len(seen),
        "n_repeat_words": n_repeat,
        "kept_words": kept_words,
        "base_failed": failed,
        "kept": not failed and len(words) - kept_words <= rules.max_lost * len(words),
    }


FIGURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "kept_words long, base_failed boolean, kept boolean"
)
KINDS = [pa.int64()] * 6 + [pa.bool_()] * 2


def clean(
    docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text", with_text: bool = True
) -> DataFrame:
    """Figures, verdict and (``with_text``) the cleaned text of every row.

    Columns: ``id_col``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, kept_words
    (words in the lines that stay), base_failed, kept and clean_text. A null text counts as
    empty and is rejected. Repeated rows are judged each; other columns are left out.
    """
    names = [field.split()[0] for field in FIGURES.split(", ")]

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or b"" for text in utf8_values(batch)]
        results = [cleaned(text, words, rules) for text, words in zip(texts, word_hashes(texts, fold_case=False))]
        columns = [pa.array([r[1][name] for r in results], kind) for name, kind in zip(names, KINDS)]
        if with_text:
            columns.append(pa.array([r[0] for r in results], pa.binary()).cast(pa.string()))
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *names, *["clean_text"] * with_text])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(F.col(id_col), F.col(text_col).cast("string")),
        judge,
        f"`{id_col}` {kind}, {FIGURES}" + ", clean_text string" * with_text,
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-first verdict on every whole text of the ``documents`` table."""
    return clean(table(spark, base_dir, "documents"), with_text=False)
