"""Line-first cleaning against a plain count, and its verdict on made-up lines."""

from collections import Counter

from tidewater.llm import line_cleaning
from tidewater.llm.line_cleaning import clean
from tidewater.llm.texts import word_hashes

PROSE = "The river rose in the night, and by noon the lower fields were under water. People moved their animals uphill.\n"
MENU = "Home | News | Sport | Weather | Contact\n"


def cleaned(text):
    return line_cleaning.cleaned(text, next(word_hashes([text], fold_case=False)))


def plain_counts(text):
    words = (text or "").encode().split()
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (
        len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)), len(covered),
    )


def test_counts_equal_a_plain_count(spark):
    texts = [None, "", " \n\t ", "one", PROSE * 3, MENU * 4 + PROSE, "a b " * 30, "é ü \x0b# x\r\n" * 5, "w " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in clean(docs).collect()}
    assert got == {i: plain_counts(text) for i, text in enumerate(texts)}


def test_failing_lines_go_and_their_documents_only_if_little_is_left():
    other = "In spring the farmers sowed barley again, although the soil was still heavy and cold after the flood.\n"
    text, figures = cleaned((MENU + PROSE + other).encode())
    assert figures["kept"] and text.decode() == PROSE + other
    menus = "".join(f"Item{i} | Price{i} | Size{i} | Colour{i}\n" for i in range(30))
    assert not cleaned((menus + PROSE).encode())[1]["kept"]
    assert not cleaned(PROSE[:40].encode())[1]["kept"]


def test_limits_are_exact_and_extra_columns_do_not_matter(spark):
    words = [f"w{i}" for i in range(84)] + [f"r{i}" for i in range(18)] * 2
    figures = cleaned((" ".join(words) + ".").encode())[1]
    assert figures["n_words"] == 120 and figures["n_repeat_words"] == 34 and not figures["base_failed"]
    docs = spark.createDataFrame([(1, None, True)] * 2, "doc_id int, text string, kept boolean")
    assert [r.kept for r in clean(docs).collect()] == [False, False]
    assert clean(docs.limit(0)).count() == 0
