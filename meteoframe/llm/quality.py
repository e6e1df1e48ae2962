"""Line-first quality rules.

Every line is judged by itself: navigation, boilerplate, symbol noise, shouting
and dull repetition go, and so do scraps and rows of titles that no punctuation
ends.  A document is then kept if
it still has enough of its text.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import map_records

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 10
REPEAT_WINDOW = 5
#: Words among which the distinct ones are counted; their share falls with length in any prose.
STRETCH = 500
#: Highest share, in percent, of a document's words that repeated windows may cover.
MOST_REPEATED = 20
#: Smallest share of its letters that a document must keep after cleaning.
LEAST_KEPT = 0.4

#: Phrases of licence, copyright, cookie and sign-up lines.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under the|terms of (use|service)|privacy policy"
    r"|(uses?|accept) cookies|javascript is (disabled|required)|subscribe to our|click here|sign up for|log in to",
    re.I,
)
SEPARATORS = re.compile(r"(?:^|\s)[|»›·•>/-](?=\s|$)")
ENDS = re.compile(r"""[.!?:;…。！？]["'”’»)\]]*$""")


def distinct_words(words: list[str]) -> int:
    """Distinct words of every stretch of ``words``, added up."""
    return sum(len(set(words[start : start + STRETCH])) for start in range(0, len(words), STRETCH))


def line_fault(line: str) -> str | None:
    """The rule that ``line`` breaks, or None."""
    words = line.split()
    if not words:
        return None
    if len(words) <= 30 and BOILERPLATE.search(line):
        return "boilerplate"
    if 5 * len(SEPARATORS.findall(line)) >= len(words) > 3:
        return "navigation"
    if 2 * sum(map(line.count, SYMBOLS)) >= len(words) > 1:
        return "symbols"
    if 2 * line.count("!!") >= len(words) > 1:
        return "shouting"
    if len(words) >= 10 and 3 * distinct_words(words) <= len(words):
        return "repetition"
    if not ENDS.search(line) and (len(words) < 3 or all(map(str.istitle, words))):
        return "punctuation"
    return None


def clean(text: str) -> tuple[str, float]:
    """``text`` without faulty lines, and the share of its non-space characters that is left."""
    lines = text.split("\n")
    left = [line for line in lines if not line_fault(line)]
    size = lambda lines: sum(len(line) - line.count(" ") for line in lines)
    return "\n".join(left), size(left) / max(1, size(lines))


def repeated_words(words: list[str], width: int = REPEAT_WINDOW) -> int:
    """Number of words that lie in a window of ``width`` words found at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    windows, size = ids, 1
    # Number the distinct windows of 2 words, then 3, and so on: exact at any length.
    while size < width:
        _, windows = np.unique(windows[:-1] * len(numbers) + ids[size:], return_inverse=True)
        size += 1
    often = np.bincount(windows)[windows] > 1
    change = np.zeros(len(words) + 1, np.int64)
    change[:n] += often
    change[width : width + n] -= often
    return int(np.count_nonzero(np.cumsum(change)))


def measure(text: str | None) -> tuple:
    """Counts, verdicts and the cleaned text of one document; NULL counts as empty.

    The columns are those that :func:`check_quality` lists.
    """
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = Counter(line for line in text.split("\n") if line.encode().split())
    repeated = repeated_words(words)
    failed = len(words) < FEWEST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
    cleaned, share = clean(text)
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        sum(lines.values()) - len(lines),
        repeated,
        failed,
        not failed and share >= LEAST_KEPT,
        share,
        cleaned,
    )


def check_quality(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Judge every text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words
    in repeated 5-word windows), ``base_failed`` (too short or too repetitive),
    ``kept`` (the verdict), ``kept_share`` and ``cleaned`` (the text without
    faulty lines).  Empty and NULL texts have no words and fail.
    """
    kind = texts.schema[key].dataType.simpleString()
    slim = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (
        f"key {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, kept_share double, cleaned string"
    )
    return map_records(slim, lambda key, text: [(key, *measure(text))], schema).withColumnRenamed("key", key)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return check_quality(storage.read(spark, source_dir, "documents"), "doc_id", "text").drop("cleaned")
