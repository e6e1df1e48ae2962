"""Fill-in-the-middle training texts: a text is cut twice and its parts change places.

Cuts fall between units, a unit being a word with the white space before it.  A
Fenwick tree over fixed blocks of the text holds how many units end and how many
code points begin in each, so a cut after any number of units is found by
stepping down the tree and then looking through one block.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import column_of, map_records, split_words

#: Bytes of a block.
BLOCK = 4096
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
#: Percentage of texts that are rearranged, and of these the percentage with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
WHITE = b" \t\n\v\f\r"
#: Bytes that continue a code point in UTF-8.
CONTINUING = bytes(range(0x80, 0xC0))


def code_points(text: bytes) -> int:
    return len(text.translate(None, CONTINUING))


class UnitTree:
    """Units and code points of the blocks of ``text`` (UTF-8) in one Fenwick tree."""

    def __init__(self, text: bytes, block: int = BLOCK) -> None:
        self.text, self.block = text, block
        self.size = -(-len(text) // block)
        self.units, self.points = [0] * (self.size + 1), [0] * (self.size + 1)
        self.n_units = 0
        for node in range(1, self.size + 1):
            end = node * block
            part = text[end - block : end]
            ends = len(split_words(part))
            if end < len(text):
                ends -= part[-1] not in WHITE and text[end] not in WHITE  # the last word goes on
            else:
                ends += part[-1] in WHITE  # white space at the end is a unit of its own
            self.n_units += ends
            self.units[node] += ends
            self.points[node] += code_points(part)
            above = node + (node & -node)
            if above <= self.size:
                self.units[above] += self.units[node]
                self.points[above] += self.points[node]

    def cut(self, n: int) -> tuple[int, int]:
        """Bytes and code points of the first ``n`` units."""
        if n == 0:
            return 0, 0
        blocks = points = 0
        step = 1 << self.size.bit_length()
        while step := step >> 1:
            if blocks + step <= self.size and self.units[blocks + step] < n:
                blocks += step
                n -= self.units[blocks]
                points += self.points[blocks]
        start = blocks * self.block
        place = len(self.text)
        for nth, word in enumerate(WORD.finditer(self.text, start, start + self.block), 1):
            if nth == n:
                place = word.end()
                break
        return place, points + code_points(self.text[start:place])


def rearrange(key: int | None, text: bytes | None, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> tuple:
    """``(units, form, code points of the prefix, of the middle, output)`` of one text."""
    text = text or b""
    tree = UnitTree(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, other, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chance % 100 >= rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return tree.n_units, "plain", None, None, text
    (first, before), (last, within) = map(tree.cut, sorted((one % (tree.n_units + 1), other % (tree.n_units + 1))))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:last], SUFFIX + text[last:]
    if order % 100 < suffix_first:
        return tree.n_units, "spm", before, within - before, suffix + prefix + middle
    return tree.n_units, "psm", before, within - before, prefix + suffix + middle


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` made ``output`` from."""
    if form == "plain":
        return output
    outer, middle = output.split(MIDDLE)
    if form == "psm":
        prefix, suffix = outer[len(PREFIX) :].split(SUFFIX)
    else:
        suffix, prefix = outer[len(SUFFIX) :].split(PREFIX)
    return prefix + middle + suffix


def fill_in_middle(texts: DataFrame, key: str, text: str, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``key``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` (UTF-8) of every text.

    ``form`` is ``spm`` (suffix, prefix, middle), ``psm`` (prefix, suffix,
    middle) or ``plain``, a text left as it is.  Cuts and form depend on
    ``seed`` and the key alone, so repeated rows give equal results.  NULL texts
    count as empty; empty texts and texts that hold one of the marks stay plain.
    """
    kind = texts.schema[key].dataType.simpleString()

    def record(key, text) -> Iterator[tuple]:
        yield key, *rearrange(key, text, seed, rearranged, suffix_first)

    slim = texts.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    made = map_records(slim, record, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumnRenamed("key", key)


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forms, cuts and digests of the rearranged ``documents``, and of the texts rebuilt from them."""
    made = fill_in_middle(storage.read(spark, source_dir, "documents"), "doc_id", "text")
    rebuilt = column_of(lambda output, form: hashlib.sha256(restore(output, form)).hexdigest(), "string", "output", "form")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), rebuilt.alias("restored_sha256"))
