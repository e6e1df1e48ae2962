"""Secrets in texts: fixed patterns, and strings whose characters look random.

Patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Other candidates are long unbroken strings.  A window
slides over the parts of a candidate that stay within one character class, and
its Shannon entropy is kept up to date from the counts of the character that
enters and the one that leaves.  Windows at or above the class's threshold
merge into a span, unless the allow list names the string as harmless, or the
span lies in words and names or is a stand-in of documentation.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import map_records

KINDS = ("assign", "access", "hex", "entropy")
BASE_KINDS = KINDS[:3]
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Shortest assigned value that counts.
SHORTEST_VALUE = 8

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


class CharacterClass(NamedTuple):
    """A window of ``width`` characters that all match ``run`` is suspicious from ``bits`` a character on."""

    run: re.Pattern
    width: int
    bits: float


#: Random strings reach about 3.3 (hexadecimal) and 4.1 bits (letters and digits) over such windows.
CLASSES = (
    CharacterClass(re.compile(r"[0-9a-f]+|[0-9A-F]+"), 24, 3.0),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_-]+"), 20, 3.7),
)

#: Harmless strings: no mix of letters and digits, identifiers in UUID form, paths and names of words.
ALLOWED = (
    re.compile(r"[^0-9]*|[^A-Za-z]*"),
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r"/?(([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})([/_=+-]+|$))+"),
)
#: Parts of made-up keys in documentation.
STAND_IN = re.compile(r"example|sample|placeholder|changeme|x{6}|0{8}|12345678|abcdefgh", re.I)
PIECE = re.compile(r"[^/=_-]+")
PLAIN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}")
#: A run of words such as ``HttpClient4Factory``, and its words.
NAMING = re.compile(r"([A-Z]?[a-z]+|[A-Z]+)+([0-9]{1,4}([A-Z]?[a-z]+|[A-Z]+)*)?")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Letters that the words of such a run have on average at least; those of random strings are shorter.
WORD_LETTERS = 3.5
#: Characters outside words and names from which on a span counts as random.
SHORTEST_RANDOM = 16


def random_windows(text: str, width: int, bits: float) -> list[tuple[int, int]]:
    """Merged ranges of the windows of ``text`` whose entropy is at least ``bits``."""
    if len(text) < width:
        return []
    weight = [0.0] + [n * math.log2(n) for n in range(1, width + 1)]
    # With counts c of a window of w characters, entropy = log2(w) - sum(c log2 c) / w.
    most = width * (math.log2(width) - bits) + 1e-9
    counts: dict[str, int] = {}
    total = 0.0
    ranges: list[tuple[int, int]] = []
    for end, entering in enumerate(text, 1):
        n = counts.get(entering, 0)
        counts[entering] = n + 1
        total += weight[n + 1] - weight[n]
        if end > width:
            leaving = text[end - width - 1]
            n = counts[leaving]
            counts[leaving] = n - 1
            total += weight[n - 1] - weight[n]
        if end >= width and total <= most:
            if ranges and ranges[-1][1] >= end - width:
                ranges[-1] = (ranges[-1][0], end)
            else:
                ranges.append((end - width, end))
    return ranges


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``ranges`` in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def is_naming(piece: str) -> bool:
    """Whether ``piece`` is a word, a number or a run of words with at most one short number."""
    if PLAIN.fullmatch(piece):
        return True
    words = WORD.findall(piece)
    return bool(NAMING.fullmatch(piece)) and sum(map(len, words)) >= WORD_LETTERS * len(words)


def is_harmless(value: str, start: int, end: int) -> bool:
    """Whether the span of ``value`` is part of an address, a path or a name, or a made-up key of documentation."""
    pieces = [m[0] for m in PIECE.finditer(value) if m.start() < end and start < m.end()]
    return sum(len(piece) for piece in pieces if not is_naming(piece)) < SHORTEST_RANDOM or is_stand_in(value, start, end)


def is_stand_in(value: str, start: int, end: int) -> bool:
    """Whether the span of ``value`` is a made-up key of documentation.

    Plain words beside a key say nothing about it, and a marked piece vouches
    for no more than a window's length of other pieces.
    """
    pieces = [m[0] for m in PIECE.finditer(value) if m.start() < end and start < m.end()]
    if all(PLAIN.fullmatch(piece) for piece in pieces):
        return any(map(STAND_IN.search, pieces))
    pieces = [piece for piece in pieces if not PLAIN.fullmatch(piece)]
    others = [len(piece) for piece in pieces if not STAND_IN.search(piece)]
    shortest = min(kind.width for kind in CLASSES)
    return len(others) < len(pieces) and sum(others) <= shortest and max(others, default=0) < shortest


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then by kind.

    Positions count code points and ``end`` is exclusive.  Spans of different
    kinds may overlap; an ``entropy`` span that a pattern covers is left out.
    """
    if not text:
        return []
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = merged([span[1:] for span in spans])
    for candidate in CANDIDATE.finditer(text):
        value = candidate[0]
        if value.isalpha() or any(allowed.fullmatch(value) for allowed in ALLOWED):
            continue
        found = [
            (run.start() + start, run.start() + end)
            for kind in CLASSES
            for run in kind.run.finditer(value)
            for start, end in random_windows(run[0], kind.width, kind.bits)
        ]
        found = [(candidate.start() + start, candidate.start() + end) for start, end in merged(found) if not is_harmless(value, start, end)]
        spans += [("entropy", *span) for span in found if not any(a <= span[0] and span[1] <= b for a, b in known)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan_secrets(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``spans`` (kind, start, end) of every row; NULL and empty texts have none."""
    kind = texts.schema[key].dataType.simpleString()
    slim = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = map_records(slim, lambda key, text: [(key, find_secrets(text))], f"key {kind}, spans {SPANS}")
    return found.withColumnRenamed("key", key)


def redact(text: str | None) -> str | None:
    """``text`` with every secret replaced by ``[REDACTED]``; overlapping secrets become one."""
    spans = merged([span[1:] for span in find_secrets(text)])
    for start, end in reversed(spans):
        text = f"{text[:start]}[REDACTED]{text[end:]}"
    return text


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    spans = scan_secrets(storage.read(spark, source_dir, "documents"), "doc_id", "text")
    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    listed = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
