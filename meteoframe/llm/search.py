"""Ranked search for the documents that fit a text best, over bit-sliced signatures.

Every document is a column in a block of bits.  A term sets a few rows of that
column, and sets others if it occurs twice, three times and more, so reading the
rows of a term tells for all documents of the block at once how often it may
occur.  That never comes out too low.  The weighted sum over a query's terms is
thus an upper bound of each score, and only documents whose bound reaches the
lowest score still wanted are fetched and scored exactly.

Documents with about as many terms share a block, whose number of rows suits
them; short and long ones are then equally well told apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import WordHashes, map_records, map_stream, mixed

#: Occurrences from which on a term sets its next group of rows.
STEPS = (1, 2, 3, 5, 9, 17)
#: Rows that a term sets for each step, and rows of a block for each entry of its documents.
ROWS_SET, ROWS_FOR_ENTRY = 4, 16
#: Bits of a block, and the most rows and documents it has.
BLOCK_BITS, MOST_ROWS, MOST_DOCUMENTS = 1 << 21, 1 << 21, 4096
#: Terms whose document counts a task holds before it passes them on.
COUNTED_TERMS = 300_000
#: Terms and queries that one pass over the index looks up.
TERMS_AT_ONCE, QUERIES_AT_ONCE = 50_000, 1000
#: Values that a task works out at a time for one block.
CELLS = 1 << 21

#: ASCII letters in lower case, digits and all bytes outside ASCII stay; others part terms.
LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII; A to Z count as lower case."""
    return text.translate(LETTERS).split() if text else []


#: What tells the rows of one step from those of another.
STEP_SALTS = np.array([(step + 1) * 0x9E3779B97F4A7C15 % (1 << 64) for step in range(len(STEPS))], np.uint64)


def slice_rows(terms: np.ndarray, steps: np.ndarray | int, n_rows: int) -> np.ndarray:
    """The rows (one line per term) that ``terms`` (hashes) set at these steps in a block of ``n_rows``."""
    scattered = mixed(terms + STEP_SALTS[steps])
    shifts = np.arange(ROWS_SET, dtype=np.uint64) * np.uint64(16)
    return ((scattered[:, None] >> shifts) & np.uint64(n_rows - 1)).astype(np.int64)


class Block:
    """Signatures of documents that are still being added."""

    def __init__(self, n_rows: int) -> None:
        self.n_rows, self.size = n_rows, max(8, min(MOST_DOCUMENTS, BLOCK_BITS // n_rows))
        self.slices = np.zeros((n_rows, self.size // 8), np.uint8)
        self.keys: list = []
        self.lengths: list[int] = []

    def add(self, key, length: int, rows: np.ndarray) -> None:
        column, bit = divmod(len(self.keys), 8)
        self.slices[rows, column] |= np.uint8(128 >> bit)
        self.keys.append(key)
        self.lengths.append(length)

    def record(self) -> tuple:
        return self.keys, self.lengths, self.slices[:, : -(-len(self.keys) // 8)].tobytes(), None, None


def build_index(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Blocks of signatures (``keys``, ``lengths``, ``slices``) and, in rows of their own, how many ``docs`` hold each ``term``.

    Texts without a term are left out, so are NULL ones.
    """
    kind = texts.schema[key].dataType.simpleString()

    def index(rows: Iterator[tuple]) -> Iterator[tuple]:
        hashes, blocks, docs = WordHashes(), {}, Counter()
        for key, text in rows:
            counts = Counter(terms_of(text))
            if not counts:
                continue
            docs.update(counts.keys())
            terms, times = hashes.of(list(counts)), np.fromiter(counts.values(), np.int64, len(counts))
            held, steps = np.nonzero(times[:, None] >= STEPS)
            n_rows = min(MOST_ROWS, max(64, 1 << (ROWS_FOR_ENTRY * len(held) - 1).bit_length()))
            block = blocks.get(n_rows) or blocks.setdefault(n_rows, Block(n_rows))
            block.add(key, int(times.sum()), slice_rows(terms[held], steps, n_rows).ravel())
            if len(block.keys) == block.size:
                yield blocks.pop(n_rows).record()
            if len(docs) >= COUNTED_TERMS:
                yield from ((None, None, None, term, n) for term, n in docs.items())
                docs.clear()
        yield from (block.record() for block in blocks.values())
        yield from ((None, None, None, term, n) for term, n in docs.items())

    slim = texts.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return map_stream(slim, index, f"keys array<{kind}>, lengths array<long>, slices binary, term binary, docs long")


class Weights:
    """The terms of some queries with their weights, and the measure of a document's length."""

    def __init__(self, queries: list[tuple[tuple[bytes, ...], tuple[int, ...]]], n_docs: int, n_terms: int) -> None:
        self.n_docs, self.n_terms = n_docs, n_terms
        self.of_query = [dict(zip(terms, (math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in docs))) for terms, docs in queries]
        numbers: dict[bytes, int] = {}
        self.places = [np.array([numbers.setdefault(term, len(numbers)) for term in weights], np.int64) for weights in self.of_query]
        self.values = [np.array(list(weights.values()), float) for weights in self.of_query]
        self.terms = WordHashes().of(list(numbers))

    def damping(self, length):
        return 50 + 50 * length * self.n_docs // self.n_terms

    def score(self, query: int, counts: Counter, length: int) -> int:
        """The score of a document for one query."""
        damping = 20 * self.damping(length)
        held = ((weight, counts[term]) for term, weight in self.of_query[query].items() if term in counts)
        return sum(weight * (1_000_000_000 * times // (1000 * times + damping)) for weight, times in held)

    def bounds(self, lengths: list[int], slices: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """``(first document, bounds)`` for parts of a block; ``bounds`` has a line per query and no score above it."""
        bits = np.frombuffer(slices, np.uint8).reshape(-1, -(-len(lengths) // 8))
        width = max(1, CELLS // max(len(self.terms), len(self.places)) // 8)
        rows = [slice_rows(self.terms, step, len(bits)) for step in range(len(STEPS))]
        for first in range(0, bits.shape[1], width):
            part = bits[:, first : first + width]
            length = np.array(lengths[8 * first : 8 * (first + width)], np.int64)
            damping = 20 * self.damping(length)
            gains, gained, held = np.zeros((len(self.terms), len(length))), 0, np.uint8(255)
            for step, most in zip(rows, [*(later - 1 for later in STEPS[1:]), None]):
                held = np.bitwise_and.reduce(part[step], axis=1) & held
                times = length if most is None else np.minimum(length, most)
                gain = 1_000_000_000 * times // (1000 * times + damping)
                gains += np.unpackbits(held, axis=1, count=len(length)) * (gain - gained).astype(float)
                gained = gain
            yield 8 * first, np.stack([values @ gains[places] for places, values in zip(self.places, self.values)])


def known_terms(queries: DataFrame, key: str, text: str, index: DataFrame) -> DataFrame:
    """``key`` and ``terms`` (``term``, ``docs``) of all queries that have a term of the index."""
    kind = queries.schema[key].dataType.simpleString()
    slim = queries.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    terms = map_records(slim, lambda key, text: ((key, term) for term in set(terms_of(text))), f"key {kind}, term binary").distinct()
    docs = index.where("term IS NOT NULL").select("term", "docs").join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("docs").alias("docs"))
    return terms.join(docs, "term").groupBy("key").agg(F.collect_list(F.struct("term", "docs")).alias("terms"))


def in_parts(queries: DataFrame) -> Iterator[tuple[list, list]]:
    """Keys and terms of the queries, as many at a time as one pass over the index takes."""
    keys, terms, size = [], [], 0
    for key, found in queries.toLocalIterator():
        if keys and (len(keys) >= QUERIES_AT_ONCE or size + len(found) > TERMS_AT_ONCE):
            yield keys, terms
            keys, terms, size = [], [], 0
        keys.append(key)
        terms.append(tuple(zip(*((bytes(term), docs) for term, docs in found))))
        size += len(found)
    if keys:
        yield keys, terms


def highest_bounds(blocks: DataFrame, weights: Weights, kind: str, k: int) -> DataFrame:
    """``query`` and ``key`` of the ``k`` documents with the highest bounds for each query."""

    def highest(rows: Iterator[tuple]) -> Iterator[tuple]:
        n = len(weights.of_query)
        values, names = np.zeros((n, 0)), np.zeros((n, 0), object)
        for keys, lengths, slices in rows:
            own = np.empty(len(keys), object)
            own[:] = keys
            for first, bounds in weights.bounds(lengths, slices):
                values = np.concatenate([values, bounds], axis=1)
                names = np.concatenate([names, np.broadcast_to(own[first : first + bounds.shape[1]], bounds.shape)], axis=1)
                if values.shape[1] > k:
                    best = np.argpartition(values, -k, axis=1)[:, -k:]
                    values, names = np.take_along_axis(values, best, 1), np.take_along_axis(names, best, 1)
        for query, place in zip(*np.nonzero(values)):
            yield int(query), names[query, place], float(values[query, place])

    found = map_stream(blocks, highest, f"query int, key {kind}, bound double")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound")))
    return found.withColumn("nth", nth).where(F.col("nth") <= k).select("query", "key")


def not_excluded(blocks: DataFrame, weights: Weights, kind: str, least: dict[int, int]) -> DataFrame:
    """``query`` and ``key`` of all documents whose bound reaches the ``least`` score wanted for a query."""
    floors = np.array([[least.get(query, 1)] for query in range(len(weights.of_query))], float)

    def reaching(keys, lengths, slices) -> Iterator[tuple]:
        for first, bounds in weights.bounds(lengths, slices):
            for query, place in zip(*np.nonzero(bounds >= floors)):
                yield int(query), keys[first + place]

    return map_records(blocks, reaching, f"query int, key {kind}")


def scored(pairs: DataFrame, texts: DataFrame, weights: Weights, kind: str) -> DataFrame:
    """``query``, ``key`` and exact ``score`` of the pairs with a score above 0."""
    wanted = storage.stored(pairs.groupBy("key").agg(F.collect_set("query").alias("queries")), "wanted")

    def score(key, text, queries) -> Iterator[tuple]:
        counts = Counter(terms_of(text))
        length = counts.total()
        for query in queries if length else ():
            if value := weights.score(query, counts, length):
                yield query, key, value

    both = storage.narrowed(texts, wanted, "key").join(wanted, "key").select("key", "text", "queries")
    return map_records(both, score, f"query int, key {kind}, score long")


def search(texts: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, k: int = 50) -> DataFrame:
    """``query_key``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` best texts for every query.

    A score sums, over the different terms of the query, the term's weight times
    a share that grows with its occurrences and falls with the text's length;
    equal scores rank by ascending key.  Texts that score 0 are left out, so a
    query may have fewer than ``k`` rows or none.  NULL and empty texts and
    queries have no terms.  Queries with one key count as one query that has the
    terms of all of them.  Texts with one key are ranked each on its own; those
    without a key count in the statistics but are not ranked.  The two tables
    may have equal column names, as long as the two keys are named differently.
    """
    spark, kind = texts.sparkSession, texts.schema[key].dataType.simpleString()
    slim = texts.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    index = storage.stored(build_index(slim, "key", "text"), "index")
    blocks = index.where("keys IS NOT NULL").select("keys", "lengths", "slices")
    n_docs, n_terms = blocks.selectExpr("sum(size(keys))", "sum(aggregate(lengths, 0L, (total, n) -> total + n))").first()

    query_kind = queries.schema[query_key].dataType.simpleString()
    schema = f"query_key {query_kind}, key {kind}, score long"
    found = spark.createDataFrame([], schema)
    for names, terms in in_parts(storage.stored(known_terms(queries, query_key, query_text, index), "queries")):
        weights = Weights(terms, n_docs, n_terms)
        first = scored(highest_bounds(blocks, weights, kind, k), slim, weights, kind)
        kth = first.groupBy("query").agg(F.sort_array(F.collect_list("score"), False).alias("scores")).where(F.size("scores") >= k)
        least = dict(kth.select("query", F.element_at("scores", k)).collect())
        best = scored(not_excluded(blocks, weights, kind, least), slim, weights, kind)
        nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
        best = best.withColumn("nth", nth).where(F.col("nth") <= k)
        named = map_records(best.select("query", "key", "score"), lambda query, key, score, names=names: [(names[query], key, score)], schema)
        found = found.unionByName(storage.stored(named, "found"))
    rank = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "key"))
    return found.select(F.col("query_key").alias(query_key), rank.alias("rank"), F.col("key").alias(key), "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 ``documents`` that fit each item of ``benchmark`` best."""
    documents, benchmark = (storage.read(spark, source_dir, name) for name in ("documents", "benchmark"))
    return search(documents, "doc_id", "text", benchmark, "item_id", "text")
