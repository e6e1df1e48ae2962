"""Documents that contain benchmark passages, by greedy string tiling.

Documents and benchmark items that share a seed of consecutive words are
compared.  The longest runs of words that both have are marked as tiles, then
the next longest among the words that are still free, down to the seed length.
The share of an item's words under tiles is its coverage; as tiles may lie in
any order, a passage whose sentences were moved around is found as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import WordHashes, map_records, map_stream, shingles

#: Words of a seed, and of the shortest tile.  Shorter items are not looked for.
SEED_WORDS = 5
#: Share of an item's words from which on a document counts as contaminated.
COVERAGE = 0.6
#: Bits of the filter that drops most seeds no item has, before the exact join.
FILTER_BITS = 1 << 26

TOKEN = re.compile(r"\w+")
BASE = 0x9E3779B97F4A7C15


def word_ids(hashes: WordHashes, text: str | None) -> np.ndarray:
    """Hashes of the words of ``text`` without case and punctuation."""
    return hashes.of(TOKEN.findall(text.lower())) if text else np.zeros(0, np.uint64)


class RollingHash:
    """Hashes of all runs of any length in a sequence, each from two prefix sums."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(words) + 1, BASE, np.uint64), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])
        self.shift = powers[::-1]

    def runs(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:n]) * self.shift[:n]


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """``(start in item, start in text, length)`` of the tiles, longest first.

    Both sequences are padded to one length, so that equal runs have equal
    hashes wherever they lie; a match counts only once its words were compared.
    """
    n = max(len(item), len(text))
    pad = lambda words: np.concatenate([words, np.zeros(n - len(words), np.uint64)])
    item_hash, text_hash = RollingHash(pad(item)), RollingHash(pad(text))
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found: list[tuple[int, int, int]] = []
    # No tile is longer than the longest stretch of seeds in a row.
    seeds = np.isin(text_hash.runs(shortest)[: max(0, len(text) - shortest + 1)], item_hash.runs(shortest)[: max(0, len(item) - shortest + 1)])
    gaps = np.flatnonzero(np.concatenate([[True], ~seeds, [True]]))
    length = min(len(item), int(np.diff(gaps).max()) - 1 + shortest - 1) if seeds.any() else 0
    while length >= shortest:
        own = free_runs(free_item, length)
        if not len(own):
            length = min(length - 1, longest_run(free_item))
            continue
        places = free_runs(free_text, length)
        ours, theirs = item_hash.runs(length)[own], text_hash.runs(length)[places]
        both = np.isin(theirs, ours)
        places, theirs = places[both], theirs[both]
        # Every turn marks a tile or is done with all places of one hash.
        while len(places):
            start, same = int(places[0]), own[ours == theirs[0]]
            match = next((i for i in same.tolist() if np.array_equal(item[i : i + length], text[start : start + length])), None)
            if match is None:
                left = theirs != theirs[0]
            else:
                free_item[match : match + length] = free_text[start : start + length] = False
                found.append((match, start, length))
                apart = np.abs(own - match) >= length
                own, ours = own[apart], ours[apart]
                left = places >= start + length
            places, theirs = places[left], theirs[left]
        length -= 1
    return found


def free_runs(free: np.ndarray, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` places that are free."""
    total = np.concatenate([[0], np.cumsum(free)])
    return np.flatnonzero(total[length:] - total[: len(total) - length] == length)


def longest_run(free: np.ndarray) -> int:
    """Length of the longest stretch of free places."""
    return int(np.diff(np.flatnonzero(np.concatenate([[True], ~free, [True]]))).max()) - 1


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each residue of the seeds; its size is fixed, however many seeds there are."""
    place = F.pmod("seed", F.lit(FILTER_BITS))
    words = seeds.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(seed, {FILTER_BITS}) % 64 as int))")).alias("bits"))
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words.toLocalIterator():
        filled[word] = bits
    return filled.view(np.uint8)


def contaminated(texts: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, coverage: float = COVERAGE) -> DataFrame:
    """``key``, ``item_key``, ``coverage`` and ``longest`` (words) of all pairs with at least this coverage.

    Only pairs that share enough runs of five words to reach the coverage are
    compared; case and punctuation do not count.  Rows that repeat a key are
    compared each on its own, and so are such items.  Empty and NULL texts and items match nothing.
    """
    kind, item_kind = texts.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    hashes = WordHashes()

    def item_words(item, text) -> Iterator[tuple]:
        words = word_ids(hashes, text)
        if len(words) >= SEED_WORDS:
            yield item, words.view(np.int64).tolist(), shingles(words, SEED_WORDS).view(np.int64).tolist()

    slim_items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    known = storage.stored(map_records(slim_items, item_words, f"item {item_kind}, item_words array<long>, seeds array<long>"), "items")
    seeds = known.select("item", F.size("item_words").alias("size"), F.explode("seeds").alias("seed")).groupBy("item", "size", "seed").agg(F.count("*").alias("times"))
    bits = texts.sparkSession.sparkContext.broadcast(seed_filter(seeds))

    def text_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        hashes = WordHashes()
        for key, text in rows:
            words = word_ids(hashes, text)
            if len(words) < SEED_WORDS:
                continue
            own = shingles(words, SEED_WORDS).view(np.int64)
            place = own & (FILTER_BITS - 1)
            hits = own[(bits.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
            if len(hits):
                yield key, words.view(np.int64).tolist(), np.unique(hits).tolist()

    slim = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    suspects = storage.stored(map_stream(slim, text_words, f"key {kind}, words array<long>, seeds array<long>"), "suspects")
    shared = suspects.select("key", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("key", "item", "size").agg(F.sum("times").alias("times"))
    # A tile of n words has n - 4 seeds, at least a fifth of n; fewer shared seeds cannot cover enough of the item.
    pairs = shared.where(F.col("times") * SEED_WORDS >= coverage * F.col("size")).select("key", "item")

    def compare(key, item, words, item_words) -> Iterator[tuple]:
        found = tiles(np.array(item_words, np.int64).view(np.uint64), np.array(words, np.int64).view(np.uint64))
        share = sum(length for _, _, length in found) / len(item_words)
        if share >= coverage:
            yield key, item, share, found[0][2]

    both = pairs.join(suspects.select("key", "words"), "key").join(known.select("item", "item_words"), "item")
    result = map_records(both.select("key", "item", "words", "item_words"), compare, f"key {kind}, item {item_kind}, coverage double, longest int")
    return result.select(F.col("key").alias(key), F.col("item").alias(item_key), "coverage", "longest")


def leaked_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items."""
    documents, benchmark = (storage.read(spark, source_dir, name) for name in ("documents", "benchmark"))
    return contaminated(documents, "doc_id", "text", benchmark, "item_id", "text")
