"""Long passages that several documents share, found with compressed FM-indexes.

Equal windows of words must meet without comparing every document with every
other.  Each window is known by its anchor, the smallest hash among its runs of
eight words.  Neighbouring windows mostly have the same anchor, so a document
is a short row of segments, and only segments whose anchor another document has
as well are looked at.

Anchors are dealt out to shards.  A shard builds an FM-index over its segments:
the Burrows-Wheeler transform of their words in a wavelet matrix with packed
bits.  Segments are then searched backwards, word by word; once a match is as
long as a window it is held at that length, and the rows it covers in the index
tell the smallest document that has the same words.

An anchor with very many different segments, such as that of a passage quoted in
a large part of all documents, would fill a shard.  Its windows are compared by
128-bit fingerprints instead, which spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import WordHashes, map_records, map_stream, shingles, split_words

WINDOW = 50
ANCHOR_WORDS = 8
#: Words of the segments that one index holds.
INDEX_WORDS = 1 << 20
#: Different segments of one anchor that an index takes.
ANCHOR_SEGMENTS = 10_000


def segments(words: np.ndarray, window: int = WINDOW) -> Iterator[tuple[int, int, int]]:
    """``(anchor, first, n)``: ``n`` windows in a row from word ``first`` on that have the same anchor."""
    runs = shingles(words, ANCHOR_WORDS)
    width = window - ANCHOR_WORDS + 1
    n_windows = len(words) - window + 1
    if n_windows < 1:
        return
    # The smallest of 2, 4, 8 ... hashes in a row, and of two such stretches that overlap.
    least, size = runs, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    anchors = np.minimum(least[:n_windows], least[width - size :])
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    for first, end in zip(starts.tolist(), [*starts[1:].tolist(), n_windows]):
        yield int(anchors[first].view(np.int64)), first, end - first


#: For every bit of a word a mask of the bits below it.
BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletMatrix:
    """A sequence of numbers as one packed bit vector per binary digit."""

    def __init__(self, values: np.ndarray, n_symbols: int) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for digit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (values >> digit & 1).astype(bool)
            bits = np.zeros(len(values) // 64 * 8 + 8, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            bits[: len(packed)] = packed
            words = bits.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((digit, words, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the prefixes up to ``places`` end among the ``symbols`` of the fully sorted digits.

        ``places`` may have several rows, each with a place for every symbol.
        """
        for digit, words, before, zeros in self.levels:
            block = places >> 6
            ones = before.take(block)
            ones += np.bitwise_count(words.take(block) & BELOW.take(places & 63))
            places = np.where((symbols >> digit & 1).astype(bool), ones + zeros, places - ones)
        return places


class FMIndex:
    """Backward search over the words of ``texts``, each of which belongs to an ``owner``.

    Suffixes are sorted by their first ``window`` words at least, which is all
    that matches up to that length need.
    """

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, window: int = WINDOW) -> None:
        self.window = window
        lengths = np.array([len(text) for text in texts])
        ends = np.cumsum(lengths + 1)
        joined = np.concatenate([np.append(text, np.uint64(0)) for text in texts])
        last = np.zeros(len(joined), bool)
        last[ends - 1] = True
        self.words, numbers = np.unique(joined[~last], return_inverse=True)
        symbols = np.zeros(len(joined), np.int64)  # 0 ends a text
        symbols[~last] = numbers + 1

        ranks, depth, at_window = symbols, 1, None
        spans = {1: symbols}
        while depth <= window:
            ranks = self._joined_ranks(ranks, ranks, depth)
            depth *= 2
            spans[depth] = ranks
        # The order by exactly `window` words, put together from powers of two.
        covered = 0
        for size in sorted(spans, reverse=True):
            while covered + size <= window:
                at_window = spans[size] if at_window is None else self._joined_ranks(at_window, spans[size], covered)
                covered += size
        order = np.argsort(ranks, kind="stable")
        classes = at_window[order]
        starts = np.flatnonzero(np.diff(classes, prepend=-1))
        self.class_of = np.cumsum(np.diff(classes, prepend=-1) != 0) - 1
        self.class_starts, self.class_ends = starts, np.append(starts[1:], len(order))
        self.class_owner = np.minimum.reduceat(np.repeat(owners, lengths + 1)[order], starts)

        self.transform = WaveletMatrix(symbols[order - 1], len(self.words) + 1)
        every = np.arange(len(self.words) + 1)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(every)))[:-1]])
        self.jump = smaller - self.transform.descend(every, np.zeros(len(every), np.int64))

    @staticmethod
    def _joined_ranks(front: np.ndarray, back: np.ndarray, distance: int) -> np.ndarray:
        """Ranks by ``front`` first and then by ``back`` at this distance; beyond the end is smallest."""
        later = np.zeros(len(front), np.int64)
        later[: max(0, len(front) - distance)] = back[distance:] + 1
        return np.unique(front * (int(later.max()) + 1) + later, return_inverse=True)[1]

    def window_owners(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """For every window of every text the smallest owner of the same words, or -1 if the index lacks them.

        All texts advance together, from their last word to their first.  A
        match that breaks leaves the windows over that place without an owner.
        """
        order = np.argsort([-len(text) for text in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        place = np.minimum(np.searchsorted(self.words, flat), len(self.words) - 1)
        symbols = np.where(self.words[place] == flat, place + 1, -1)
        ends = np.cumsum(lengths)
        found = np.full(len(flat), -1, np.int64)
        low, high = np.zeros(len(texts), np.int64), np.full(len(texts), len(self.class_of))
        matched = np.zeros(len(texts), np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = int(np.searchsorted(-lengths, -step, side="right"))
            at = ends[:active] - step
            symbol = symbols[at]
            known = symbol > 0
            symbol = np.where(known, symbol, 0)
            below, above = self.jump[symbol] + self.transform.descend(symbol, np.stack([low[:active], high[:active]]))
            alive = known & (below < above)
            matched[:active] = np.where(alive, matched[:active] + 1, 0)
            low[:active] = np.where(alive, below, 0)
            high[:active] = np.where(alive, above, len(self.class_of))
            full = np.flatnonzero(matched[:active] >= self.window)
            classes = self.class_of[low[full]]
            found[at[full]] = self.class_owner[classes]
            # Held at the window's length: all rows that agree in so many words.
            low[full], high[full] = self.class_starts[classes], self.class_ends[classes]
        out: list[np.ndarray] = [found[:0]] * len(texts)
        for i, end, length in zip(order.tolist(), ends.tolist(), lengths.tolist()):
            out[i] = found[end - length : end - min(length, self.window - 1)]
        return out


def segment_rows(texts: DataFrame) -> DataFrame:
    """``anchor``, ``print``, ``key``, ``first`` and ``n`` (windows) of all segments.

    ``print`` is a hash of the segment's words, compared among those of one anchor only.
    """

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        hashes = WordHashes()
        for key, text in rows:
            words = hashes.of(split_words(text))
            for anchor, first, n in segments(words):
                content = words[first : first + n + WINDOW - 1].tobytes()
                yield anchor, xxhash.xxh3_64_intdigest(content) - (1 << 63), key, first, n

    return map_stream(texts, cut, f"anchor long, print long, key {texts.schema['key'].dataType.simpleString()}, first int, n int")


def with_lists(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """``key``, ``text`` and ``segments`` of the texts that ``lists`` has segments of."""
    return storage.narrowed(texts, lists, "key").join(lists, "key").select("key", "text", "segments")


def owners_by_index(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``anchor``, ``print`` and ``owners`` (per window the smallest key) of the segments ``wanted``."""
    hashes = WordHashes()
    kind = texts.schema["key"].dataType.simpleString()
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "print", "first", "n")).alias("segments"))
    lists = storage.stored(lists, "lists")

    def cut(key, text, segments) -> Iterator[tuple]:
        words = hashes.of(split_words(text)).view(np.int64)
        for part in segments:
            yield part["anchor"], part["print"], key, words[part["first"] : part["first"] + part["n"] + WINDOW - 1].tolist()

    cut_out = map_records(with_lists(texts, lists), cut, f"anchor long, print long, key {kind}, words array<long>")

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        def answered(shard: list[tuple]) -> Iterator[tuple]:
            parts = [np.array(words, np.int64).view(np.uint64) for *_, words in shard]
            index = FMIndex(parts, np.array([key for _, _, key, _ in shard], np.int64))
            for (anchor, print_, _, _), owners in zip(shard, index.window_owners(parts)):
                yield anchor, print_, owners.tolist()

        shard, size = [], 0
        for row in rows:
            # Rows come by anchor; a shard ends between two of them.
            if size >= INDEX_WORDS and row[0] != shard[-1][0]:
                yield from answered(shard)
                shard, size = [], 0
            shard.append(row)
            size += len(row[3])
        if shard:
            yield from answered(shard)

    return map_stream(cut_out.repartition("anchor").sortWithinPartitions("anchor"), search, "anchor long, print long, owners array<long>")


def repeats_by_print(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``key`` and ``start`` of the windows of the segments ``wanted`` that a smaller key has as well."""
    hashes = WordHashes()
    kind = texts.schema["key"].dataType.simpleString()
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("segments"))
    lists = storage.stored(lists, "lists")

    def prints(key, text, segments) -> Iterator[tuple]:
        words = hashes.of(split_words(text))
        for part in segments:
            for start in range(part["first"], part["first"] + part["n"]):
                yield xxhash.xxh3_128_digest(words[start : start + WINDOW].tobytes()), key, start

    windows = storage.stored(map_records(with_lists(texts, lists), prints, f"print binary, key {kind}, start int"), "windows")
    owners = windows.groupBy("print").agg(F.min("key").alias("owner"), F.max("key").alias("last")).where("owner < last")
    return windows.join(owners, "print").where("owner < key").select("key", "start")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``key`` and ``starts`` (word numbers) of all windows whose words a text with a smaller key has as well."""
    rows = storage.stored(segment_rows(texts), "segments")
    shared = rows.groupBy("anchor").agg(F.min("key").alias("smallest"), F.max("key").alias("largest")).where("smallest < largest")
    shared = storage.stored(shared.select("anchor"), "shared")
    rows = storage.stored(storage.narrowed(rows, shared, "anchor").join(shared, "anchor"), "segments")

    # Equal segments are indexed once, for the smallest key that has them.
    distinct = rows.groupBy("anchor", "print").agg(F.min(F.struct("key", "first", "n")).alias("own")).select("anchor", "print", "own.*")
    distinct = storage.stored(distinct, "distinct")
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > ANCHOR_SEGMENTS).select("anchor")
    crowded = storage.stored(crowded, "crowded")
    owners = storage.stored(owners_by_index(distinct.join(crowded, "anchor", "left_anti"), texts), "owners")
    repeated = F.filter(F.transform("owners", lambda owner, nth: F.when(owner < F.col("key"), F.col("first") + nth)), lambda start: start.isNotNull())
    found = rows.join(owners, ["anchor", "print"]).select("key", repeated.alias("starts")).where(F.size("starts") > 0)
    if not crowded.isEmpty():
        single = repeats_by_print(rows.join(crowded, "anchor"), texts)
        found = found.unionByName(single.select("key", F.array("start").alias("starts")))
    return found.groupBy("key").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeats(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept``: every text without the passages that an earlier one has.

    A word goes if it lies in a window of 50 words that also starts in a text
    with a smaller key.  The words left are joined by single spaces.  NULL and
    empty texts have no words.  Keys are whole numbers and should be unique.
    """
    slim = texts.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))

    def strip(key, text, starts) -> Iterator[tuple]:
        words = split_words(text)
        change = np.zeros(len(words) + WINDOW + 1, np.int64)
        for start in starts or ():
            change[start] += 1
            change[start + WINDOW] -= 1
        gone = np.cumsum(change)[: len(words)] > 0
        kept = [word for word, out in zip(words, gone.tolist()) if not out] if starts else words
        yield key, len(words), len(words) - len(kept), b" ".join(kept)

    repeats = storage.stored(repeated_windows(slim), "repeats")
    touched = storage.narrowed(slim, repeats, "key").join(repeats, "key", "left").select("key", "text", "starts")
    marked = touched.unionByName(storage.narrowed(slim, repeats, "key", "left_anti"), allowMissingColumns=True)
    result = map_records(marked, strip, "key long, n_words long, n_removed long, kept binary")
    return result.select(F.col("key").alias(key), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document earlier ones repeat, and the SHA-256 of what is left."""
    stripped = remove_repeats(storage.read(spark, source_dir, "documents"), "doc_id", "text")
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
