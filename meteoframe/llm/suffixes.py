"""Long strings that several documents share, found with suffix arrays.

Equal strings of 50 bytes must meet without sorting the suffixes of a whole
corpus.  Each such window is known by its anchor, the smallest hash among its
runs of 16 bytes.  Neighbouring windows mostly have the same anchor, so a
document is a row of segments, and only segments whose anchor another document
has as well, with the same 17 bytes before or behind it, matter: a window reaches
that far on one of the sides.  Copies of a segment are repeats from end to end and settled
at once; what the different segments of one anchor share is read off a suffix
array of them.

The suffix array is built in linear time by grouping: suffixes are grouped by
their longest Lyndon prefix, from the highest group down, and then put in order
group by group, each suffix by the next smaller one behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import map_records, map_stream, mixed

WINDOW, ANCHOR = 50, 16
#: Bytes of a text that are cut into segments at a time.
PIECE = 1 << 20
#: Bytes of text whose segments are sent on together, and that one bucket of anchors stands for.
PACK, BUCKET = 1 << 22, 1 << 23
#: Packed rows that are turned into Python objects at a time.
PACKS_AT_ONCE = 8
#: Different segments of one anchor from which on its windows are dealt out singly.
CROWDED = 5000
#: More windows than any segment has.
SPAN = 2 * PIECE
#: Bytes of segments that are looked through at a time.
SHARD = 1 << 20


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order.

    0 ends a string: no other symbol is smaller, and what follows it counts for
    nothing.  The last symbol must be 0.

    First, groups are taken from the highest down.  Those positions that are
    still linked each stand for the string up to the next linked one, the longest
    Lyndon prefix found so far.  The positions of the highest group leave the
    list, which lengthens the strings of their previous smaller neighbours; these
    move to new groups just above their old ones.
    """
    n, top = len(symbols), max(symbols) + 1
    group, before, after = symbols[:], [*range(-1, n - 1), n - 1], [*range(1, n + 1), 0]
    members: list = [[] for _ in range(top + 1)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    most = top + n + 1  # groups, as every position that leaves makes one at most
    higher, lower = [*range(1, top + 1)] + [0] * (n + 1), [top, *range(top)] + [0] * n
    start, free, current = [0] * most, n, top - 1
    while current:
        grown: dict[int, int] = {}
        size = 0
        for place in members[current]:
            if group[place] == current:
                front, back = before[place], after[place]
                after[front], before[back] = back, front
                grown[front] = grown.get(front, 0) + 1
                size += 1
        free -= size
        start[current] = free
        made: dict[int, int] = {}
        for place, times in grown.items():
            if old := group[place]:
                name = old + times * most
                if name in made:
                    new = made[name]
                    members[new].append(place)
                else:
                    new = made[name] = len(members)
                    members.append([place])
                group[place] = new
        # Strings that grew by more copies belong higher up, so they are put in first.
        for name in made if len(grown) == size else sorted(made, reverse=True):
            old, new = name % most, made[name]
            above = higher[old]
            higher[old] = lower[above] = new
            lower[new], higher[new] = old, above
        current = lower[current]

    # Each suffix in turn places those whose next smaller suffix it is.
    for place in members[0]:
        after[place] = -1
    order = members[0] + [0] * (n - len(members[0]))
    for suffix in order:
        place = suffix - 1
        while place >= 0 and after[place] == suffix:
            own = group[place]
            order[start[own]] = place
            start[own] += 1
            place = before[place]
    return order


def repeated_starts(segments: list[tuple[int, bytes]], window: int = WINDOW) -> list[list[int]]:
    """For each ``(key, text)`` the starts of the windows that a text with a smaller key has as well."""
    joined = b"".join(text + b"\0" for _, text in segments)
    ends = np.cumsum([len(text) + 1 for _, text in segments])
    symbols = np.frombuffer(joined, np.uint8).astype(np.int64) + 1
    symbols[ends - 1] = 0
    order = suffix_array(symbols.tolist())
    starts = [0, *ends[:-1].tolist()]
    owner = [-1] * len(joined)  # number of the segment, for every place where a window starts
    for number, (first, (_, text)) in enumerate(zip(starts, segments)):
        owner[first : first + len(text) - window + 1] = [number] * (len(text) - window + 1)
    found: list[list[int]] = [[] for _ in segments]

    def settle(places: list[int]) -> None:
        smallest = min(segments[owner[place]][0] for place in places)
        for place in places:
            if segments[owner[place]][0] > smallest:
                found[owner[place]].append(place - starts[owner[place]])

    same, content = [], None
    for place in order:
        if owner[place] < 0:
            continue
        own = joined[place : place + window]
        if own != content:
            if len(same) > 1:
                settle(same)
            same, content = [], own
        same.append(place)
    if len(same) > 1:
        settle(same)
    return found


def repeated_between(segments: list[tuple[int, bytes]]) -> list[list[tuple[int, int]]]:
    """For each of different ``(key, text)`` the runs of :func:`repeated_starts`, as first window and number of windows."""
    if len(segments) == 1:
        return [[]]
    runs: list[list[tuple[int, int]]] = []
    for found in repeated_starts(segments):
        starts = np.sort(np.array(found, np.int64))
        first = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
        runs.append(list(zip(starts[first].tolist(), np.diff(np.append(first, len(starts))).tolist())))
    return runs


def hashes_of_runs(text: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` (8 or more) consecutive bytes."""
    eight = text.astype(np.uint64)
    for size in (1, 2, 4):
        eight = eight[:-size] | eight[size:] << np.uint64(8 * size)
    n = max(0, len(text) - length + 1)
    total = mixed(eight[:n])
    for place in [*range(8, length - 8, 8), length - 8]:
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + eight[place : place + n])
    return total


def segments(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors, content hashes, first windows, numbers of windows and hashes of both sides of all segments, piece by piece.

    The sides are the ``SIDE`` bytes before and behind the anchor; a side that no
    window of the segment holds in full is ``NO_SIDE``, and both are ``ANY_SIDE``
    if the anchor is there more than once.
    """
    width = WINDOW - ANCHOR + 1
    for piece in range(0, len(text) - WINDOW + 1, PIECE):
        part = text[piece : piece + PIECE + WINDOW - 1]
        n_windows = len(part) - WINDOW + 1
        runs = hashes_of_runs(np.frombuffer(part, np.uint8), ANCHOR)
        # The place in the low bits makes the first of equal runs the smallest one.
        least, size = runs >> PLACE_BITS << PLACE_BITS | np.arange(len(runs), dtype=np.uint64), 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[:n_windows], least[width - size :])
        anchors = least >> PLACE_BITS
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        end = np.append(first[1:], n_windows)
        # A segment's content is the sum of its runs, each times a power of its place in the segment.
        sums = np.append(np.uint64(0), np.cumsum(runs * POWERS[: len(runs)], dtype=np.uint64))
        prints = (sums[end + width - 1] - sums[first]) * INVERSE[first]
        place = (least[first] & PLACES).astype(np.int64)
        sides = [
            np.where(held, mixed(runs[near % len(runs)] + mixed(runs[far % len(runs)])) >> np.uint64(32) | np.uint64(2), NO_SIDE)
            for held, near, far in (
                (place - first >= SIDE, place - 1, place - SIDE),
                (end - 1 + WINDOW - ANCHOR - place >= SIDE, place + SIDE, place + ANCHOR),
            )
        ]
        several = place != (least[end - 1] & PLACES).astype(np.int64)
        yield anchors[first], prints, first + piece, end - first, *(np.where(several, ANY_SIDE, side) for side in sides)


#: Powers of an odd number and of its inverse, in 64 bits.
POWERS, INVERSE = (
    np.cumprod(np.append(np.uint64(1), np.full(PIECE + WINDOW, base % (1 << 64), np.uint64)), dtype=np.uint64)
    for base in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64))
)

#: Bytes that a window has at least on one side of its anchor.
SIDE = (WINDOW - ANCHOR) // 2
#: Low bits that hold a place in a piece.
PLACE_BITS = np.uint64((PIECE + WINDOW).bit_length())
PLACES = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
NO_SIDE, ANY_SIDE = np.uint64(0), np.uint64(1)

#: Types of what is known of a segment: anchor, content hash, key, first window, number of windows, both sides.
FIELDS = (np.uint64, np.uint64, np.int64, np.int64, np.int32, np.uint32, np.uint32)


def in_order(found: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Segments by anchor, content and key, and which of them are copies from a text with a smaller key."""
    anchors, prints, keys = found[:3]
    order = np.lexsort((keys, prints, anchors))
    for nth, column in enumerate(found):  # in place, so that no two copies of all columns exist
        found[nth] = column[order]
    anchors, prints, keys = found[:3]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (prints[1:] != prints[:-1]))
    smallest = keys[np.flatnonzero(new)][np.cumsum(new) - 1]
    return found, keys > smallest


def met_others(groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which rows are in a group with more than one key."""
    order = np.argsort(groups)
    starts = np.flatnonzero(np.append(True, np.diff(groups[order]) != 0))
    met = np.minimum.reduceat(keys[order], starts) < np.maximum.reduceat(keys[order], starts)
    found = np.empty(len(groups), bool)
    found[order] = np.repeat(met, np.diff(np.append(starts, len(order))))
    return found


def spans(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """First window and number of windows in one number."""
    return first * SPAN + n


def rows_of(columns: list[np.ndarray], *others: Iterator) -> Iterator[tuple]:
    """The values of ``columns`` row by row, turned into Python objects a few at a time."""
    for start in range(0, len(columns[0]), 1 << 14):
        yield from zip(*(column[start : start + (1 << 14)].tolist() for column in columns), *others)


def packed(texts: DataFrame, n_buckets: int) -> DataFrame:
    """The segments of all texts, as one row of byte strings for each bucket of anchors and pack of texts."""

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        parts, size = [], 0

        def sent() -> Iterator[tuple]:
            columns = [np.concatenate(column) for column in zip(*parts)]
            parts.clear()
            found, copies = in_order(columns)
            if copies.any():
                yield int(found[0][0] % np.uint64(n_buckets)), True, *(column[copies].tobytes() for column in found)
            found = [column[~copies] for column in found]
            bucket = (found[0] % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.cumsum(np.bincount(bucket, minlength=n_buckets))
            for number in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
                own = order[ends[number - 1] if number else 0 : ends[number]]
                yield number, False, *(column[own].tobytes() for column in found)

        for key, text in rows:
            if key is None or not text:
                continue
            for anchors, prints, first, n, before, behind in segments(text):
                columns = (anchors, prints, np.full(len(n), key), first, n, before, behind)
                parts.append([column.astype(kind, copy=False) for column, kind in zip(columns, FIELDS)])
                size += PIECE if len(text) > PIECE else len(text)
                if size >= PACK:
                    yield from sent()
                    size = 0
        if parts:
            yield from sent()

    schema = "bucket int, copies boolean, anchors binary, prints binary, keys binary, firsts binary, ns binary, befores binary, behinds binary"
    return map_stream(texts, pack, schema, PACKS_AT_ONCE)


def sort_out(packs: DataFrame, most: int) -> DataFrame:
    """``key`` and ``span`` of segments that are copies, and with ``anchor`` those that must be compared.

    ``crowded`` tells that the anchor has more than ``most`` of the latter.
    """

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, own in groupby(rows, key=lambda row: row[0]):
            parts = []
            for _, copies, *columns in own:
                columns = [np.frombuffer(column, kind) for column, kind in zip(columns, FIELDS)]
                if copies:
                    yield from rows_of([columns[2], spans(*columns[3:5])], repeat(None), repeat(False))
                else:
                    parts.append(columns)
            if not parts:
                continue
            found, copies = in_order([np.concatenate(column) for column in zip(*parts)])
            yield from rows_of([found[2][copies], spans(*found[3:5])[copies]], repeat(None), repeat(False))
            anchors, _, keys, firsts, ns, *sides = (column[~copies] for column in found)
            starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            sizes = np.diff(np.append(starts, len(anchors)))
            several = np.repeat(np.logical_or.reduceat(sides[0] == ANY_SIDE, starts), sizes)
            alike = [(side != NO_SIDE) & met_others(mixed(anchors ^ mixed(side.astype(np.uint64))), keys) for side in sides]
            shared = np.repeat(np.minimum.reduceat(keys, starts) < np.maximum.reduceat(keys, starts), sizes) & (several | alike[0] | alike[1])
            crowded = np.repeat(np.add.reduceat(shared, starts, dtype=np.int64) > most, sizes)
            yield from rows_of([column[shared] for column in (keys, spans(firsts, ns), anchors.view(np.int64), crowded)])

    return map_stream(packs, compare, "key long, span long, anchor long, crowded boolean")


def shared_runs(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key`` and ``span`` of the windows in segments ``wanted`` that a text with a smaller key has as well."""

    def cut(key, text, parts) -> Iterator[tuple]:
        for anchor, span, crowded in zip(parts[::3], parts[1::3], parts[2::3]):
            first, n = divmod(span, SPAN)
            if not crowded:
                yield anchor, key, first, text[first : first + n + WINDOW - 1]
            else:
                for start in range(first, first + n):
                    own = text[start : start + WINDOW]
                    yield xxhash.xxh3_64_intdigest(own) - (1 << 63), key, start, own

    def look(shard: list[tuple]) -> Iterator[tuple]:
        """Leave out windows at the ends of segments that by their hash no other text has, then compare the rest of each anchor."""
        anchors, keys, _, contents = zip(*shard)
        lengths = np.array([len(content) for content in contents])
        number = np.repeat(np.arange(len(shard)), lengths - WINDOW + 1)
        places = np.arange(len(number)) + number * (WINDOW - 1)
        prints = hashes_of_runs(np.frombuffer(b"".join(contents), np.uint8), WINDOW)[places]
        prints = mixed(prints ^ mixed(np.array(anchors, np.int64).view(np.uint64))[number])
        owners = np.array(keys, np.int64)[number]
        order = np.argsort(prints)
        starts = np.flatnonzero(np.append(True, np.diff(prints[order]) != 0))
        met = np.minimum.reduceat(owners[order], starts) < np.maximum.reduceat(owners[order], starts)
        alive = np.sort(order[np.repeat(met, np.diff(np.append(starts, len(order))))])
        begins = np.flatnonzero(np.diff(number[alive], prepend=-1))
        kept = number[alive[begins]].tolist()
        inside = alive - (np.cumsum(lengths - WINDOW + 1) - (lengths - WINDOW + 1))[number[alive]]
        front = dict(zip(kept, inside[begins].tolist()))
        back = dict(zip(kept, inside[np.append(begins[1:], len(alive)) - 1].tolist()))
        for _, own in groupby(kept, key=anchors.__getitem__):
            same: dict[bytes, list[int]] = {}
            for i in own:
                same.setdefault(contents[i][front[i] : back[i] + WINDOW], []).append(i)
            for (content, alike), found in zip(same.items(), repeated_between([(keys[alike[0]], content) for content, alike in same.items()])):
                for i in alike:
                    # Keys ascend, so what the first of equal strings has is new to none of the others.
                    runs = found if keys[i] == keys[alike[0]] else [(0, len(content) - WINDOW + 1)]
                    for first, n in runs:
                        yield keys[i], (shard[i][2] + front[i] + first) * SPAN + n

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        shard, size = [], 0
        for row in rows:
            if size >= SHARD:
                if row[0] != shard[-1][0]:
                    yield from look(shard)
                    shard, size = [], 0
                elif len(row[3]) == WINDOW and shard[-1][3] == row[3]:
                    own = [part for part in shard if part[0] == row[0]]
                    if all(part[3] == row[3] for part in own):
                        # One window in very many texts: the smallest key stays for those to come.
                        yield from look(shard)
                        shard, size = own[:1], WINDOW
            shard.append(row)
            size += len(row[3])
        if shard:
            yield from look(shard)

    part = F.array("anchor", "span", F.col("crowded").cast("long"))
    lists = storage.stored(wanted.groupBy("key").agg(F.flatten(F.collect_list(part)).alias("parts")), "lists")
    touched = storage.narrowed(texts, lists, "key").join(lists, "key").select("key", "text", "parts")
    cut_out = map_records(touched, cut, "anchor long, key long, first long, content binary")
    return map_stream(cut_out.repartition("anchor").sortWithinPartitions("anchor", "key"), search, "key long, span long")


def remove_shared(texts: DataFrame, key: str, text: str, crowded: int = CROWDED) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: every text without the strings that an earlier one has.

    A byte of the UTF-8 text goes if it lies in a string of 50 bytes that also
    starts in a text with a smaller key; ``n_spans`` counts the runs of bytes
    that went.  What is left may therefore end or begin within a character.
    NULL texts count as empty.  Keys are whole numbers.  Rows with one key are
    not compared with each other and should not be there twice; rows without a
    key keep their text.
    """
    slim = texts.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    total = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 1 + total // BUCKET
    packs = packed(slim, n_buckets).repartition(n_buckets, "bucket").sortWithinPartitions("bucket")
    sorted_out = storage.stored(sort_out(packs, crowded), "segments")
    runs = shared_runs(slim, sorted_out.where("anchor IS NOT NULL"))
    repeats = storage.stored(sorted_out.where("anchor IS NULL").select("key", "span").unionByName(runs), "repeats")

    def strip(key, text, parts) -> Iterator[tuple]:
        text = text or b""
        if not parts:
            yield key, len(text), 0, 0, text
            return
        change = np.zeros(len(text) + 1, np.int32)
        first, n = np.divmod(np.array(parts, np.int64), SPAN)
        np.add.at(change, first, 1)
        np.add.at(change, first + n + WINDOW - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        yield key, len(text), len(text) - len(kept), int(np.count_nonzero(gone & ~np.append(False, gone[:-1]))), kept

    lists = storage.stored(repeats.groupBy("key").agg(F.collect_list("span").alias("parts")), "lists")
    touched = storage.narrowed(slim, lists, "key").join(lists, "key", "left").select("key", "text", "parts")
    rest = storage.narrowed(slim, lists, "key", "left_anti").select("key", "text")
    marked = touched.unionByName(rest, allowMissingColumns=True)
    result = map_records(marked, strip, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("key", key)


def documents_without_shared(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of every document earlier ones have, and the SHA-256 of what is left."""
    stripped = remove_shared(storage.read(spark, source_dir, "documents"), "doc_id", "text")
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
