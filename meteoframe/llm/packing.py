"""Packing of tokenized documents into fixed windows with little padding.

A document longer than a window fills whole windows first.  What remains is cut
into short pieces, and batches of pieces are spread over windows by multiway
Karmarkar-Karp differencing: the two partial partitions with the largest
imbalance merge so that the fullest window of one meets the emptiest of the
other, until one partition with near-equal windows is left.  If its fullest
window exceeds the capacity, the batch is spread over one window more.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import map_records

WINDOW = 1024
#: Longest piece of a document's remainder.  Short pieces balance well.
LONGEST_PIECE = 256
#: Windows that one batch of pieces fills, and the share of them that it fills at most.
BATCH_WINDOWS = 64
BATCH_FILL = 0.99

#: Split pattern and end mark of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_MARK, END_MARK_ID = "<|endoftext|>", 50256
VOCABULARY = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """Tokenizer from the content of a rank file: a base64 token and its id on every line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_MARK: END_MARK_ID})


def token_ids(tokenizer: tiktoken.Encoding, text: str | None) -> list[int]:
    """Ids of ``text``, followed by id 0, which ends a document."""
    text = text or ""
    ids = tokenizer.encode(text, allowed_special="all") if END_MARK in text else tokenizer.encode_ordinary(text)
    return [*ids, 0]


def cuts(n_tokens: int, window: int = WINDOW, longest: int = LONGEST_PIECE) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: whole windows, then near-equal short pieces."""
    whole, rest = divmod(n_tokens, window)
    lengths = [window] * whole
    if rest:
        n = -(-rest // longest)
        lengths += [rest // n + (i < rest % n) for i in range(n)]
    starts = np.cumsum([0, *lengths]).tolist()
    return list(zip(starts, lengths))


def differencing(lengths: list[int], bins: int) -> list[list[int]]:
    """Positions of ``lengths`` in ``bins`` groups with near-equal sums, fullest first."""
    if not lengths:
        return [[] for _ in range(bins)]
    # A partition lists (sum, members) from full to empty; members nest as pairs until the end.
    partitions = [(-n, i, [(n, i)] + [(0, None)] * (bins - 1)) for i, n in enumerate(lengths)]
    heapq.heapify(partitions)
    serial = len(lengths)
    while len(partitions) > 1:
        one, other = heapq.heappop(partitions)[2], heapq.heappop(partitions)[2]
        both = [(a + b, q if p is None else p if q is None else (p, q)) for (a, p), (b, q) in zip(one, reversed(other))]
        both.sort(key=lambda group: -group[0])
        serial += 1
        heapq.heappush(partitions, (both[-1][0] - both[0][0], serial, both))

    def members(nested) -> list[int]:
        found, open_ = [], [nested]
        while open_:
            part = open_.pop()
            if isinstance(part, tuple):
                open_ += part
            elif part is not None:
                found.append(part)
        return found

    return [members(nested) for _, nested in partitions[0][2]]


def windows_of(lengths: list[int], capacity: int) -> list[list[int]]:
    """Groups of positions whose sums stay within ``capacity``; as many as differencing needs."""
    bins = max(1, -(-sum(lengths) // capacity))
    while True:
        groups = [group for group in differencing(lengths, bins) if group]
        if all(sum(lengths[i] for i in group) <= capacity for group in groups):
            return groups
        bins += 1


def cut_documents(texts: DataFrame, key: str, text: str, vocabulary: bytes, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """The pieces of every text: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if wanted, ``ids``."""
    content = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(key, text) -> Iterator[tuple]:
        ids = np.array(token_ids(encoding(content.value), text), "<u4")
        for start, length in cuts(len(ids), window):
            piece = ids[start : start + length]
            yield (key, start, length, zlib.crc32(piece.tobytes()), len(ids), *([piece.tolist()] if with_ids else []))

    kind = texts.schema[key].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return map_records(texts.select(F.col(key).alias("key"), F.col(text).alias("text")), pieces, schema).withColumnRenamed("key", key)


def pack(pieces: DataFrame, key: str, window: int = WINDOW) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a window.

    ``pieces`` has ``key``, ``start`` and ``length`` (``window`` at most).  Each
    task packs the pieces of its documents in the order of key and start, one
    batch at a time, so a task that runs again gives the same windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40

        def placed(batch: pa.Table) -> pa.RecordBatch:
            nonlocal next_id
            lengths = batch["length"].to_pylist()
            order, ids, offsets = [], [], []
            short = [i for i, n in enumerate(lengths) if n < window]
            groups = [[i] for i, n in enumerate(lengths) if n >= window]
            groups += [[short[i] for i in group] for group in windows_of([lengths[i] for i in short], window)]
            for group in groups:
                offset = 0
                for i in sorted(group):
                    order.append(i)
                    ids.append(next_id)
                    offsets.append(offset)
                    offset += lengths[i]
                next_id += 1
            rows = batch.take(order).append_column("sequence_id", pa.array(ids, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))
            return rows.combine_chunks().to_batches()[0]

        waiting: list[pa.RecordBatch] = []
        filled, most = 0, int(BATCH_WINDOWS * BATCH_FILL * window)
        for batch in batches:
            first = 0
            for i, n in enumerate(batch["length"].to_pylist()):
                n = n if n < window else 0
                if filled + n > most:
                    yield placed(pa.Table.from_batches([*waiting, batch.slice(first, i - first)]))
                    waiting, filled, first = [], 0, i
                filled += n
            if first < batch.num_rows:
                waiting.append(batch.slice(first))
        if waiting:
            yield placed(pa.Table.from_batches(waiting))

    names = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    ordered = pieces.repartition(key).sortWithinPartitions(key, "start")
    return ordered.mapInArrow(run, f"{names}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens; NULL texts count as empty.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names.
    """
    return pack_texts(storage.read(spark, source_dir, "documents"))


def pack_texts(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """The packed pieces of ``documents`` (``doc_id``, ``text``)."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = file.read()
    return pack(cut_documents(documents, "doc_id", "text", vocabulary, with_ids=with_ids), "doc_id")
