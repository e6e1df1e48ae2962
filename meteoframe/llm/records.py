"""Row-wise Python steps over Arrow batches, and the words of a text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows of a batch that are turned into Python objects at a time.
ROWS_AT_ONCE = 256
#: Words whose hashes a task remembers.
KNOWN_WORDS = 500_000


def map_records(rows: DataFrame, record: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """The rows that ``record(*values)`` gives for every row of ``rows``."""
    return map_stream(rows, lambda stream: chain.from_iterable(record(*values) for values in stream), schema)


def map_stream(
    rows: DataFrame, task: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, rows_at_once: int = ROWS_AT_ONCE
) -> DataFrame:
    """The rows that ``task`` gives for the stream of a partition's rows, neither of which is ever held whole.

    ``rows_at_once`` rows are held as Python objects; large rows need a small number.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows_at_once):
                yield from zip(*(column.to_pylist() for column in whole.slice(start, rows_at_once).columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = iter(task(values(batches)))
        while part := list(islice(made, rows_at_once)):
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), arrow.types)], schema=arrow)

    return rows.mapInArrow(run, schema)


def column_of(value: Callable, kind: str, *inputs: str) -> Column:
    """A column of type ``kind`` that has ``value(*inputs)`` for every row."""

    def run(*columns: pd.Series) -> pd.Series:
        return pd.Series([value(*values) for values in zip(*columns)], dtype=object)

    return F.pandas_udf(run, kind)(*inputs)


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, equal on every machine; common words are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` (uint64) scattered over all 64 bits (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words; one for all words of a shorter text."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = hashes[: len(hashes) - size + 1].copy()
    for step in range(1, size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[step : len(hashes) - size + 1 + step]
    return mixed(total)
