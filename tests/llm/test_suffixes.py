"""Suffix arrays and shared strings against plain versions."""

import random

import pyarrow as pa
import pytest

from meteoframe.llm import suffixes


def test_suffix_arrays_match_sorted_suffixes():
    chance = random.Random(1)
    for _ in range(1500):
        letters = chance.choice(([1], [1, 2], [1, 2, 3, 200]))
        strings = [[chance.choice(letters) for _ in range(chance.randrange(14))] for _ in range(chance.randint(1, 5))]
        suffix_of = [string[i:] for string in strings for i in range(len(string) + 1)]
        order = suffixes.suffix_array([symbol for string in strings for symbol in (*string, 0)])
        assert sorted(order) == list(range(len(suffix_of)))
        assert [suffix_of[start] for start in order] == sorted(suffix_of)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(5)
    words = [f"word{i}" for i in range(300)] + ["Ärger", "\0", "straße", "\n"]
    prose = lambda n: " ".join(chance.choice(words) for _ in range(n))
    passage, base, short = prose(30), prose(60), prose(8)[:55]
    rows = [prose(chance.randrange(60)) for _ in range(25)]
    rows += [base, base, base.replace("word1", "Word1"), prose(9) + passage + prose(9), passage, passage[3:90] + passage[5:99]]
    rows += [prose(5) + short[chance.randrange(4) :] + prose(5) for _ in range(60)]
    rows += [None, "", "x", "y" * 49, "y" * 50, "y" * 400, "z" * 300, "ab" * 200, "b" + "ab" * 40, "ü" * 30, "aü" * 40]
    return dict(enumerate(rows, -5))


def expected(texts):
    first, out = {}, {}
    for key, text in sorted(texts.items()):
        data = (text or "").encode()
        for start in range(len(data) - 49):
            first.setdefault(data[start : start + 50], key)
    for key, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 49):
            if first[data[start : start + 50]] < key:
                gone[start : start + 50] = b"\1" * 50
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        out[key] = (len(data), sum(gone), spans, bytes(byte for byte, out in zip(data, gone) if not out))
    return out


@pytest.mark.parametrize("crowded", [suffixes.CROWDED, 4])
def test_shared_strings_match_a_scan(spark, texts, crowded):
    rows = spark.createDataFrame([(key, text, "extra") for key, text in texts.items()], "doc_id long, text string, parts string").repartition(4)
    found = suffixes.remove_shared(rows, "doc_id", "text", crowded).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected(texts)
    assert len(found) == len(texts) and sum(r.n_removed for r in found) > 0


def test_pieces_of_long_texts_missing_keys_and_empty_tables(spark):
    chance = random.Random(8)
    long = "".join(chance.choice("abcdefgh ") for _ in range(suffixes.PIECE + 500))
    rows = spark.createDataFrame([(1, long), (2, "!" * 77 + long[100:]), (None, long[:200]), (None, None)], "doc_id long, text string")
    found = {(r.doc_id, r.n_bytes): (r.n_removed, r.n_spans, len(r.kept)) for r in suffixes.remove_shared(rows, "doc_id", "text").collect()}
    n = len(long) - 100
    assert found == {(1, len(long)): (0, 0, len(long)), (2, n + 77): (n, 1, 77), (None, 200): (0, 0, 200), (None, 0): (0, 0, 0)}
    assert suffixes.remove_shared(rows.limit(0), "doc_id", "text").count() == 0


def test_texts_that_share_only_short_strings_are_not_compared(spark):
    # Made-up texts: all have one phrase of 30 bytes, two of them also the 25 bytes behind it.
    chance, phrase = random.Random(3), "the same phrase in every text "
    noise = lambda n: "".join(chance.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))
    rows = [(i, noise(200) + phrase + ("and what follows it there" if i < 2 else "") + noise(200)) for i in range(40)]
    packs = suffixes.packed(spark.createDataFrame(rows, "key long, text string").selectExpr("key", "cast(text AS binary)"), 1)
    assert {r.key for r in suffixes.sort_out(packs.coalesce(1), suffixes.CROWDED).collect()} == {0, 1}
    found = suffixes.repeated_between([(1, b"x" * 60), (2, b"y" * 9 + b"x" * 52 + b"z" * 60 + b"x" * 50)])
    assert found == [[], [(9, 3), (121, 1)]]


def test_segments_are_sent_on_a_few_rows_at_a_time(spark):
    class Rows:
        """Takes the step that would run on each partition."""

        def mapInArrow(self, step, schema):
            return step

    texts = [" ".join(str(number * 7919 + place) for place in range(300)).encode() for number in range(20)]
    batch = pa.record_batch({"key": pa.array(range(20), pa.int64()), "text": pa.array(texts, pa.binary())})
    sent = [part.num_rows for part in suffixes.packed(Rows(), 100)(iter([batch]))]
    assert sum(sent) >= 100
    assert max(sent) <= 8
