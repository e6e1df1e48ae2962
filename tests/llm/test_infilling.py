"""Cuts, forms and round trips of rearranged texts."""

import hashlib
import random
import re

import pytest

from meteoframe.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(key, text):
    """The rearranged text, with units matched one after another."""
    text = text or ""
    units = UNIT.findall(text)
    h = [int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_rearranged_and_restored(spark):
    chance = random.Random(1)
    texts = ["".join(chance.choice("ab<Sß€😀\x85   \n\t\v") for _ in range(chance.choice((3, 40, 9000)))) for _ in range(120)]
    texts += [None, "", " ", "\n\n", "one", " one ", "a <P> mark", "x" * 20_000, " " * 9000, "word " * 40_000, "ü" * 4096 + " " + "ü" * 4096]
    rows = [(i, text, "other") for i, text in enumerate(texts * 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = infilling.fill_in_middle(frame, "doc_id", "text").collect()
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output.decode()) for r in found} == {i: expected(i, text) for i, text, _ in rows}
    assert all(infilling.restore(bytes(r.output), r.form).decode() == (rows[r.doc_id][1] or "") for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(frame.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("block", [1, 3, 7, 4096])
def test_cuts_in_blocks_of_any_size(block):
    for text in ("", " ", "a", "a b  c\nd ", "  äö ü ß\t", "one two three four five six seven"):
        tree = infilling.UnitTree(text.encode(), block)
        units = UNIT.findall(text)
        assert tree.n_units == len(units)
        for n in range(len(units) + 1):
            front = "".join(units[:n])
            assert tree.cut(n) == (len(front.encode()), len(front))


def test_repeated_rows_and_missing_keys():
    assert infilling.rearrange(None, b"a b c") == infilling.rearrange(None, b"a b c")
    assert infilling.rearrange(5, None) == (0, "plain", None, None, b"")
