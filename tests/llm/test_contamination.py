"""Item search against edit distances of all places."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from formcast.llm import contamination as C
from formcast.llm.contamination import find_items, remove_contaminated
from tests.llm.texts import SCHEMA, odd_rows, prose


def fewest_edits(item, text):
    """Of the item against any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def changed(rng, text, n):
    out = list(text)
    for _ in range(n):
        at = rng.randrange(len(out))
        kind = rng.randrange(3)
        if kind == 0:
            out[at] = "q"
        elif kind == 1:
            out.insert(at, "z")
        elif len(out) > 1:
            del out[at]
    return "".join(out)


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_equals_edit_distance(spark, block_bytes):
    rng = random.Random(8)
    letters = "etaoinshrdlu      "
    items = [(i, "".join(rng.choice(letters) for _ in range(rng.randrange(50, 160)))) for i in range(6)]
    items += [(6, "tea  inn"), (7, "hot dishes"), (8, "a rather short one")]
    docs, expected = [], set()
    for i in range(60):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(0, 300)))
        if i % 3:
            item = items[i % len(items)][1]
            at = rng.randrange(len(text) + 1)
            text = text[:at] + changed(rng, item, rng.randrange(0, 12)).upper() + text[at:]
        docs.append((i, text, ""))
        for item_id, item in items:
            item = re.sub(" +", " ", item)
            edits = fewest_edits(item, re.sub(" +", " ", text.lower()))
            if edits <= min(int(len(item) * 0.07), max(len(item) - 10, 0) // 10):
                expected.add((i, item_id, edits))
    assert len(expected) > 15
    found = find_items(spark.createDataFrame(docs, SCHEMA).repartition(3),
                       spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == expected


def test_odd_rows_and_empty_tables(spark):
    rows = prose(random.Random(2), 30) + odd_rows()
    item = next(t for _, t in rows if t and 100 < len(t) < 400)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    items = spark.createDataFrame([(1, item), (1, item), (None, None), (3, ""), (4, "short")],
                                  "item_id long, text string")
    found = {r.doc_id for r in find_items(docs, items).collect()}
    assert found >= {i for i, t in rows if item in (t or "")}
    assert remove_contaminated(docs, items).count() == len([1 for i, _ in rows if i not in found])
    assert find_items(docs, items.limit(0)).count() == 0
    assert find_items(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_short_items_fill_whole_lines(spark, block_bytes):
    # Questions are made up for this test.
    items = [(1, "How deep is the lake?"), (2, "Who won?\nNobody."), (3, " "), (4, "x" * 9 + " and a much longer question " * 3)]
    docs = [(1, "Quiz\n  how deep is\tthe lake? \r\n12 m", ""), (2, "who won?\r\n\r\nnobody.", ""),
            (3, "He asked: How deep is the lake? Nobody knew.", ""), (4, "é\nWho won? Nobody.", ""), (5, None, "")]
    found = find_items(spark.createDataFrame(docs, SCHEMA).coalesce(1),
                       spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes,
                       whole_lines_under=40)
    assert sorted((r.doc_id, r.item_id, r.start, r.edits) for r in found.collect()) == \
        [(1, 1, 7, 0), (2, 2, 0, 0), (4, 2, 3, 0)]


def test_indented_code_and_rules_take_bounded_memory(spark):
    # Made-up code, with the white space and the ruled lines that repeat in all of it.
    rng = random.Random(4)

    def name():
        return "".join(rng.choice("abcdefghijklmnop") for _ in range(9))

    def code(lines):
        return "\n".join(" " * 4 * rng.randrange(8) + rng.choice([
            f"return {name()}.{name()}", f"if {name()} is None:", "#" + "-" * 60, f"{name()}({name()})"])
            for _ in range(lines))

    items = [(i, code(30)) for i in range(160)]
    docs = [(i, code(9000), "") for i in range(6)] + [(10, code(50) + "\n" + items[7][1].replace("    ", "\t") + code(9), "")]
    found = find_items(spark.createDataFrame(docs, SCHEMA).coalesce(1),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [(10, 7, 0)]


def test_counting_in_stretches_changes_nothing(monkeypatch):
    rng = random.Random(5)
    items = ["".join(rng.choice("ab ") for _ in range(60)).encode() for _ in range(5)]
    text = b"".join(rng.choice([*items, b"aaaa bbbb "]) for _ in range(200))
    offsets = np.array([0, 1000, 1000, 5000, len(text)])
    block = C.ItemBlock(items, 0.07)
    plain, begins, _ = C.squeezed(np.frombuffer(text, np.uint8), offsets)
    whole = sorted(block.matches(plain.tobytes(), begins))
    monkeypatch.setattr(C, "MOST_HITS", 50)
    assert sorted(block.matches(plain.tobytes(), begins)) == whole and len(whole) >= 10
