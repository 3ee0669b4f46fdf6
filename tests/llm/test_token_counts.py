"""Counts after edits against encoding the whole new text."""

from __future__ import annotations

import random

from formcast.llm.jobs import MAIL_ADDRESS
from formcast.llm.token_counts import CountTree, apply_edits, redacted_token_counts
from formcast.llm.vocabulary import TextEncoder
from tests.llm.test_tokens import BYTES, SPACES, plain_ids
from tests.llm.texts import SCHEMA, odd_rows


def test_edits_equal_whole_encoding():
    rng, encoder = random.Random(4), TextEncoder(BYTES, keeps_space=True)
    parts = SPACES + ["word", " river", "'ll", "'", "l", "12", "\n", "  ", " ", "é", "!!"]
    for length in (0, 1, 5, 60, 900):
        for _ in range(12):
            text = "".join(rng.choice(parts) for _ in range(length))
            tree = CountTree.of_text(text, encoder)
            assert tree.tokens == len(plain_ids(BYTES, text))
            for _ in range(25):
                start = rng.randrange(len(text) + 1)
                stop = min(len(text), start + rng.choice([0, 0, 1, 2, 9, 300]))
                text = tree.edit(text, start, stop, rng.choice(["", *parts]), encoder)
                assert tree.tokens == len(plain_ids(BYTES, text)) and tree.nodes[1, 0] == len(text)


def test_names_of_tokens_made_and_broken_by_edits():
    encoder, name = TextEncoder(BYTES, keeps_space=True), "<|endoftext|>"
    for before in ("", "word ", "word  ", "<", "(<|", "\n \n", "a b " * 100):
        for after in ("", " x", "|>", "  y", " c d" * 100):
            text = before + name[:-1] + after
            tree = CountTree.of_text(text, encoder)
            at = len(before) + len(name) - 1
            for start, stop, new in ((at, at, ">"), (at - 3, at - 2, "T"), (at - 3, at - 2, "x")):
                text = tree.edit(text, start, stop, new, encoder)
                assert tree.tokens == len(plain_ids(BYTES, text)) and tree.nodes[1, 0] == len(text)


def test_several_edits_at_once():
    encoder = TextEncoder(BYTES, keeps_space=True)
    text = "one two three four " * 100
    tree = CountTree.of_text(text, encoder)
    new = apply_edits(text, tree, [(0, 3, "1"), (4, 7, ""), (100, 900, "x"), (1900, 1900, "end")], encoder)
    assert new == "1 " + text[7:100] + "x" + text[900:] + "end"
    assert tree.tokens == len(plain_ids(BYTES, new))


def test_redaction(spark):
    # Addresses are made up for this test.
    rows = [(1, "write to a.b@example.org or c@example.org now", ""), (2, "nothing here", ""),
            *((i, t, "x") for i, t in odd_rows())]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(map(tuple, redacted_token_counts(docs, BYTES, r"[\w.]+@[\w.]+", "<mail>").collect()), key=str)
    expected = [(i, len(plain_ids(BYTES, t)), 0, len(plain_ids(BYTES, t))) for i, t, _ in rows if i != 1]
    expected.append((1, len(plain_ids(BYTES, rows[0][1])), 2, len(plain_ids(BYTES, "write to <mail> or <mail> now"))))
    assert got == sorted(expected, key=str)


def test_redaction_of_addresses_beyond_ascii(spark):
    # Addresses are made up for this test.
    texts = ["write to é@example.org now", "write to jo@übung.example now", "write to 日本@例え.example now"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    after = len(plain_ids(BYTES, "write to <mail> now"))
    got = redacted_token_counts(docs, BYTES, MAIL_ADDRESS, "<mail>").collect()
    assert sorted((r.doc_id, r.n_edits, r.n_tokens_after) for r in got) == [(i, 1, after) for i in range(3)]
