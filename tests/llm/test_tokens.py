"""Packing and token files against the plain tokenizer and round trips."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from formcast.llm.packing import cut_lengths, pack_documents
from formcast.llm.token_codec import decode_frame, encode_frame
from formcast.llm.token_files import read_token_files, write_token_files
from formcast.llm.vocabulary import TextEncoder
from tests.llm.texts import SCHEMA, odd_rows, prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS, BYTES = f"{FOLDER}/word_bpe_49k.json", f"{FOLDER}/byte_bpe_50k.json"
SPACES = ["", " ", "  ", "\n", "\n\n a", " \n b", "a\n \nb", "a \nb", "it's  they'll", "a\tb \t c", "\0x y", "x \0",
          "a b  c", "end. Next\nline", " lead", "trail ", "<|endoftext|> x", "é è", "a   b    c", "\x1c a \x1c"]


@cache
def plain_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer


def plain_ids(path, text):
    return plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path,keeps_space", [(WORDS, False), (BYTES, True)])
def test_pieces_give_the_ids_of_the_whole(path, keeps_space):
    encoder = TextEncoder(path, keeps_space, most=50)
    rng = random.Random(1)
    texts = SPACES + ["".join(rng.choice(SPACES + ["word", "1", "'s", "…"]) for _ in range(30)) for _ in range(200)]
    for start in range(0, len(texts), 7):
        part = texts[start:start + 7]
        got = encoder.encode([t.encode() for t in part])
        for text, ids in zip(part, got):
            assert np.frombuffer(ids, "<u4").tolist() == plain_ids(path, text), repr(text)


@pytest.mark.parametrize("n,most", [(0, 1), (1, 1), (5, 9), (257, 3), (5000, 50), (20000, 65535), (9000, 1)])
def test_frames_round_trip(n, most):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.integers(0, most + 1, n), rng.integers(0, most + 1, n)).astype(np.uint32)
    data = encode_frame(ids)
    assert np.array_equal(decode_frame(data), ids)
    if n > 300:
        damaged = bytearray(data)
        damaged[-9] ^= 1
        with pytest.raises(ValueError):
            decode_frame(bytes(damaged))


def test_ids_too_large():
    with pytest.raises(ValueError):
        encode_frame(np.array([1 << 16], np.uint32))


def test_token_files(spark, tmp_path):
    rows = prose(random.Random(6), 60) + odd_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)
    write_token_files(docs, str(tmp_path / "ids"), BYTES)
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    at = 0
    for row in got:
        assert row.start == at
        at += row.n_tokens
    expected = sorted((str(i), [*plain_ids(BYTES, t), 2]) for i, t in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected


def test_cut_lengths():
    for length in range(1, 5000):
        parts = cut_lengths(length, 2048)
        assert sum(parts) == length and min(parts) > 0 and len(parts) <= 8


def test_packing(spark):
    rows = [r for r in prose(random.Random(7), 300) + odd_rows() if r[0] not in (None, 904, 905)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, WORDS, capacity=512).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in rows:
        ids = []
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == len(ids) and r.length == len(r.ids) // 4 > 0
            ids += np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*plain_ids(WORDS, text), 1] and {r.doc_tokens for r in pieces[i]} == {len(ids)}
    total = 0
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
        total += at
    assert total > 0.9 * 512 * len(sequences)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack_documents(docs, WORDS).count() == 0
    write_token_files(docs, str(tmp_path / "none"), BYTES)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
