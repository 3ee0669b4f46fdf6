"""Compression of token ids by context mixing and range coding.

A frame holds many blocks of ids. Every block starts from the same state, has
its own checksum and can be read without the others. All blocks of a frame are
coded side by side, one id of each at a time, as numpy columns.

Each id is coded in two steps. First, whether it is the one that last followed
the same two ids (order 2) or, where these are new, the same id (order 1). The
chance for that is learnt in each block from how often it was so at the same
confidence of both orders. Ids that were not guessed are coded by the frame's
frequencies of ids (order 0).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TOK2"
_HEAD = struct.Struct("<4sQIII")
MAX_ID = 1 << 16
#: The shares of all ids at order 0 add up to 2 ** 18, the chances of a guess are in 1 / 4096.
_FREQUENCY_BITS = 18
_FREQUENCY, _CHANCE = np.uint64(_FREQUENCY_BITS), np.uint64(12)
_U4, _U5, _U32 = np.uint64(4), np.uint64(5), np.uint64(32)
_WORD, _LOW = np.uint64(1 << 32), np.uint64((1 << 32) - 1)
_SLOTS_1, _SLOTS_2 = 1 << 7, 1 << 8


class _Guesses:
    """Orders 1 and 2 for all blocks of a frame, each with its own tables."""

    def __init__(self, blocks: int):
        # An entry is an id above two bits of confidence.
        self.one, self.two = np.zeros(blocks * _SLOTS_1, np.int32), np.zeros(blocks * _SLOTS_2, np.int32)
        self.base_one, self.base_two = np.arange(blocks) * _SLOTS_1, np.arange(blocks) * _SLOTS_2
        self.chances, self.base = np.full(blocks * 16, 1 << 14, np.int64), np.arange(blocks) * 16
        self.last = self.before = np.zeros(blocks, np.int64)

    def next(self) -> tuple[np.ndarray, np.ndarray]:
        """The id guessed for each block, and the chance that it is right."""
        self.at_one = (self.last >> 4 & _SLOTS_1 - 1) + self.base_one
        self.at_two = ((self.last ^ self.before) >> 4 & _SLOTS_2 - 1) + self.base_two
        self.entry_one, self.entry_two = self.one.take(self.at_one), self.two.take(self.at_two)
        self.sure_one, self.sure_two = self.entry_one & 3, self.entry_two & 3
        self.cell = self.base + (self.sure_two * 4 + self.sure_one)
        self.chance = self.chances.take(self.cell)
        guess = np.where(self.sure_two > 0, self.entry_two, self.entry_one) >> 2
        return guess, self.chance.view(np.uint64) >> _U4

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        entry = ids * 4 + 1
        self.one[self.at_one] = entry + np.minimum(self.sure_one, 2) * (self.entry_one >> 2 == ids)
        self.two[self.at_two] = entry + np.minimum(self.sure_two, 2) * (self.entry_two >> 2 == ids)
        self.chances[self.cell] = self.chance + (right * 64_000 + 768 - self.chance >> 5)
        self.before = self.last * 5
        self.last = ids * np.int64(0x1E3B)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Shares of all ids that occur, at least one each."""
    total, used = 1 << _FREQUENCY_BITS, counts > 0
    shares = used + counts * (total - int(used.sum())) // max(int(counts.sum()), 1)
    shares[np.argmax(counts)] += total - int(shares.sum())
    return shares.astype(np.uint64)


def _ranges(shares: np.ndarray) -> tuple[np.ndarray, int]:
    """For each id the sum of the shares below its own, above 32 bits with its
    share. One more entry takes all: it stands for ids that were guessed."""
    below = np.cumsum(shares) - shares
    return np.r_[below << _U32 | shares, np.uint64(1 << _FREQUENCY_BITS)], len(shares)


def encode_frame(ids: np.ndarray) -> bytes:
    """Compress ids below ``MAX_ID``."""
    n = len(ids)
    if n and int(ids.max()) >= MAX_ID:
        raise ValueError(f"ids must be below {MAX_ID}")
    length = int(np.clip(n // 4096, 256, 4096)) if n > 256 else max(n, 1)
    blocks = -(-n // length)
    counts = np.bincount(ids, minlength=1)
    shares = _frequencies(counts) if n else np.zeros(1, np.uint64)
    ranges, guessed = _ranges(shares)
    columns = np.full(blocks * length, int(np.argmax(counts)), np.int32)
    columns[:n] = ids
    columns = np.ascontiguousarray(columns.reshape(blocks, length).T)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    # The last word of each block waits, as a carry may still add to it.
    width, waiting = length + 4, np.zeros(blocks, np.uint64)
    out, first_at = np.zeros(blocks * width, np.uint64), np.arange(blocks) * width
    at = first_at.copy()
    model = _Guesses(blocks)
    for current in columns:
        guess, chance = model.next()
        right = guess == current
        bound = (span >> _CHANCE) * chance
        span = np.where(right, bound, span - bound) >> _FREQUENCY
        range_ = ranges.take(np.where(right, guessed, current))
        step = span * (range_ >> _U32) + bound * ~right
        span *= range_ & _LOW
        low += step
        waiting += low < step
        full = span < _WORD
        out[at] = waiting
        at += full
        waiting = np.where(full, low >> _U32, waiting)
        shift = full * _U32
        low <<= shift
        span <<= shift
        model.learn(current, right)
    for word in (waiting, low >> _U32, low & _LOW):
        out[at] = word
        at += 1
    while len(over := np.flatnonzero(out >= _WORD)):
        out[over] &= _LOW
        out[over - 1] += np.uint64(1)
    words = out.astype("<u4")
    # The first word has nothing but a place for a carry that never comes.
    bodies = [words[a + 1:b].tobytes() for a, b in zip(first_at.tolist(), at.tolist())]
    table = zlib.compress(shares.astype("<u4").tobytes(), 1)
    sums = np.array([zlib.crc32(body) for body in bodies], "<u4")
    return b"".join([_HEAD.pack(MAGIC, n, length, blocks, len(table)), table,
                     (at - first_at - 1).astype("<u4").tobytes(), sums.tobytes(), *bodies])


def decode_frame(data: bytes) -> np.ndarray:
    """Ids of a frame; raises ValueError if a block's checksum doesn't match."""
    magic, n, length, blocks, table = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token frame")
    at = _HEAD.size + table
    shares = np.frombuffer(zlib.decompress(data[_HEAD.size:at]), "<u4").astype(np.uint64)
    sizes = np.frombuffer(data, "<u4", blocks, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", blocks, at + 4 * blocks).tolist()
    at += 8 * blocks
    ends = at + 4 * np.cumsum(sizes)
    body = memoryview(data)
    for i, (end, size) in enumerate(zip(ends.tolist(), sizes.tolist())):
        if zlib.crc32(body[end - 4 * size:end]) != sums[i]:
            raise ValueError(f"block {i} is damaged")
    if not n:
        return np.zeros(0, np.uint32)
    words = np.r_[np.frombuffer(data, "<u4", offset=at), np.zeros(1, np.uint32)].astype(np.uint64)
    next_ = (ends - at) // 4 - sizes
    code = words[next_] << _U32 | words[next_ + 1]
    next_ += 2
    by_share = np.repeat(np.arange(len(shares), dtype=np.int32), shares.astype(np.int64))
    ranges, guessed = _ranges(shares)
    span = np.full(blocks, 2**64 - 1, np.uint64)
    model, columns = _Guesses(blocks), np.empty((length, blocks), np.uint32)
    for column in columns:
        guess, chance = model.next()
        bound = (span >> _CHANCE) * chance
        right = code < bound
        span = np.where(right, bound, span - bound) >> _FREQUENCY
        code -= bound * ~right
        found = by_share.take((code // span).view(np.int64), mode="clip")
        range_ = ranges.take(np.where(right, guessed, found))
        code -= span * (range_ >> _U32)
        span *= range_ & _LOW
        full = span < _WORD
        shift = full * _U32
        span <<= shift
        code = code << shift | words.take(next_) * full
        next_ += full
        current = np.where(right, guess, found)
        model.learn(current, right)
        column[:] = current
    return np.ascontiguousarray(columns.T).reshape(-1)[:n]
