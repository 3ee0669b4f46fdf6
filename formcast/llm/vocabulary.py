"""Token ids of texts from a tokenizer file, remembering the words seen before."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable

#: A space between two characters that are no white space. Byte-level tokenizers
#: always begin a token there, whatever stands further left or right.
_CUTS = re.compile(r"(?<=\S)(?= \S)")
_DOUBLE_SPACE = re.compile(r"\s\s")
_ENCODERS: dict[tuple[str, bool], "TextEncoder"] = {}


class TextEncoder(dict):
    """Encodes texts piece by piece, and is a dictionary of the pieces' ids.

    Language repeats its words, so most pieces are looked up and only new ones
    reach the tokenizer; beyond ``most`` pieces the dictionary starts anew.
    ``keeps_space`` says whether the tokenizer makes tokens of white space
    (byte-level BPE) or drops it; pieces are cut accordingly, so that the ids of
    a text are those of its pieces one after another.
    """

    def __init__(self, path: str, keeps_space: bool, most: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        #: Names that stand for one token wherever they occur, such as an end of text.
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space, self.most = keeps_space, most
        self.new: set[str | bytes] = set()

    def __missing__(self, piece: str | bytes) -> None:
        self.new.add(piece)

    def pieces(self, text: bytes) -> list:
        if not self.keeps_space:
            return text.split()
        text = text.decode()
        if "\0" in text or _DOUBLE_SPACE.search(text):
            return _CUTS.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        cut = [self.pieces(text) for text in texts]
        found = [list(map(self.__getitem__, pieces)) for pieces in cut]
        self._learn()
        return [b"".join(self._completed(pieces, ids)) for pieces, ids in zip(cut, found)]

    def encode_pieces(self, pieces: list) -> list[bytes]:
        """Ids of single pieces."""
        found = list(map(self.__getitem__, pieces))
        self._learn()
        return self._completed(pieces, found)

    def _learn(self) -> None:
        new, self.new = list(self.new), set()
        if len(self) + len(new) > self.most:
            self.clear()
        plain = new if self.keeps_space else [piece.decode() for piece in new]
        for piece, encoded in zip(new, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)):
            ids = encoded.ids
            self[piece] = struct.pack(f"<{len(ids)}I", *ids)

    def _completed(self, pieces: list, found: list[bytes | None]) -> list[bytes]:
        at = -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            found[at] = self[pieces[at]]
        return found


def text_encoder(path: str, keeps_space: bool) -> TextEncoder:
    """The encoder of this Python process for a file; tasks after another share it."""
    if (path, keeps_space) not in _ENCODERS:
        _ENCODERS[path, keeps_space] = TextEncoder(path, keeps_space)
    return _ENCODERS[path, keeps_space]
