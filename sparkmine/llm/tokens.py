"""Byte-pair token ids of whole texts, computed inside tasks.

The ``tokenizers`` library encodes each distinct piece of text once per worker;
a piece is what its byte-level pre-tokenizer never joins with its neighbours, so
the ids of a text are those of its pieces in order.  Texts with characters that
the piece pattern does not describe go to the library whole.
"""

from __future__ import annotations

import os
import re

import numpy as np

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: The byte-level pre-tokenizer's pieces, for texts of the characters in PLAIN.
PIECE = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
PLAIN = re.compile(rf"[\t\n\r -~{LETTERS}]*")
#: Bytes without a visible character of their own, and the letters that byte-level vocabularies write for them.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
VISIBLE = {b: 256 + k for k, b in enumerate(HIDDEN)}
END_OF_TEXT = "<|endoftext|>"
MAX_PIECES = 600_000

_encoders: dict[str, "PieceEncoder"] = {}


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceEncoder(dict):
    """Piece of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            visible = piece.replace(" ", chr(VISIBLE[32]))
        else:
            visible = piece.encode().decode("latin-1").translate(VISIBLE)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(visible)])
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not PLAIN.fullmatch(text) or END_OF_TEXT in text:
            return self.whole(text)
        if len(self) > MAX_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file; its pieces serve all later tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
