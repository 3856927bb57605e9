"""Exact tokenization at the speed of a dictionary lookup.

A tokenizer file's pre-tokenizer never joins characters across certain cuts:
before white space that follows a visible character, and between a letter and
plain punctuation. Text cut there is a list of pieces whose token ids only have
to be concatenated, and natural text repeats its pieces, so the tokenizer itself
runs once per distinct piece and worker.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from pathlib import Path

import numpy as np

# White space as Unicode defines it; Python's own also holds \x1c-\x1f.
_WS = "\t-\r \x85\xa0  -     　"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_STOPS = ".,!?;:|"
PIECE = re.compile(f"[{_WS}]*[{_LETTERS}]+(?![^{_WS}{_STOPS}])|[{_WS}]*[^{_WS}]+|[{_WS}]+")
_PLAIN = re.compile(f" ?[{_LETTERS}]+").fullmatch
_STOPPED = re.compile(f"([{_LETTERS}]+)([{_STOPS}])").fullmatch
_SEPARATORS = re.compile("[\x1c-\x1f]").search
MAX_CACHED = 1_000_000


def tokenizer_path(name: str) -> str:
    """``name`` as given if it is a path, else that file in the folder TOKENIZER_DIR names."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_digest(name: str) -> str:
    """SHA-256 of the tokenizer file: two versions of a tokenizer never share cached counts."""
    return hashlib.sha256(Path(tokenizer_path(name)).read_bytes()).hexdigest()


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Token ids of texts, as the ``tokenizers`` library gives them without added special tokens.

    The cache is emptied when it holds ``cached`` pieces, so a worker's memory
    stays bounded whatever the corpus holds.
    """

    def __init__(self, path: str, cached: int = MAX_CACHED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        # a vocabulary with a normalizer drops white space and lower-cases words
        self.words = self.tokenizer.normalizer is not None
        self.letters = _byte_letters()
        self.ids: dict[str, bytes] = {}
        self.cached = cached

    def _tokenize(self, piece: str) -> bytes:
        if _PLAIN(piece):  # one word: no need for the pre-tokenizer
            word = piece.lower().lstrip() if self.words else piece
            if word != piece:
                return self._get(word)
            if not word.isascii() or word[0] == " ":
                word = word.encode().decode("latin-1").translate(self.letters)
            return np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()
        if self.words and (m := _STOPPED(piece)):
            return self._get(m[1].lower()) + self._get(m[2])
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def _get(self, piece: str) -> bytes:
        if (ids := self.ids.get(piece)) is None:
            if len(self.ids) >= self.cached:
                self.ids.clear()
            ids = self.ids[piece] = self._tokenize(piece)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        pieces = text.split() if self.words and not _SEPARATORS(text) else PIECE.findall(text)
        try:
            return b"".join(map(self.ids.__getitem__, pieces))
        except KeyError:
            return b"".join(map(self._get, pieces))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4


@functools.lru_cache(maxsize=2)
def encoder(name: str, cached: int = MAX_CACHED) -> PieceEncoder:
    """This worker's encoder for a tokenizer file; its cache serves every task the worker runs."""
    return PieceEncoder(tokenizer_path(name), cached)


def forget() -> None:
    """Let go of this worker's encoders and their caches, before work that needs the memory."""
    encoder.cache_clear()
