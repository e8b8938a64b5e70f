"""Byte-level BPE ids of texts, with a cache of the words already encoded.

A byte-level BPE vocabulary of this kind splits a text into words, runs of
punctuation and white space before it merges anything.  Texts are therefore cut
at white space, and a piece that is a plain word, perhaps with punctuation
behind it, is merged by itself and remembered.  Everything else goes through
the tokenizer unchanged.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from functools import lru_cache

# White space as the vocabulary's splitting rule means it (Unicode's White_Space).
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _word_merger(path: str):
    """A function that merges one word, or None if the file's merges are not ranked by id."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    # Byte-level vocabularies show printable bytes as themselves, the others from code point 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(shown)))}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    ranks = [model["vocab"].get(a + b, -1) for a, b in merges]
    if not ranks or ranks != list(range(256, 256 + len(ranks))):
        return None
    tokens = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if i < 256 + len(ranks)}
    return tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=tokens, special_tokens={}).encode_ordinary


class _Cache(dict):
    """Ids of a piece as little-endian unsigned 32-bit values; bounded in size."""

    max_pieces, max_chars = 300_000, 30

    def __init__(self, tokenizer, merge_word):
        super().__init__()
        self._tokenizer, self._merge_word = tokenizer, merge_word

    def _ids(self, piece: str) -> bytes:
        word = piece.rstrip(string.punctuation)
        if self._merge_word and word[word[:1] == " ":].isalpha():
            if word != piece:
                return self[word] + self[piece[len(word):]]
            ids = self._merge_word(piece)
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        ids = self._ids(piece)
        if len(self) < self.max_pieces and len(piece) <= self.max_chars:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts exactly as the vocabulary file does on the whole text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self._ids = _Cache(self._tokenizer, _word_merger(path))

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four little-endian bytes each."""
        return b"".join(map(self._ids.__getitem__, _PIECES.findall(text)))

    def decode(self, ids) -> str:
        return self._tokenizer.decode(list(ids), skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _WordCache(dict):
    """Packed ids of a piece without blanks; bounded in size."""

    max_pieces, max_chars = 300_000, 30

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def _encoded(self, piece: str) -> bytes:
        word = piece.rstrip(string.punctuation)
        # A capital I with a dot ends in a mark when in lower case, and marks stay with punctuation.
        if word != piece and word.isalpha() and word[-1] != "\u0130":
            return self[word] + self[piece[len(word):]]
        if piece.isascii() and piece.isalpha():  # nothing to normalise or to split
            ids = [token.id for token in self._tokenizer.model.tokenize(piece.lower())]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        packed = self._encoded(piece)
        if len(self) < self.max_pieces and len(piece) <= self.max_chars:
            self[piece] = packed
        return packed


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, exactly as it does on the whole text.

    No token of such a vocabulary reaches over white space, so each piece between blanks is encoded
    by itself and remembered.
    """

    _PIECES = re.compile("[^ \t\n\r]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self._ids = _WordCache(tokenizer)

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four little-endian bytes each."""
        return b"".join(map(self._ids.__getitem__, self._PIECES.findall(text)))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(path)


def word_vocabulary() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
