"""Exact, fast encoding of long texts by remembering the ids of frequent words."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: White space other than space and line feed; texts holding it are encoded in one piece.
OTHER_SPACE = re.compile(r"[^\S \n]")
#: Letters with the white space before them, up to white space or a sign; else all up to white space.
#: Tokens never cross the start of white space behind a word, nor the place between a letter and a sign behind it.
CHUNK = re.compile(r"[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ \n!-/:-@\[-`{-~]|\Z)|[ \n]*[^ \n]+|[ \n]+")
#: What may stand between two single spaces for both to start a token: no white space at its ends, and none but line feeds inside.
PIECE = re.compile(r"\S(?:[\S\n]*\S)?").fullmatch
#: Words of letters alone, which tokenizers give to their model in one piece.
LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: Letters whose lower case depends on their place or takes several letters.
ODD_CAPITALS = re.compile("[Σİ]")
#: Words remembered in each of two generations.
CACHE_ENTRIES = 150_000


class _UnevenSpace(Exception):
    """A text has white space that is not single spaces and line feeds between words."""


class _Remembered(dict):
    """Results of ``make`` by word.  A word that is used again moves to the younger of two generations."""

    def __init__(self, make: Callable[[str], bytes]):
        self._make, self._older = make, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._make(word)
        if len(self) >= CACHE_ENTRIES:
            self._older = self.copy()
            self.clear()
        self[word] = ids
        return ids


class WordEncoder:
    """Texts to packed little-endian ids, equal to encoding each text as a whole.

    ``tokenizer_file`` must hold a tokenizer that starts a new token wherever
    white space follows a word, as byte-level and word BPE files do.  Names of
    special tokens that occur in a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str, id_type: str = "<u4"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._model, self._type = self._tokenizer.model, np.dtype(id_type)
        self._packed = [i.to_bytes(self._type.itemsize, "little") for i in range(self._tokenizer.get_vocab_size())]
        #: Whether the tokenizer drops white space and ignores case, so that fewer different words remain.
        self._folds = self._encode(" Ab \n aB") == self._encode("ab ab")
        #: Whether a line feed is a token of its own before a word.
        self._cuts_lines = all(self._encode("\n" + w) == self._encode("\n") + self._encode(w) for w in ("the", "The", "é", "x1", "'s", "."))
        self._spelling = self._byte_spelling()
        #: Ids of what stands behind a single space, with that space, and of other parts of texts.
        self._pieces, self._chunks = _Remembered(self._encode_piece), _Remembered(self._encode_chunk)

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=self._type).tobytes()

    def _byte_spelling(self) -> dict[int, str] | None:
        """How the model spells the bytes of letters and spaces, or None if it wants words in another form."""
        from tokenizers.pre_tokenizers import ByteLevel

        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {i: spell(chr(i))[0][0] for i in range(32, 256) if i == 32 or LETTERS(chr(i))}
        letters = "".join(map(chr, self._spelling)).strip()
        words = [letters.lower(), "straße", "the", "été"] + ([] if self._folds else [letters, " The", " à", " ÉTÉ"])
        return self._spelling if all(self._encode_letters(w) == self._encode(w) for w in words) else None

    def _encode_letters(self, word: str) -> bytes:
        """The ids of a word of letters, straight from the model: a third of the time of a whole encoding."""
        packed = self._packed
        return b"".join([packed[t.id] for t in self._model.tokenize(word.translate(self._spelling))])

    def _encode_chunk(self, chunk: str) -> bytes:
        return self._encode_letters(chunk) if self._spelling and LETTERS(chunk) else self._encode(chunk)

    def _encode_piece(self, piece: str) -> bytes:
        if self._spelling and LETTERS(piece):
            return self._encode_letters(piece if self._folds else " " + piece)
        if not PIECE(piece):
            raise _UnevenSpace
        return self._encode_parts(" " + piece)

    def _encode_parts(self, text: str) -> bytes:
        """The ids of a text without white space other than spaces and line feeds, from those of its words and signs."""
        ids = []
        for chunk in CHUNK.findall(text):
            if chunk[0] == "\n" and self._cuts_lines and PIECE(chunk[1:]):
                ids.append(self._chunks["\n"])
                chunk = chunk[1:]
            ids.append(self._pieces[chunk[1:]] if chunk[0] == " " and LETTERS(chunk) else self._chunks[chunk])
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        if self._folds:
            if ODD_CAPITALS.search(text):
                return self._encode(text)
            text = text.lower()
        first, *pieces = text.split(" ")
        try:
            if first and not PIECE(first):
                raise _UnevenSpace
            return self._encode_parts(first) + b"".join(map(self._pieces.__getitem__, pieces))
        except _UnevenSpace:
            return self._encode(text) if OTHER_SPACE.search(text) else self._encode_parts(text)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, id_type: str = "<u4") -> WordEncoder:
    """The process's encoder, so that a worker's next task finds the words of those before it."""
    return WordEncoder(tokenizer_file, id_type)
