"""Token ids of whole texts, for byte-level vocabularies whose tokens never cross a word.

Texts repeat their words, so a task encodes each distinct word once and looks the rest up.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from functools import lru_cache

import regex

# How byte-level vocabularies cut a text into words before merging bytes inside each.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer words are encoded each time, so that the lookup tables hold short strings only.
LONGEST_KEPT = 64


class WordEncoder:
    """Encodes texts by looking up their words; ``encode_word`` is asked for new ones only.

    White space after another character always starts a new word, so texts are first cut
    before single spaces and line breaks, which is fast, and only new pieces go through the
    word pattern. A text with longer runs of white space, where that shortcut does not hold,
    goes through the pattern as a whole. The tables are emptied once they hold
    ``max_entries`` strings.
    """

    def __init__(self, encode_word: Callable[[str], list[int]], max_entries: int = 300_000):
        self.encode_word = encode_word
        self.max_entries = max_entries
        self.pattern = regex.compile(WORD_PATTERN)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes | None] = {}

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            numbers = self.encode_word(word)
            ids = struct.pack(f"<{len(numbers)}I", *numbers)
            if len(word) <= LONGEST_KEPT:
                self.words[word] = ids
        return ids

    def _by_pattern(self, text: str) -> bytes:
        return b"".join(map(self._word, self.pattern.findall(text)))

    def _piece(self, piece: str) -> bytes | None:
        """Ids of ``piece`` and the space cut off before it; None if it is part of a run of white space."""
        if piece.isalpha():
            return self._word(" " + piece)
        if not piece or piece[-1].isspace():
            return None
        if piece[0] == "\n":  # cut before a line break, where no space was
            return self._word("\n") + self._word(piece[1:]) if piece[1:].isalpha() else self._by_pattern(piece)
        if piece[-1] in ".,;:!?" and piece[:-1].isalpha():
            return self._word(" " + piece[:-1]) + self._word(piece[-1])
        return self._by_pattern(" " + piece)

    def _encode(self, text: str) -> bytes:
        first, *rest = text.replace("\n", " \n").split(" ")
        pieces, ids = self.pieces, []
        for piece in rest:
            known = pieces.get(piece)
            if known is None:
                known = self._piece(piece)
                if known is None:
                    return self._by_pattern(text)
                if len(piece) < LONGEST_KEPT:
                    pieces[piece] = known
            ids.append(known)
        return self._by_pattern(first) + b"".join(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for text in texts:
            if len(self.words) > self.max_entries:
                self.words.clear()
            if len(self.pieces) > self.max_entries:
                self.pieces.clear()
            out.append(self._encode(text))
        return out


def _byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


@lru_cache(maxsize=4)
def tokenizer_encoder(path: str) -> WordEncoder:
    """Encoder for a ``tokenizers`` file, kept for all tasks of a worker process.

    Words are given to the vocabulary's model as they are, so a special token's name in a
    text is ordinary text.
    """
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path).model
    characters = _byte_characters()

    def encode_word(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word.encode().decode("latin-1").translate(characters))]

    return WordEncoder(encode_word)
