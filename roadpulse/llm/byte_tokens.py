"""Token ids of byte-level BPE tokenizers, with most words taken from memory.

Such a tokenizer never joins a space that follows a letter or mark with what stands before it, so a
text can be cut there and every segment encoded by itself. Words repeat, so most segments are known.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words kept in memory by each Python worker: about 200 MB.
CACHED = 1_000_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"[ -~\n{_LETTERS}]*").fullmatch
#: How these tokenizers part a text of plain characters before they merge bytes.
_PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+").findall
_UNEVEN = re.compile(r"\s ").search
_CUTS = re.compile(r"(?<=\S) ").split


def byte_letters() -> dict[int, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary, by byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return dict(zip(shown + hidden, shown + [256 + i for i in range(len(hidden))]))


class ByteTokens(dict):
    """Token ids, as bytes with 4 for each, of words that follow a space. ``plain_specials``: special tokens' strings are ordinary text."""

    def __init__(self, path: str, plain_specials: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        specials = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(specials) or "(?!)").search
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.parts: dict[str, bytes] = {}

    def part(self, text: str) -> bytes:
        found = self.parts.get(text)
        if found is None:
            shown = text.encode().decode("latin-1").translate(self.letters)
            found = array("I", [token.id for token in self.model.tokenize(shown)]).tobytes()
            if len(self.parts) >= CACHED:
                self.parts.clear()
            self.parts[text] = found
        return found

    def segment(self, text: str) -> bytes:
        if _PLAIN(text) and not self.special(text):
            return b"".join(map(self.part, _PARTS(text)))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        self[word] = found = self.segment(" " + word)
        return found

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text; null has none."""
        first, *words = words_of(text or "")
        return self.segment(first) + b"".join(map(self.__getitem__, words))


def words_of(text: str) -> list[str]:
    """``text`` cut at each space that follows a character other than white space; the first word may be empty."""
    return _CUTS(text) if _UNEVEN(text) else text.split(" ")


@lru_cache(maxsize=2)
def byte_tokens(path: str, plain_specials: bool = False) -> ByteTokens:
    """The tokenizer of ``path``, loaded once per Python worker."""
    return ByteTokens(path, plain_specials)
