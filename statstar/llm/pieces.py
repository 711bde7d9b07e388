"""Splitting text into the pieces that a BPE vocabulary file encodes on their own.

A tokenizer never merges across pieces, so what holds for a piece (its ids, its
number of tokens) can be worked out once and looked up wherever it occurs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

from tokenizers import Tokenizer

# Letters, numbers and white space among the characters up to U+02AF.
_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ʯ"
_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
_SPACES = "\t-\r \x85\xa0"

# Texts with other characters are split by the tokenizers library itself.  Two letters
# within the range count as others, since their lower-case forms lie beyond it.
_OTHER = re.compile("[^\x00-ȹȻ-Ƚȿ-ʯ]")

BYTE_LEVEL = re.compile(
    f" ?[{_LETTERS}]+| ?[{_NUMBERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
WORD_END = re.compile(
    f"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
)

# Pieces longer than this are rare; they are worked out each time they occur.
_LONGEST_KEPT = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceMemo(dict):
    """Results by piece, worked out at the first lookup.

    Holds at most twice ``size`` pieces: the older half goes when the newer one
    is full, so frequent pieces stay.
    """

    def __init__(self, work_out: Callable[[str], object], size: int = 200_000):
        super().__init__()
        self._work_out, self._size, self._older = work_out, size, {}

    def __missing__(self, piece: str):
        result = self._older.get(piece)
        if result is None:
            result = self._work_out(piece)
        if len(piece) <= _LONGEST_KEPT:
            if len(self) >= self._size:
                self._older = dict(self)
                self.clear()
            self[piece] = result
        return result


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100.
    """
    table, spare = {}, 0x100
    for byte in range(256):
        if 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xFF and byte != 0xAD:
            table[byte] = chr(byte)
        else:
            table[byte] = chr(spare)
            spare += 1
    return table


class ByteLevelSplitter:
    """Pieces of texts for a byte-level vocabulary, special tokens apart."""

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        added = self._library.get_added_tokens_decoder()
        self.special = {token.content: number for number, token in added.items()}
        self._apart = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")

    def pieces(self, text: str) -> Iterator[tuple[bool, list[str]]]:
        """Runs of pieces in order; True marks a run that is one special token."""
        for k, part in enumerate(self._apart.split(text)):
            if k % 2:
                yield True, [part]
            elif _OTHER.search(part):
                found = self._library.pre_tokenizer.pre_tokenize_str(part)
                yield False, [part[start:end] for _, (start, end) in found]
            else:
                yield False, BYTE_LEVEL.findall(part)


class WordEndVocabulary:
    """A lower-casing BPE vocabulary with word ends, looked up piece by piece.

    ``pieces`` gives the pieces of a text, or None where special tokens inside
    leave it to the library to encode the text as a whole.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._bytes = {byte: char for byte, char in byte_characters().items()}
        added = self._library.get_added_tokens_decoder().values()
        self._special = re.compile("|".join(re.escape(t.content) for t in added) or "(?!)")

    def pieces(self, text: str) -> list[str] | None:
        if self._special.search(text):
            return None
        if _OTHER.search(text):
            text = self._library.normalizer.normalize_str(text)
            return [text[start:end] for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)]
        return WORD_END.findall(text.lower())

    def ids_of_piece(self, piece: str) -> list[int]:
        written = piece.encode().decode("latin-1").translate(self._bytes)
        return [token.id for token in self._model.tokenize(written)]

    def ids_of_text(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids
