"""Token ids of texts from a tokenizer file, fast enough for a corpus."""

from __future__ import annotations

import json
import os
from array import array

import regex
from tokenizers import Tokenizer

from strata.llm.words import WordTable


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(256 + k) for k, b in enumerate(others)}


# Text that needs no composition and whose letters and cases all versions of Unicode agree on.
LATIN = regex.compile("[\\x00-\u024F]*")


class TextEncoder:
    """Texts to token ids, as little-endian unsigned 32-bit numbers, equal to the tokenizer's own.

    Where a tokenizer drops white space and splits the text by a pattern, no
    token reaches over white space, and the pieces of a text are independent
    of each other; each distinct piece is encoded once and remembered. Latin
    text is split here. A word with other letters, or with a special token's
    string, is a piece that the tokenizer splits. Any other tokenizer encodes
    whole texts.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        self.special = [x["content"] for x in parts.get("added_tokens", [])]
        self.pattern = self._split_pattern(parts)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known = WordTable(self.encode_piece)

    @staticmethod
    def _split_pattern(spec: dict) -> regex.Pattern | None:
        """The pattern of a tokenizer whose tokens never reach over white space."""
        steps = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in splits] != ["Split", "ByteLevel"]:
            return None
        first, second = splits
        if not first["invert"] or first["behavior"] != "Removed" or second["use_regex"] or second["add_prefix_space"]:
            return None
        found = regex.compile(first["pattern"]["Regex"])
        return None if found.search(" \t\n\v\f\r") else found

    def _latin(self, text: str) -> bool:
        return LATIN.fullmatch(text) is not None and not any(s in text for s in self.special)

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, in order; their token ids joined are those of the text."""
        if self.pattern is None:
            return [text]
        if self._latin(text):
            return self.pattern.findall(text.lower())
        out = []
        for word in map(bytes.decode, text.encode().split()):
            out += self.pattern.findall(word.lower()) if self._latin(word) else [word]
        return out

    def encode_piece(self, piece: str) -> bytes:
        """The token ids of one piece by the tokenizer's own merges."""
        if self.pattern is None or not self._latin(piece):
            return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        spelled = piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The token ids of a whole text."""
        return b"".join(map(self.known.__getitem__, self.pieces(text)))
