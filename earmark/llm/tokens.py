"""Token ids of whole texts from a public tokenizer, computed once per distinct word.

A byte-level tokenizer never joins characters across a space that is followed
by something else than white space. Texts are therefore cut there, and each
distinct piece is encoded once per Python worker and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from array import array

from tokenizers import Tokenizer
from tokenizers.models import BPE

TOKENIZER_FILE = "byte_bpe_50k.json"
_WIDE_SPACE = re.compile(r" \s")
_CUT = re.compile(r" (?=\S)")


# The tokenizer's model reads each byte as one printable character: those in the three ranges as
# themselves, the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
SPACE = chr(_BYTE_CHARACTERS[32])


class PieceCache(dict):
    """Encoded pieces by their text without the space before them, as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, most: int = 800_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Only new words reach the model, so its own cache would never be hit.
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.model = BPE(model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]], cache_capacity=0)
        self.marks: dict[str, bytes] = {}
        self.most = most

    def whole(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer's full path."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def mark(self, text: str) -> bytes:
        """Ids of punctuation or a line break, kept by themselves."""
        if text not in self.marks:
            self.marks[text] = self.whole(text)
        return self.marks[text]

    def word(self, text: str, before: str) -> bytes:
        """Ids of ``text`` after ``before`` (a space or nothing); letters with punctuation after them need no general splitting."""
        letters = text.rstrip(".,;:!?")
        if not letters.isalpha():
            return self.whole(before + text)
        plain = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        coded = array("I", [t.id for t in self.model.tokenize(SPACE + plain if before else plain)]).tobytes()
        return coded + self.mark(text[len(letters) :]) if len(letters) < len(text) else coded

    def __missing__(self, piece: str) -> bytes:
        left, line_break, right = piece.partition("\n")
        if line_break and left and right and not left[-1].isspace() and not right[0].isspace() and "\n" not in right:
            return self[left] + self.mark(line_break) + self.word(right, "")
        self[piece] = coded = self.word(piece, " ")
        return coded

    def encode(self, text: str) -> bytes:
        """Ids of a text; the cache starts anew when it has grown past its bound.

        A special token's name gets its one id, and spaces before it are not split
        as they are before a word, so such a text is encoded as a whole.
        """
        if any(name in text for name in self.names):
            return self.whole(text)
        if len(self) > self.most:
            self.clear()
            self.marks.clear()
        first, *rest = _CUT.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


_caches: dict[str, PieceCache] = {}


def piece_cache(path: str) -> PieceCache:
    """This worker's cache for a tokenizer file, which every node must be able to read."""
    if path not in _caches:
        _caches[path] = PieceCache(path)
    return _caches[path]


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
