"""Token ids of whole texts from a tokenizer that drops white space, encoded once per distinct word.

Such a tokenizer (``word_bpe_49k.json``) cuts a text at white space first, so a
text's ids are its words' ids one after another.
"""

from __future__ import annotations

import json
import os
from array import array
from unicodedata import is_normalized

from tokenizers import Tokenizer
from tokenizers.models import BPE

from earmark.llm.tokens import _BYTE_CHARACTERS

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PUNCTUATION = ".,;:!?"
# Letters whose lower case depends on their place in a word or is two characters.
UNEVEN_CASE = {"Σ", "İ"}


class WordCache(dict):
    """Encoded words by their text, as little-endian unsigned 32-bit ids, within ``most_bytes`` of text."""

    def __init__(self, path: str, most_bytes: int = 60_000_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Only new words reach the model, so its own cache would never be hit.
        self.model = BPE(model["vocab"], merges, cache_capacity=0, end_of_word_suffix=model["end_of_word_suffix"])
        self.marks: dict[str, bytes] = {}
        self.most_bytes = most_bytes
        self.held = 0

    def whole(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer's full path."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _mark(self, text: str) -> bytes:
        if text not in self.marks:
            self.marks[text] = self.whole(text)
        return self.marks[text]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if letters.isalpha() and (letters.isascii() or is_normalized("NFC", letters) and UNEVEN_CASE.isdisjoint(letters)):
            lower = letters.lower()
            plain = lower if lower.isascii() else lower.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            coded = array("I", [token.id for token in self.model.tokenize(plain)]).tobytes()
            if len(letters) < len(word):
                # Runs of marks differ without end, so only short ones are kept.
                end = word[len(letters) :]
                coded += self._mark(end) if len(end) < 4 else self.whole(end)
        else:
            coded = self.whole(word)
        if len(word) < 1000:
            self[word] = coded
            self.held += len(word) + len(coded) + 100
        return coded

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; the cache starts anew when it has grown past its bound."""
        if self.held > self.most_bytes:
            self.clear()
            self.held = 0
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_caches: dict[str, WordCache] = {}


def word_cache(path: str) -> WordCache:
    """This worker's cache for a tokenizer file, which every node must be able to read."""
    if path not in _caches:
        _caches[path] = WordCache(path)
    return _caches[path]


def word_tokenizer() -> str:
    """The tokenizer of whole words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
