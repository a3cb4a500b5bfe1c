"""Token ids of whole texts for tokenizers that drop white space between words.

Such a tokenizer never lets a token cross white space, so a text's ids are the
ids of its words, one after the other. Words repeat, so each Python worker keeps
the ids of words it has met and asks the tokenizer only for new ones.
"""

import os
import string
import unicodedata
from array import array
from functools import lru_cache

CACHED_WORDS = 1_200_000
_TRAILING = "".join(c for c in string.punctuation if c != "'")


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


class WordIds(dict):
    """The ids of words, as bytes of little-endian unsigned 32-bit numbers; new words are encoded when asked for."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.byte_characters = _byte_characters()

    def _whole(self, piece: str) -> bytes:
        """Ids of any piece of text, by the full tokenizer."""
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Ids of the word's letters, which the model takes as one unit, then of the marks at its end."""
        core = word.rstrip(_TRAILING)
        if not core.isalpha() or "Σ" in core:
            found = self._whole(word)
        else:
            letters = unicodedata.normalize("NFC", core.lower())
            if not letters.isalpha():
                found = self._whole(word)
            elif core != word or letters != word:
                tail = word[len(core):]
                found = self[letters] + (self[tail] if tail else b"")
            else:
                shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.byte_characters)
                found = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        self[word] = found
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        return [b"".join([self[w] for w in (text or "").replace("\n", " ").split(" ")]) for text in texts]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One store of word ids for each tokenizer file and Python worker."""
    return WordIds(path)
