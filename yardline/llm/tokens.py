"""Fast token ids from a public tokenizer file, by remembering words."""

from __future__ import annotations

import os
import string
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

WORDS_KEPT = 500_000
WORD_TOKENIZER = "word_bpe_49k.json"
SYMBOLS = string.punctuation.replace("'", "")


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """The path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a tokenizer that ignores case and never joins letters, symbols and white space.

    Such a tokenizer gives each word the same ids wherever it stands, so the
    ids of a text are those of its words in order, and "Word," needs no more
    than "word" and ",". At most twice ``WORDS_KEPT`` words stay in memory.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.tokenizer = Tokenizer.from_file(path)
        parts = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in (" Ab,\n\nb ", "ab", ",", "b")]
        if parts[0] != parts[1] + parts[2] + parts[3]:
            raise ValueError(f"{path} doesn't encode words independently")
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.older_parts: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers, without special tokens; none for null."""
        words = (text or "").replace("\n", " ").split(" ")
        new = set(words).difference(self.words)
        if new:
            if len(self.words) + len(new) > WORDS_KEPT:
                # Words that are still in use come back from the older half without being encoded again.
                self.older_words, self.words = self.words, {}
                self.older_parts, self.parts = self.parts, {}
                new = set(words)
            self._learn(new)
        return b"".join(map(self.words.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        older = self.older_words.keys() & words if self.older_words else ()
        for word in older:
            self.words[word] = self.older_words[word]
        split = {word: _letters_and_symbols(word) for word in words.difference(older)}
        new = []
        for part in {part for parts in split.values() for part in parts}.difference(self.parts):
            if part in self.older_parts:
                self.parts[part] = self.older_parts[part]
            else:
                new.append(part)
        # ASCII letters need no normalizing or splitting, so they go straight to the model.
        other = [part for part in new if not (part.isascii() and part.isalpha())]
        for part in set(new).difference(other):
            self.parts[part] = array("I", [token.id for token in self.model.tokenize(part)]).tobytes()
        for part, encoding in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.parts[part] = array("I", encoding.ids).tobytes()
        for word, (letters, symbols) in split.items():
            self.words[word] = self.parts[letters] + self.parts[symbols]


def _letters_and_symbols(word: str) -> tuple[str, str]:
    """Lower-cased letters and the symbols after them; any other word whole."""
    letters = word.rstrip(SYMBOLS)
    # The small form of a capital sigma depends on its place, so such words stay as they are.
    if letters.isalpha() and "Σ" not in letters:
        return letters.lower(), word[len(letters) :]
    return word, ""


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)
