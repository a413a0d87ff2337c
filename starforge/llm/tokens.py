"""Token ids of texts, with the ids of each word remembered per Python worker."""

from __future__ import annotations

import functools
import os
import struct

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words in each of two generations, together some 60 MB in every worker.
CACHED_WORDS = 200_000
_TAIL = b"!#$%&*,./:;?|"
_LAST_PLAIN = "\u00ff"  # up to here, letters have one lower-case form and need no composing


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file, so that it need not exist on the executors.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordIds(dict):
    """Ids of a word as little-endian 32-bit bytes, found on first use.

    For tokenizers that drop white space, ignore case and split off
    punctuation, so a text's ids are those of its words in turn. Plain words
    go straight to the vocabulary model, all others through the whole tokenizer.

    Once ``most_words`` are known they become the older generation. Words used again
    return from there and the others are forgotten with it, so frequent words stay.
    """

    def __init__(self, definition: str, most_words: int = CACHED_WORDS) -> None:
        super().__init__()
        self.most_words = most_words
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.older.pop(word, None) or self._find(word)
        return ids

    def _find(self, word: bytes) -> bytes:
        core = word.rstrip(_TAIL)
        text = core.decode()
        if text.isalpha() and max(text) <= _LAST_PLAIN:
            text = text.lower()
            ids = self.get(text.encode()) or _packed([t.id for t in self.model.tokenize(
                text if core.isascii() else self.as_bytes(text)[0][0])])
            if core != word:
                ids += self[word[len(core):]]
        else:
            ids = _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > self.most_words:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().split()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def word_ids(definition: str, most_words: int = CACHED_WORDS) -> WordIds:
    return WordIds(definition, most_words)
