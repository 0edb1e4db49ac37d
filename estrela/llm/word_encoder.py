"""Byte-level BPE of whole texts, word by word, with what a worker has encoded before kept at hand."""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from types import ModuleType

import numpy as np
import regex

# Words, and parts of words, that a worker process remembers, twice over at most; about 400 MB.
KEPT_WORDS = 700_000
KEPT_PARTS = 500_000


class Recent(dict):
    """Values by key, made when first asked for. Once ``size`` keys are in, those not asked for since go first."""

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: its own if it prints, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def cut_words(text: str) -> list[str]:
    """``text`` cut at single blanks between other characters, which no byte-level BPE token reaches across.

    All but the first word have lost the blank before them.
    """
    ends = text.startswith(" ") or text.endswith(" ")
    return BLANK.split(text) if ends or BLANKS.search(text) else text.split(" ")


BLANK = regex.compile(r"(?<=\S) (?=\S)")
BLANKS = re.compile(r" (?:\s|(?<=\s ))")
# How a byte-level tokenizer splits text before it merges. Letters are settled for these scripts only; the
# tokenizer itself splits words with other characters.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
OLD_SCRIPTS = regex.compile("[\x00-ͯ]*+")


class WordEncoder:
    """Encodes texts with the byte-level BPE tokenizer file at ``path``.

    Strings of special tokens in a text become those tokens, or stay plain text with ``plain``.
    """

    def __init__(self, path: str, plain: bool = False):
        # Spark runs a task on every core; threads of the library's own would only cost memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.type = np.dtype(self.code)
        self.specials = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        split = self.tokenizer.pre_tokenizer
        self.known_split = (isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
                            and self.tokenizer.normalizer is None)
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.parts = Recent(self._merge, KEPT_PARTS)
        self.later = Recent(lambda word: self.encode_word(" " + word), KEPT_WORDS)

    def _merge(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            letters = part.replace(" ", self.letters[32])
        else:
            letters = part.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [token.id for token in self.model.tokenize(letters)]).tobytes()

    def encode_word(self, word: str) -> bytes:
        """The ids of a piece of text, packed."""
        if self.known_split and (word.isascii() or OLD_SCRIPTS.fullmatch(word)):
            if word[1:].isalpha() and word[0] == " ":
                return self.parts[word]
            if not any(s in word for s in self.specials):
                return b"".join(map(self.parts.__getitem__, PARTS.findall(word)))
        return array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed."""
        words = cut_words(text)
        return self.encode_word(words[0]) + b"".join(map(self.later.__getitem__, words[1:]))


def kept_in_worker(name: str, make: Callable):
    """What ``make`` returns, made once in this worker process and kept under ``name`` for its later tasks.

    Python workers run many tasks, but functions sent to them start each one with fresh globals. What is to
    last therefore lives in a module of its own.
    """
    kept = sys.modules.setdefault("estrela_kept_in_worker", ModuleType("estrela_kept_in_worker")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]
