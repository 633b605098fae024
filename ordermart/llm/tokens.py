"""Token ids of texts in which control strings are ordinary text, and the bytes of each id."""

from __future__ import annotations

import os
from array import array
from functools import cache

from tokenizers import Tokenizer

from ordermart.llm.packing import LONGEST, WordwiseTokenizer


class PlainTokenizer(WordwiseTokenizer):
    """Byte-level BPE ids; no text gives a special id.

    `path` is a rank file. The same vocabulary lies beside it as .json, for
    parts that are too long for the splitting expression.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.size = self.encoding.n_vocab
        self.bytes = [self._bytes(i) for i in range(self.size)]

    def _bytes(self, i: int) -> bytes:
        try:
            return self.encoding.decode_single_token_bytes(i)
        except KeyError:  # an unused id
            return b""

    def ids(self, part: str) -> list[int]:
        if len(part) <= LONGEST:
            return self.encoding.encode_ordinary(part)
        return _whole_file(self.fallback).encode(part, add_special_tokens=False).ids

    def _ids(self, part: str) -> bytes:
        return array("I", self.ids(part)).tobytes()

    def text(self, ids) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode()


@cache
def _whole_file(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def plain_tokenizer(path: str) -> PlainTokenizer:
    """One tokenizer for all tasks of a Python process, so that they share what it remembers."""
    return PlainTokenizer(path)


def tokenizer_file(name: str) -> str:
    """The path of a file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
