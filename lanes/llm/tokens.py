"""Fast token ids for many texts with a byte-level BPE vocabulary file of the `tokenizers` library.

Such a vocabulary never joins a token across the start of a " word", so texts are cut there and each
distinct word is encoded once per process. The ids equal those of `Tokenizer.encode` on the whole text.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# How byte-level BPE vocabularies of this family cut texts before merging.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLANKS = re.compile(r" (?:\s|$)")
_WORD_STARTS = re.compile(r" (?=\S)")


class _Encoded(dict):
    """Ids of words as bytes, kept for the first `most` distinct words."""

    def __init__(self, encode, prefix: str, most: int):
        super().__init__()
        self._encode, self._prefix, self._most = encode, prefix, most

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._encode(self._prefix + word), "<u4").tobytes()
        if len(self) < self._most:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without tokens added around them."""

    def __init__(self, path: str, most_words: int = 1_000_000):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self._whole = Tokenizer.from_file(path)
        self._special = [x["content"] for x in model.get("added_tokens", [])]
        alphabet = {c: b for b, c in _byte_letters().items()}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in self._special}
        encode = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._first, self._later = _Encoded(encode, "", most_words // 4), _Encoded(encode, " ", most_words)

    def __call__(self, text: str) -> bytes:
        if any(x in text for x in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *later = _WORD_STARTS.split(text) if _BLANKS.search(text) else text.split(" ")
        return self._first[first] + b"".join(map(self._later.__getitem__, later))


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next free one from 256 on."""
    letters = ByteLevel.alphabet()
    own = {b: chr(b) for b in range(256) if chr(b) in letters}
    rest = (b for b in range(256) if b not in own)
    return own | {b: chr(256 + k) for k, b in enumerate(rest)}


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per file and process, so that it keeps its words between batches."""
    return WordEncoder(path)
