"""Byte-level BPE ids of whole texts from a local rank file, and the bytes that ids stand for.

`tiktoken` encodes each match of a split pattern by itself. Its pattern search keeps a step for every blank of a
run and fails on very long ones, so long texts are cut first, only where a match ends whatever surrounds it: before
a blank that follows another character. Runs of very many blanks are one match each and are encoded as such.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The characters that \s means there.
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
SLICE = 1 << 16  # characters from which on a text is cut


def text_parts(text: str, most: int = SLICE) -> Iterator[tuple[str, bool]]:
    """Parts of a text that can be encoded one by one, each with whether it is a single match.

    Parts have about `most` characters, more only where a longer stretch holds no blank.
    """
    start = 0
    for run in [*re.finditer(f"{_BLANK}{{{most},}}", text), None]:
        end = run.start() if run else len(text)
        while end - start > most:
            cut = re.compile(rf"\S(?=[ \n\r\t])").search(text, start + most - 1, end)
            if cut is None:
                break
            yield text[start : cut.end()], False
            start = cut.end()
        yield text[start:end], False
        if run:
            # The last blank before another character belongs to what follows.
            start = run.end() - (run.end() < len(text))
            yield text[end:start], True


class ByteEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens, and decodes such ids."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._matches = tiktoken.Encoding("matches", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._single = tiktoken.Encoding("single", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if len(text) <= SLICE:
            return np.array(self._matches.encode_ordinary(text), "<u4").tobytes()
        parts = ((self._single if single else self._matches).encode_ordinary(part) for part, single in text_parts(text))
        return b"".join(np.array(ids, "<u4").tobytes() for ids in parts)

    def decode(self, ids: bytes) -> bytes:
        return self._matches.decode_bytes(np.frombuffer(ids, "<u4").tolist())


@cache
def encoder(path: str) -> ByteEncoder:
    """One encoder per file and process."""
    return ByteEncoder(path)


def token_ids(text: Column, path: str) -> Column:
    """Ids of a text by the rank file at `path`, as binary. Null and empty texts have none."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((encoder(path).encode(t.as_py()) for t in texts), pa.binary())

    return encode(F.coalesce(text.cast("string"), F.lit("")))


def decoded_bytes(ids: Column, path: str) -> Column:
    """The bytes that ids as of `token_ids` stand for; they need not be valid UTF-8 where ids were cut off. Null stays null."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array((None if r.as_py() is None else encoder(path).decode(r.as_py()) for r in rows), pa.binary())

    return decode(ids)
