"""Token ids of a byte-level BPE tokenizer, with words that recur looked up.

The tokenizer splits a text before a space that follows a word, whatever else
stands around it, and encodes the parts on their own. Texts are therefore cut
at spaces and every distinct word is encoded once per task.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Ids as the tokenizer gives them: little-endian, unsigned, 32 bits each.
ID_TYPE = np.dtype("<u4")
#: How a byte-level BPE tokenizer splits a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that may belong to the white space around it rather than to the next word.
_JOINED_SPACE = re.compile(r"\s (?!\S)")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenIds(dict):
    """Maps a word to the ids (as bytes) of that word after a space.

    ``path`` is a tokenizer file whose pre-tokenizer is byte-level with the
    usual split into optional space plus letters, digits or symbols. At most
    ``limit`` words are remembered; then the memory starts afresh.
    """

    def __init__(self, path: str, limit: int = 250_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _word_encoder(self.tokenizer, self.special)
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[word] = _bytes(self.words.encode_ordinary(" " + word))
        return ids

    def plain(self, text: str) -> bytes:
        """Ids of a text by the tokenizers library alone."""
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, the same as ``plain`` gives."""
        if _JOINED_SPACE.search(text) or any(t in text for t in self.special):
            return self.plain(text)
        first, *words = text.split(" ")
        start = _bytes(self.words.encode_ordinary(first)) if first else b""
        return start + b"".join(map(self.__getitem__, words))


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _word_encoder(tokenizer: Tokenizer, special: list[str]) -> tiktoken.Encoding:
    """The same vocabulary for tiktoken, which is much faster on single words.

    A byte-level vocabulary writes each byte as a printable character: those
    that print stand for themselves, the others follow from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in tokenizer.get_vocab().items()
        if token not in special
    }
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
