"""Lower-case BPE with word ends: whole texts to token ids, as the tokenizers library gives them.

Texts are lower-cased and cut into words, single digits and runs of marks; each of these
pieces is encoded on its own and remembered. In the vocabulary a piece's last token ends in
``</w>``. Here a line feed stands for that ending, since no piece holds white space, so
merging by rank does the same. Words with characters beyond Latin Extended-A go to the
tokenizers library, which knows their composed and lower-case forms.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from cellscope.llm.byte_bpe import SPACE, Memo, _class_of
from cellscope.llm.packing import _bytes_of_chars

WORD_END = "</w>"
# Up to this character, lower case stays within the letters and numbers of PIECES.
LAST_LATIN = 0x17F
FAR = re.compile("[ƀ-\U0010ffff]")
LETTERS, NUMBERS = _class_of("L", LAST_LATIN), _class_of("N", LAST_LATIN)
PIECES = re.compile(f"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{NUMBERS}]|[^{SPACE}{LETTERS}{NUMBERS}]+")
WORDS = re.compile(f"[^{SPACE}]+")


class WordEncoder:
    """Encodes with one vocabulary; built once per worker process."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        special = {t["id"] for t in model["added_tokens"]}
        chars = _bytes_of_chars()
        ranks = {}
        for token, rank in model["model"]["vocab"].items():
            if rank not in special:
                ends = len(token) > len(WORD_END) and token.endswith(WORD_END)
                body = token.removesuffix(WORD_END) if ends else token
                ranks[bytes(map(chars.__getitem__, body)) + b"\n" * ends] = rank
        self.merging = tiktoken.Encoding("word_bpe", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        self.pieces = Memo(lambda piece: self._packed(self.merging.encode_ordinary(piece + "\n")))
        self.words = Memo(self._encode_word)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        if FAR.search(word):
            return self._packed(self.library.encode(word, add_special_tokens=False).ids)
        return self._encode_near(word)

    def _encode_near(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text.lower())))

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit numbers."""
        text = text or ""
        if FAR.search(text):
            return b"".join(map(self.words.__getitem__, WORDS.findall(text)))
        return self._encode_near(text)


@lru_cache(maxsize=2)
def encoder_for(vocabulary: str) -> WordEncoder:
    """The encoder of a tokenizer file's content, built once per worker process."""
    return WordEncoder(vocabulary)
