"""Token ids of whole texts, by a tokenizer file of the tokenizers library.

The vocabulary splits at white space, so a text's ids are those of its
white-space separated chunks in a row. Each worker keeps the ids of chunks it
has met, which saves most of the encoding work in ordinary prose.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_FILE = "word_bpe_49k.json"
#: Chunks a worker remembers before it starts afresh; about 35 MB.
REMEMBERED_CHUNKS = 200_000

#: A word of Latin letters, then ASCII marks: the common chunk. Its
#: letters are one word to the vocabulary and its marks another.
PLAIN_CHUNK = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: What str.split takes for white space but the vocabulary doesn't.
ODD_SPACES = "\x1c\x1d\x1e\x1f"


def default_tokenizer() -> str:
    """The word vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering chunks."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: to_bytes.pre_tokenize_str(chr(code))[0][0]
                        for code in range(0xC0, 0x100)}
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """The ids of a chunk not met before, remembered."""
        plain = PLAIN_CHUNK.fullmatch(chunk)
        if not plain:
            ids = self._whole(chunk)
        elif plain[2]:
            ids = self.encode(plain[1]) + (self.known.get(plain[2]) or self._chunk(plain[2]))
        else:
            word = chunk.lower()
            tokens = self.model.tokenize(word if word.isascii() else word.translate(self.letters))
            ids = array("I", [token.id for token in tokens]).tobytes()
        self.known[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as bytes; none for null or empty."""
        if not text:
            return b""
        if any(space in text for space in ODD_SPACES):
            return self._whole(text)
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        known, chunk_ids = self.known.get, self._chunk
        return b"".join([known(chunk) or chunk_ids(chunk) for chunk in text.split()])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)
