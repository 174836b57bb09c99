"""Cut texts into short chunks that a byte-level tokenizer encodes independently.

The tokenizers' split pattern never joins a visible character to white space that
follows it, so a text may be cut at the start of any white-space run, and also
before the run's last space when a word follows. A chunk is most often a space and
the word after it. The few distinct chunks of a corpus are then encoded once each
instead of once per occurrence.

A chunk is written as its key: the text after its leading space or, when it does
not start with a single space, a space followed by the chunk's exact text.
"""

from __future__ import annotations

import re

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space as the tokenizers' patterns define it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_INSIDE_RUN = re.compile(f" (?<=[{SPACE}] )(?=[{SPACE}]|\\Z)")
_CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def chunk_keys(text: str) -> list[str]:
    """Keys of the chunks of ``text``, in order."""
    if _INSIDE_RUN.search(text):
        return [" " + chunk for chunk in _CHUNK.findall(text)]
    keys = text.split(" ")
    keys[0] = " " + keys[0]
    return keys


def chunk_text(key: str) -> str:
    """The exact text of the chunk that ``key`` stands for."""
    return key[1:] if key[:1] == " " else " " + key
