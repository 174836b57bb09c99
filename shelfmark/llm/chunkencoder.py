"""Encode texts with a vocabulary file of the tokenizers library, each distinct chunk once per task."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

from shelfmark.llm.spacechunks import SPLIT_PATTERN, chunk_keys, chunk_text

GROUP_CHARS = 2 << 20
ENTRY_BYTES = 150  # what remembering a chunk takes besides its text and ids


def merge_ranks(vocabulary: str) -> dict[bytes, int] | None:
    """Token bytes with their ids, if the vocabulary merges plain byte pairs in the order of their ids.

    Such a vocabulary can be encoded by ranks, which is several times faster. Others,
    and those with a normaliser or a split of their own, give None.
    """
    parts = json.loads(vocabulary)
    split, model = parts.get("pre_tokenizer") or {}, parts["model"]
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True) and not parts.get("normalizer")
    if not plain or model.get("type", "BPE") != "BPE" or model.get("ignore_merges") or model.get("dropout"):
        return None
    # Printable bytes stand for themselves in the file, the others for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged) or len(set(merged)) < len(merged):
        return None
    added = {t["content"] for t in parts.get("added_tokens", ())}
    return {bytes(byte_of[c] for c in token): number for token, number in model["vocab"].items() if token not in added}


class ChunkEncoder:
    """Whole-text token ids of a byte-level vocabulary, as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: str, remembered_bytes: int = 64 << 20):
        import tiktoken

        ranks = merge_ranks(vocabulary)
        self.vocabulary = vocabulary
        self.by_rank = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}) if ranks else None
        parts = json.loads(vocabulary)
        added = parts.get("added_tokens") or []
        self.specials = [token["content"] for token in added]
        self.largest_id = max([*parts["model"]["vocab"].values(), *(token["id"] for token in added)])
        self.remembered_bytes = remembered_bytes
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    @cached_property
    def tokenizer(self):
        """The library's own tokenizer, only made for texts or vocabularies that need it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.vocabulary)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for low in range(0, len(texts), 4096):
            for found in self.tokenizer.encode_batch_fast(texts[low: low + 4096], add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text; a null is empty. A text that holds a special token is encoded in one piece."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        keys = [None if any(s in text for s in self.specials) else chunk_keys(text) for text in texts]
        if self.known_bytes > self.remembered_bytes:
            self.known.clear()
            self.known_bytes = 0
        new = list(set().union(*(k for k in keys if k)) - self.known.keys())
        if self.by_rank:
            encode = self.by_rank.encode_ordinary
            self.known.update((key, array("I", encode(chunk_text(key))).tobytes()) for key in new)
        else:
            self.known.update(zip(new, self._encode([chunk_text(key) for key in new])))
        self.known_bytes += sum(len(key) + len(self.known[key]) + ENTRY_BYTES for key in new)
        for text, own in zip(texts, keys):
            yield b"".join(map(self.known.__getitem__, own)) if own is not None else next(self._encode([text]))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> ChunkEncoder:
    """The task's encoder, kept by the Python worker for its next task."""
    return ChunkEncoder(vocabulary)
