"""Count tokens by merging symbol pairs, without producing token ids.

A word's characters form a linked list, and a heap holds its mergeable adjacent
pairs. The best-ranked pair (the leftmost among equals) is merged until none is
left. The count is the number of symbols at the start minus the number of merges.
Each distinct word of the corpus is counted once.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmark.llm.wordexchange import WordBlocks, pack_numbers, unpack_numbers

MARK = "▁"  # stands for a space inside pieces
_RUNS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def split_marked(text: str) -> list[bytes]:
    """Cut a text where no piece of the vocabulary can reach across: before each run of spaces.

    A word is written without its one leading space mark; anything else is written
    in full after a space.
    """
    if not text:
        return []
    if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
        return [(" " + run).encode() for run in _RUNS.findall(MARK + text.replace(" ", MARK))]
    return text.encode().split(b" ")


@lru_cache(maxsize=2)
def piece_ranks(model: bytes) -> dict[str, float]:
    """Rank of each mergeable piece of a sentencepiece BPE model; lower merges first."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return {pieces.id_to_piece(i): -pieces.get_score(i) for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))}


def count_pieces(word: str, ranks: dict[str, float]) -> int:
    """Number of pieces ``word`` is left with when no ranked pair remains.

    A character that is no piece of its own counts as its UTF-8 bytes.
    """
    if word in ranks and len(word) == 1:
        return 1
    symbols: list[str] = list(word)
    last = len(symbols)
    after = list(range(1, last + 1))
    before = list(range(-1, last - 1))
    heap = [(ranks[pair], at, pair) for at in range(last - 1) if (pair := symbols[at] + symbols[at + 1]) in ranks]
    heapq.heapify(heap)
    count = last
    while heap:
        _, at, pair = heapq.heappop(heap)
        right = after[at]
        if not symbols[at] or right >= last or symbols[at] + symbols[right] != pair:
            continue
        symbols[at], symbols[right] = pair, ""
        count -= 1
        following = after[at] = after[right]
        if following < last:
            before[following] = at
            joined = pair + symbols[following]
            if joined in ranks:
                heapq.heappush(heap, (ranks[joined], at, joined))
        previous = before[at]
        if previous >= 0:
            joined = symbols[previous] + pair
            if joined in ranks:
                heapq.heappush(heap, (ranks[joined], previous, joined))
    return count + sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in ranks)


def count_tokens(docs: DataFrame, model_path: str, *, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every text under a sentencepiece BPE model with byte fallback.

    One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null or empty text has none.
    Repeated rows are each counted; null ids pass through. Only the id and text
    columns are read. An empty table gives an empty result.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def start():
        ranks, seen = piece_ranks(model), {}

        def encode(words: list[bytes]) -> bytes:
            for word in words:
                if word not in seen:
                    text = word.decode()
                    seen[word] = count_pieces(text[1:] if text[:1] == " " else MARK + text, ranks)
            return pack_numbers(np.fromiter(map(seen.__getitem__, words), dtype=np.uint32, count=len(words)))

        return encode

    def finish(table, codes, ids, sizes):
        counts = np.array([int(table[numbers].sum(dtype=np.int64)) for numbers in codes], dtype=np.int64)
        return [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts), pa.array(counts > limit)]

    blocks = WordBlocks(docs, split_marked, id_col=id_col, text_col=text_col)
    return blocks.assemble(blocks.results(start), _join_numbers, finish,
                           "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def _join_numbers(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint32), *map(unpack_numbers, parts)])
