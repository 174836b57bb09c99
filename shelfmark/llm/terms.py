"""Terms of a text: runs of letters and digits, with A-Z lower-cased.

ASCII letters, ASCII digits and every character outside ASCII belong to terms. All other
characters separate them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmark.llm.textarrays import LOWER, Words, slices, words_of

# Separators become spaces, so that terms are the words between them.
_FOLDED = LOWER.copy()
_FOLDED[:128] = np.where([chr(b).isalnum() for b in range(128)], LOWER[:128], 32)


def terms_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the terms of the texts that ``offsets`` cut out of ``data``."""
    return words_of(_FOLDED[data], offsets)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def item_terms(texts: list[str]) -> list[np.ndarray]:
    """The hashed terms of each text, in order."""
    found = []
    for _, _, data, offsets in slices(pa.array(texts, pa.string())):
        words = terms_of(data, offsets)
        found += np.split(words.hashes(), words.bounds()[1:-1])
    return found


def item_groups(items: DataFrame, id_col: str, text_col: str, limit: int, cost: Callable[[np.ndarray], int]) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Items with at least one term, in groups small enough to travel with every task.

    A group ends once the ``cost`` of its items reaches ``limit``, so any number of items is
    worked through, one group after the other. Repeated rows count once.
    """
    group, size = [], 0
    rows = items.select(id_col, text_col).where(items[text_col].isNotNull()).distinct().orderBy(id_col, text_col)
    for item_id, text in rows.toLocalIterator():
        hashes = item_terms([text])[0]
        if len(hashes):
            group.append((item_id, hashes))
            size += cost(hashes)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group
