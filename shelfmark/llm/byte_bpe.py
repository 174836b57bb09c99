"""Byte-level byte-pair encoding and decoding of a corpus by a rank file.

Texts are exploded into pre-tokens that keep their position. Every distinct one is
encoded once for the whole corpus, and the ids come back to each position of each
document. Decoding joins ids with the token-byte table, which has as many entries
as the vocabulary and therefore travels with the tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfmark.llm.spacechunks import SPLIT_PATTERN, chunk_keys, chunk_text
from shelfmark.llm.wordexchange import WordBlocks, pack_strings, unpack_strings


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _keys(text: str) -> list[bytes]:
    return [key.encode() for key in chunk_keys(text)] if text else []


def _packed_ids(ranks: bytes) -> Callable[[], Callable[[list[bytes]], bytes]]:
    def start():
        encoding, seen = _encoding(ranks), {}

        def encode(keys: list[bytes]) -> bytes:
            for key in keys:
                if key not in seen:
                    seen[key] = np.array(encoding.encode_ordinary(chunk_text(key.decode())), dtype="<i4").tobytes()
            return pack_strings([seen[key] for key in keys])

        return encode

    return start


def _join_strings(parts: list[bytes]) -> list[bytes]:
    return [value for part in parts for value in unpack_strings(part)]


def encode_documents(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text.

    One row per document: ``doc_id``, ``n_tokens`` and ``ids``, the token ids in order.
    A null or empty text has no tokens. Repeated rows are each encoded; null ids pass
    through. Only the id and text columns are read. An empty table gives an empty result.
    """

    def finish(table, codes, ids, sizes):
        encoded = [b"".join(map(table.__getitem__, numbers.tolist())) for numbers in codes]
        counts = np.array([len(own) // 4 for own in encoded], dtype=np.int64)
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        tokens = pa.array(np.frombuffer(b"".join(encoded), dtype="<i4"), pa.int32())
        return [pa.array(ids, pa.int64()), pa.array(counts), pa.ListArray.from_arrays(offsets, tokens)]

    with open(ranks_path, "rb") as file:
        ranks = file.read()
    blocks = WordBlocks(docs, _keys, id_col=id_col, text_col=text_col)
    return blocks.assemble(blocks.results(_packed_ids(ranks)), _join_strings, finish, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str, *, ids_col: str = "ids") -> DataFrame:
    """Add the column ``decoded``: the bytes that each row's token ids stand for.

    Ids cut out of a longer text may decode to incomplete characters, hence bytes; those
    of a whole text are its UTF-8 form. No ids give no bytes, and a null list gives null.
    An id outside the vocabulary stops the run.
    """
    with open(ranks_path, "rb") as file:
        tokens = {int(rank): base64.b64decode(token).hex() for token, rank in map(bytes.split, file.read().splitlines())}
    # The token-byte table is one constant of the plan: as many entries as the vocabulary, in hexadecimal.
    table = F.split(F.lit(",".join(tokens.get(rank, "?") for rank in range(max(tokens) + 1))), ",")
    whole = F.array_join(F.transform(ids_col, lambda token: table[token]), "")
    return encoded.withColumn("decoded", F.when(F.col(ids_col).isNotNull(), F.coalesce(F.unhex(whole), F.raise_error(F.lit("an id is outside the vocabulary")).cast("binary"))))
