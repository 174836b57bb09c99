"""Corpus operators against brute force on small tables with odd rows."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from shelfmark.llm import byte_bpe, context_mixing, line_dedup, minhash_dedup, packing, quality_rules, token_counts, token_files
from shelfmark.llm.queries import encoding_digests, tokenizer_file
from shelfmark.llm.spacechunks import chunk_keys, chunk_text

SCHEMA = "doc_id long, text string, lang string, source string, n_lines int, kept string"
# Made-up texts: odd white space, special strings, non-Latin letters, repeats and a very long line.
TEXTS = [None, "", " ", "a  b", "x \n\n y\t z ", "tail  ", "\n \n lead", "Über die   Brücke　", "<|endoftext|> a\n <|endoftext|>b",
         "▁ marked ▁▁text", "The same long line here\nonly in one", "  the SAME long line here \t\nand another", "it's 42!!  we'll\x1csee \x00",
         "日本語のテキスト 🎉🎉 done", "word " * 30_000, "a" * 5_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "s", 7, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id\nThe same long line here", None, None, None, None), rows[3]], SCHEMA)


def _found(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_chunks_join_to_the_text_and_encode_alone():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb"))}
    encoding = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(5)
    made = ["".join(rng.choice(list(" \n\t a.1é "), 12)) for _ in range(2000)]
    for text in [t for t in TEXTS if t] + made:
        chunks = [chunk_text(key) for key in chunk_keys(text)]
        assert "".join(chunks) == text
        assert [i for c in chunks for i in encoding.encode_ordinary(c)] == encoding.encode_ordinary(text)


def test_encoding_and_decoding(docs):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb"))}
    encoding = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = _found(byte_bpe.decode_documents(encoded, tokenizer_file("byte_bpe_50k.tiktoken")))
    result = encoding_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert result.count() == docs.count()
    found = _found(result)
    for i, text in enumerate(TEXTS):
        ids = encoding.encode_ordinary(text or "")
        assert texts[i].ids == ids and bytes(texts[i].decoded) == (text or "").encode()
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_piece_counts(docs):
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = _found(token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), limit=100))
    for i, text in enumerate(TEXTS):
        expected = len(pieces.encode(text or ""))
        assert (found[i].n_tokens, found[i].over_limit) == (expected, expected > 100), text


def _library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_packed_pieces(docs):
    rows = packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(), tokenizer_file("byte_bpe_50k.json"), capacity=64, with_ids=True).collect()
    for i, ids in enumerate(_library_ids()):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == ids + [2]
        assert all(r.length == 64 for r in own[1:]) and own[0].start == 0
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64


def test_pieces_stay_where_they_were_cut(docs):
    """Full pieces share one length, so a shuffle by length would gather most of a corpus in a few tasks."""
    plan = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "strategy=broadcast" in plan


def _best_fit(counts, capacity):
    """Sequences that best-fit decreasing opens, one piece at a time."""
    rooms = np.zeros(capacity + 1, dtype=int)
    for length in range(capacity, 0, -1):
        for _ in range(counts[length]):
            fits = np.flatnonzero(rooms[length:])
            if len(fits):
                rooms[length + fits[0]] -= 1
                rooms[fits[0]] += 1
            else:
                rooms[capacity - length] += 1
    return rooms.sum()


def test_plan_uses_every_piece_once_and_fills_exactly():
    rng = np.random.default_rng(3)
    for _ in range(20):
        counts = np.concatenate([[0], rng.integers(0, 50, 100)])
        used = Counter()
        plan = packing.plan_sequences(counts)
        for pattern, uses in plan:
            assert uses > 0 and sum(pattern) <= 100
            used.update({n: uses * k for n, k in Counter(pattern).items()})
        assert [used[n] for n in range(101)] == counts.tolist()
        assert sum(uses for _, uses in plan) <= _best_fit(counts, 100)


def test_token_files_round_trip(spark, docs, tmp_path):
    whole = docs.where("doc_id IS NOT NULL").dropDuplicates()
    parts = token_files.write_token_files(whole, tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "t"), sequence_length=32)
    found, start, stream = _found(token_files.read_token_files(spark, str(tmp_path / "t"), parts)), 0, []
    for i, ids in enumerate(_library_ids()):
        ids = ids + [0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start, stream = start + len(ids), stream + ids
    part, before, tokens = parts[-1]
    ids, mask = token_files.read_sequence(str(tmp_path / "t" / f"part-{part:06d}.arrow"), (tokens - 1) // 32)
    assert ids[mask].tolist() == stream[before + (tokens - 1) // 32 * 32:]


def test_shared_lines(docs):
    result = line_dedup.drop_shared_lines(docs)
    assert result.count() == docs.count() and set(docs.columns) <= set(result.columns)
    found = _found(result)
    assert found[10].text == TEXTS[10] and found[11].text == "and another" and found[11].n_dropped == 1
    assert found[None].text == "no id\nThe same long line here"
    assert found[0].text is None and found[0].n_lines == 1


def _small_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    return docs, {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.mark.parametrize("least", [2, 3])
def test_shared_lines_equal_brute_force(spark, data_dir, least):
    """Real lines, and made-up ones that two and three documents share."""
    docs, texts = _small_documents(spark, data_dir)
    extra = {900_001: "Shared by exactly TWO\nown line number one", 900_002: " shared by exactly two\nin all three of them", 900_003: "in all three of them\nIn all three of them ",
             900_004: "in ALL three of them\n\nshort\nshort"}
    texts |= extra
    holders = defaultdict(set)

    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    for i, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(list(extra.items()), "doc_id long, text string"))
    found = _found(line_dedup.drop_shared_lines(frame, min_documents=least))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < least or min(holders[key(x)]) == i]
        assert ((found[i].text or ""), found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_base_measures_equal_brute_force(spark, data_dir):
    docs, texts = _small_documents(spark, data_dir)
    for i, r in _found(quality_rules.judge_documents(docs)).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i])
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = [x for x in texts[i].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[i])), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_near_duplicates(spark):
    rng = np.random.default_rng(1)
    texts = []
    for _ in range(12):
        base = [f"w{x}" for x in rng.integers(0, 500, 120)]
        for edits in (0, 1, 2, 4, 8):
            own = list(base)
            for at in rng.integers(0, 120, edits):
                own[at] = "Edited"
            texts.append(" ".join(own))
    texts += ["", None, "two words", "TWO  words", texts[0]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _found(minhash_dedup.near_duplicates(frame.union(frame.limit(3)), shingle_words=5))
    assert len(found) == len(texts)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and 100 * len(left & right) >= 80 * len(left | right) and right:
                    component[a] = component[b] = min(component[a], component[b])
    assert [found[i].component_id for i in range(len(texts))] == component
    assert [found[i].kept for i in range(len(texts))] == [c == i for i, c in enumerate(component)]


def test_rules_without_a_reference_use_the_base_alone(docs):
    found = _found(quality_rules.judge_documents(docs))
    assert not found[0].kept and found[14].n_words == 30_000 and found[14].base_failed
    assert found[15].n_words == 1 and found[15].word_chars == 5_000


def test_language_model_base_counts(docs):
    found = _found(context_mixing.score_documents(docs))
    assert found[0].n_tokens == 1 and found[14].n_tokens == 30_001
    assert all(np.isfinite(r.score) and r.score < 0 for r in found.values())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert byte_bpe.encode_documents(empty, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert minhash_dedup.near_duplicates(empty).count() == 0
    assert quality_rules.judge_documents(empty).count() == 0
    assert context_mixing.score_documents(empty).count() == 0


def test_empty_table_gives_no_token_files(spark, tmp_path):
    parts = token_files.write_token_files(spark.createDataFrame([], SCHEMA), tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "t"))
    assert token_files.read_token_files(spark, str(tmp_path / "t"), parts).count() == 0
