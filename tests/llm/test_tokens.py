"""Token counts and packing against the tokenizers on whole texts."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from martlet.llm.packing import WordTokens, pack, plan_packing
from martlet.llm.token_counts import count_tokens
from tests.llm.conftest import table

TEXTS = ["It's A test, a TEST.", "Straße ÉTÉ naïve, x̂ ΟΔΟΣ", "a\tb\n\nc  d", "<|endoftext|> <s> ok", "12,5 !!, a.b,", "word " * 9000, "x" * 40_000]


def test_counts_match_the_tokenizer(spark, odd_rows, tokenizers):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    rows = [*odd_rows, *enumerate(TEXTS, 100)]
    found = count_tokens(table(spark, rows)).collect()
    expected = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_packed_pieces_hold_the_tokenizers_ids(spark, odd_rows, tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    rows = [*odd_rows, *enumerate(TEXTS, 100)]
    expected = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for n, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected.append((i, n, start, len(part), zlib.crc32(part.tobytes())))
    found = pack(table(spark, rows), sequence_length=64).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert pack(table(spark, []), sequence_length=64).count() == 0


def test_words_are_encoded_once_whatever_follows_them(tokenizers):
    """Case and marks at the end make no new word; special tokens keep theirs."""
    path = f"{tokenizers}/word_bpe_49k.json"
    tokenizer, known = Tokenizer.from_file(path), WordTokens(path)
    encoded = []
    plain = known.tokenizer.model
    known.model = type("Model", (), {"tokenize": lambda _, word: encoded.append(word) or plain.tokenize(word)})()
    texts = ["Word word. WORD, word%%% (word)", "été ÉTÉ! été... été", "a<|endoftext|> A<|ENDOFTEXT|>. <|endoftext|>.", None, "", "x\u0302. …! a\x01!! x's. 7%."]
    for text, ids in zip(texts, known.encode(pa.array(texts))):
        assert list(ids) == tokenizer.encode(text or "", add_special_tokens=False).ids
    assert encoded.count("word") == 1 and len(encoded) == 3


def test_plan_places_every_piece_once():
    rng = random.Random(3)
    for _ in range(200):
        histogram = {rng.randint(1, 50): rng.randint(1, 40) for _ in range(rng.randint(1, 15))}
        ranks, used = defaultdict(list), defaultdict(int)
        for length, first, last, sequence, each, _ in plan_packing(histogram, 50):
            ranks[length] += range(first, last + 1)
            for n in range(last - first + 1):
                used[sequence + n // each] += length
        assert {length: sorted(r) for length, r in ranks.items()} == {k: list(range(n)) for k, n in histogram.items()}
        assert max(used.values()) <= 50
