"""How the encoders put a text's ids together from those of its pieces. All texts are made up."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sessionlytics.llm import bpe, token_files


@pytest.fixture(scope="module")
def tokenizer_json():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_tokenizer()


def _texts(rng, n):
    parts = ["a", "Été", "ß,", "don't", "x.", "7", "\n", " ", "  ", "\t", "\x1c", " ", "<|endoftext|>", "!?", "語", "", "end.\nNew", "w#$%"]
    return ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_ids_equal_those_of_whole_texts(tokenizer_json, monkeypatch):
    monkeypatch.setattr(token_files, "JOINED_PIECES", 5)
    monkeypatch.setattr(bpe, "TEXT_BYTES", 2000)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 3000)  # so most pieces are forgotten
    library, texts = Tokenizer.from_str(tokenizer_json), _texts(random.Random(4), 3000)
    token_files._encoders.clear()
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    for encode in (token_files._encoder(tokenizer_json), bpe.BytePairCodec(tokenizer_json).encode_texts):
        ids, counts = encode(pa.array(texts, pa.string()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_new_words_are_encoded_together(tokenizer_json):
    library, given = Tokenizer.from_str(tokenizer_json), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    words = [f"w{i}x" for i in range(5000)]
    encode = bpe.PieceEncoder(token_files._joined_encoder(Counting(), token_files._token_sizes(tokenizer_json)))
    ids, _ = encode(pa.array([" ".join(words)]))
    assert ids.tolist() == library.encode(" ".join(words), add_special_tokens=False).ids
    assert len(given) < 20


def test_sizes_that_do_not_fit_are_not_used(tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    wrong = np.ones_like(token_files._token_sizes(tokenizer_json))
    text = "some words of many letters"
    ids, _ = bpe.PieceEncoder(token_files._joined_encoder(library, wrong))(pa.array([text]))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_remembered_pieces_take_little_memory():
    n = 100_000
    encode = bpe.PieceEncoder(lambda new: (np.ones(len(new), "<u4"), np.ones(len(new), np.int64)))
    text = pa.array([" ".join(f"word{i}" for i in range(n))])
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    encode(text)
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert taken < 60 * n


def test_long_batches_take_memory_part_by_part():
    encode = bpe.PieceEncoder(lambda new: (np.ones(3 * len(new), "<u4"), np.full(len(new), 3)))
    texts = pa.array([" ".join(f"{k}word{i}" for i in range(300)) for k in range(3000)])  # 10 MB
    tracemalloc.start()
    encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20
