"""Token counts from compiled automata against the tokenizer itself."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import token_counts, transducer

PARTS = ["a", "the ", "'re", "'ll", "'", "s", " ", "\n", "12", "!?", "é", "中", "\x1c", "\x85", "\xa0", "\0", "aaaa", "'S",
         "<|endoftext|>", "<|endof", "ing", "\U0001F600"]


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.read_vocabulary()


@pytest.fixture(scope="module")
def true_count(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_counts_of_random_texts(vocabulary, true_count, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) * rng.choice([1, 1, 2, 25]) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(1500)]
    texts += ["".join(rng.choices("etaoinshrdlu ", k=rng.randrange(90))) for _ in range(1500)]
    texts += ["".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0x3000)])) for _ in range(40)) for _ in range(1500)]
    expected = true_count(texts)
    assert transducer.TokenCounter(vocabulary).count(texts).tolist() == expected
    # States and counts that are dropped when there are too many change nothing.
    monkeypatch.setattr(transducer, "_MOST_STATES", 50)
    monkeypatch.setattr(transducer, "_MOST_WORDS", 10)
    monkeypatch.setattr(transducer, "_SPLIT_CHARS", 1000)
    assert transducer.TokenCounter(vocabulary).count(texts).tolist() == expected


def test_chunks_compose_to_one_scan():
    rng = np.random.default_rng(1)
    for length in (1, 2, 7, 64, 1000):
        symbols = rng.integers(0, 9, length).astype(np.uint8)
        whole = transducer.scan_states(symbols, chunk=length)
        for chunk in (1, 3, 10):
            assert (transducer.scan_states(symbols, chunk) == whole).all()


def test_counted_rows(spark, vocabulary, true_count):
    texts = [None, "", "one", "one", "x" * 300_000, "word " * 60_000, "a<|endoftext|>b", "é中"]
    rows = [(i, t, "clashing name") for i, t in enumerate(texts)] + [(None, "two words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = token_counts.count_tokens(docs, vocabulary).collect()
    assert len(got) == len(rows)
    for row in got:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), true_count([text])[0])
        assert row.over_limit == (row.n_tokens > 1024)
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0


def test_unlike_tokenizers_are_refused(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        transducer.TokenCounter(vocabulary.replace(b'"add_prefix_space":false', b'"add_prefix_space":true')
                                .replace(b'"add_prefix_space": false', b'"add_prefix_space": true'))
