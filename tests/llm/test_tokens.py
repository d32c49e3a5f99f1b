"""Ids of whole texts from those of their words; all texts are made up for the tests."""

import os
import random

import pytest
import tokenizers

from courselake.llm.tokens import DEFAULT_FILE, WordIds


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}")


def test_ids_of_words_make_the_ids_of_the_text(tokenizer):
    words = WordIds(tokenizer)
    words.most = 50
    rng = random.Random(3)
    parts = ["a", "b.", "it's", "don't.", "'s", "x!?", ",", ".", "1", "_", "\u00e9", "\u4e2d", "\u0120", "\u0301", "<|endoftext|>",
             " ", " ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\u3000"]
    for _ in range(5_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert words.text_ids(text) == words.encode(text), repr(text)


def test_new_words_of_a_text_are_encoded_together(tokenizer, monkeypatch):
    calls, encode = [], WordIds.encode
    words = WordIds(tokenizer)
    monkeypatch.setattr(WordIds, "encode", lambda self, text: calls.append(text) or encode(self, text))
    text = " ".join(f"word{i} other{i}," for i in range(100))
    assert words.text_ids(text) == encode(words, text)
    assert calls == ["word0"]
