"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest
import tokenizers

from ledgerlake.llm import runs, token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(1)
    signs = [*"aabbthesr''''lvdm  \n.,!?019éÉßñ…中文日ΣςσİıǅǺ  \u001c​👍🏽²½٣क्ष"]
    signs += ["<|endoftext|>", "<|startoftext|>", "<|", "'s", "'ll", "'RE", "the", "tion"]
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(1500)]


def test_same_as_library(spark, path):
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*odd_texts(), "wordslikethis" * 9000, "it's " * 150_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, None)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), path)
    expected = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, _ in rows}
    assert set(map(tuple, got.collect())) == expected
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_starting_anew_changes_nothing(path, monkeypatch):
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    texts = odd_texts()
    expected = token_counts.TokenCounter(definition)(texts)
    monkeypatch.setattr(token_counts, "STATE_LIMIT", 50)
    monkeypatch.setattr(runs.Memo.__init__, "__defaults__", (20,))
    small = token_counts.TokenCounter(definition)
    assert [small([t])[0] for t in texts] == expected.tolist()


@pytest.mark.parametrize("chunk", [1, 7, 64, 1000])
def test_long_words_cut_anywhere(path, chunk):
    rng = random.Random(chunk)
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        count = token_counts.TokenCounter(file.read()).count_word
    words = ["a" * 3001, "the" * 900, "".join(rng.choices("etaoinshrdlu", k=3000)), "".join(rng.choices("éßa日本x", k=900)), "b", "to"]
    kept = len(count.count)
    for word in words:
        assert count.long_word(word.encode(), chunk) == len(library.encode(word, add_special_tokens=False))
    assert len(count.count) == len(count.last) == kept and len(count.maps) <= token_counts.MAP_LIMIT


def test_a_run_of_ten_million_letters(path):
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    text = "abcdefgh" * 1_250_000
    assert counter([text])[0] == len(library.encode(text, add_special_tokens=False))
    assert len(counter.count_word.count) <= token_counts.CHUNK
