import os
import random

import pytest
from tokenizers import Tokenizer

from lotmark.llm import packing, token_shards, word_cache
from lotmark.llm.word_cache import NEW_WORDS, WordCache, from_file, give_up_tokenizers, kept

FILES = [f"{os.environ['TOKENIZER_DIR']}/{module.TOKENIZER_FILE}" for module in (packing, token_shards)]


def test_new_words_are_encoded_some_at_a_time():
    sizes = []

    def encode_words(words):
        sizes.append(len(words))
        return [[int(word)] for word in words]

    numbers = range(2 * NEW_WORDS + 10)
    (found,) = WordCache(encode_words).encode([" ".join(map(str, numbers))])
    assert found.tolist() == list(numbers)
    assert max(sizes) <= NEW_WORDS


def test_old_and_new_entries_share_the_limit(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 100_000)
    cache = WordCache(lambda words: [[int(word)] for word in words])
    for start in range(0, 5000, 10):
        cache.encode([" ".join(map(str, range(start, start + 10)))])
        entries = len(cache._known) + len(cache._before)
        assert entries * word_cache.ENTRY_BYTES <= 100_000 + 20 * word_cache.ENTRY_BYTES


def test_kept_tokenizers_can_be_given_up(monkeypatch):
    monkeypatch.setattr(word_cache, "KEPT", [])
    loaded = []
    load = kept(lambda path: loaded.append(path) or path)
    load("a"), load("a")
    assert loaded == ["a"]
    give_up_tokenizers()
    load("a")
    assert loaded == ["a", "a"]


@pytest.mark.parametrize("path", FILES)
def test_punctuation_makes_no_new_words(path):
    cache = from_file.__wrapped__(path)
    words, marks = ("one", "two", "three", "four", "five"), ",.;:!?)"
    cache.encode([" ".join(["zero", *(word + mark for word in words for mark in marks)])])
    assert len(cache._known) == 1 + len(words) + len(marks)


@pytest.mark.parametrize("path", FILES)
def test_ids_are_those_of_the_whole_text(path):
    # Made-up texts in which white space, marks and the string between words meet in odd ways.
    parts = [*"aAbZ19 .,'-_|<>\n\t\r\v\f\x1c\x1f\0éßΣσ日;—×👩½²İ", "'s", "'re", "<|endoftext|>", word_cache.BETWEEN, "  "]
    parts += map(chr, (0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x202F, 0x205F, 0x3000, 0x301, 0x338, 0x200D))
    draw = random.Random(1)
    texts = ["", " ", *("".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(5000))]
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    expected = [found.ids for found in plain.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in from_file.__wrapped__(path).encode(texts)] == expected
