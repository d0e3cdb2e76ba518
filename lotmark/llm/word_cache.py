"""Whole-text tokenization that encodes each distinct word once.

Byte-pair tokenizers never merge across the start of a run of white space, so
a text's ids are the ids of its words put together.  Words repeat, and a
dictionary look-up is far cheaper than the merges.  Arrow finds the distinct
words of many texts at once, so only those are handled one by one.
"""

from __future__ import annotations

import functools
import gc
import itertools
import string
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# Kinds of ASCII characters.  An apostrophe may belong to the letters after it, so it is of no kind.
LETTER, MARK, SPACE = 1, 2, 4
MARKS = string.punctuation.replace("'", "")
KINDS = np.zeros(256, np.uint8)
for kind, members in ((LETTER, string.ascii_letters + string.digits), (MARK, MARKS), (SPACE, string.whitespace)):
    KINDS[list(members.encode())] = kind
# The last byte but one of all white space outside ASCII; some other characters share it.
WIDE_SPACE = np.zeros(256, bool)
WIDE_SPACE[[0xC2, 0x9A, 0x80, 0x81]] = True
# A to Z as small letters, white space as blanks.
FOLDED = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5)), np.uint8)
# Stands between words that are encoded as one text.  No word holds it, since white space only begins words.
BETWEEN = "\x1f \x1f"
# What the entries of one cache take together.
CACHE_BYTES = 256 << 20
ENTRY_BYTES = 200
# New words that are encoded at once; what a tokenizer returns for a word takes far more room than its ids.
NEW_WORDS = 4096


def word_starts(data: np.ndarray, ends: np.ndarray, marks: bool) -> np.ndarray:
    """Where the words of UTF-8 texts begin, and the end of the last.  ``ends`` holds 0 and the end of each text.

    A word starts with a run of white space, unless other white space outside ASCII may lie before the run.
    With ``marks``, one also starts where letters or digits and punctuation marks meet.
    """
    kinds = KINDS[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (kinds[1:] == SPACE) & (kinds[:-1] != SPACE)
    starts[2:-1] &= ~(WIDE_SPACE[data[:-2]] & (data[1:-1] >= 0x80))
    if marks:
        starts[1:-1] |= (kinds[1:] | kinds[:-1]) == LETTER | MARK
    starts[ends] = True
    return np.flatnonzero(starts)


class WordCache:
    """Encodes texts through ``encode_words``, which maps words to id lists.

    Each word carries the white space before it.  Whenever new entries take half of
    ``CACHE_BYTES``, older ones that were not met again are given up.  Fewer words differ with
    ``fold``, for tokenizers that tell neither case nor kinds of white space, and with ``marks``,
    for those that never merge letters or digits with punctuation marks.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[Sequence[int]]],
        dtype: type = np.uint32,
        fold: bool = False,
        marks: bool = False,
    ):
        self._fold = fold
        self._marks = marks
        self._type = np.dtype(dtype).char
        self._encode = encode_words
        self._dtype = np.dtype(dtype)
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        self._held = 0

    def _keep(self, word: str, packed: bytes) -> None:
        self._known[word] = packed
        self._held += len(word) + len(packed) + ENTRY_BYTES

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The packed ids of distinct words."""
        found = list(map(self._known.get, words))
        gaps = [i for i, packed in enumerate(found) if packed is None]
        missing = []
        for word in map(words.__getitem__, gaps):
            if word in self._before:
                self._keep(word, self._before[word])
            else:
                missing.append(word)
        for new in map(list, itertools.batched(missing, NEW_WORDS)):
            for word, ids in zip(new, self._encode(new), strict=True):
                self._keep(word, array(self._type, ids).tobytes())
        for i in gaps:
            found[i] = self._known[words[i]]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One id array for each text."""
        if self._held > CACHE_BYTES // 2:
            self._before, self._known, self._held = self._known, {}, 0
        raw = [text.encode() for text in texts]
        ends = np.cumsum([0, *map(len, raw)])
        data = np.frombuffer(b"".join(raw), np.uint8)
        if self._fold:
            data = FOLDED[data]
        starts = word_starts(data, ends, self._marks)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        words = words.dictionary_encode()
        found = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, places, packed = pa.array(found, pa.large_binary()).take(words.indices).buffers()
        cuts = np.frombuffer(places, np.int64)[np.searchsorted(starts, ends)]
        ids = np.frombuffer(packed or b"", self._dtype, cuts[-1] // self._dtype.itemsize)
        return [ids[a:b] for a, b in itertools.pairwise(cuts // self._dtype.itemsize)]


def kept(load: Callable) -> Callable:
    """Keep the last tokenizers that ``load`` returned for a worker's later tasks."""
    KEPT.append(functools.lru_cache(maxsize=2)(load))
    return KEPT[-1]


KEPT: list = []


def give_up_tokenizers() -> None:
    """Free what earlier tasks of this worker kept, before work that needs the memory."""
    if any(load.cache_info().currsize for load in KEPT):
        for load in KEPT:
            load.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


@kept
def from_file(path: str) -> WordCache:
    """The tokenizer of a ``tokenizers`` JSON file, kept for a worker's later tasks.

    Strings of special tokens inside a text are ordinary text.
    """
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.add_tokens([AddedToken(BETWEEN, normalized=False)])
    between = tokenizer.token_to_id(BETWEEN)

    def encode_words(words: list[str]) -> list[list[int]]:
        """Encode all words as one text, which takes half the time."""
        ids = tokenizer.encode_batch_fast([BETWEEN.join(words)], add_special_tokens=False)[0].ids
        ends = np.flatnonzero(np.array(ids) == between).tolist()
        return [ids[a + 1 : b] for a, b in itertools.pairwise((-1, *ends, len(ids)))]

    dtype = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    folds = tokenizer.encode("A\n").ids == tokenizer.encode("a ").ids
    meetings = "".join(f"a{mark}1{mark}1{mark}" for mark in MARKS)
    splits = tokenizer.pre_tokenizer and len(tokenizer.pre_tokenizer.pre_tokenize_str(meetings)) == len(meetings)
    return WordCache(encode_words, dtype, folds, bool(splits))
