"""Fast encoding of whole texts with word-level BPE tokenizers from the tokenizers library."""

from __future__ import annotations

import os
from array import array
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 500_000
_LOADED: dict[str, WordTokenizer] = {}


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space.

    Returns each word's place in the vocabulary, each text's number of words,
    and the vocabulary of this slice.
    """
    lists = pc.ascii_split_whitespace(texts)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.list_flatten(lists).dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    empty = pc.index(words, pa.scalar("", words.type)).as_py()
    if empty >= 0:
        full = codes != empty
        ends = np.concatenate([[0], np.cumsum(full)])
        stops = np.cumsum(lengths)
        lengths = ends[stops] - ends[stops - lengths]
        codes = codes[full]
    return codes, lengths, words


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every (start, length) run, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Letters(dict):
    """What the tokenizer's model sees for each letter, asked of the library once per letter; empty if it splits the letter."""

    def __init__(self, library) -> None:
        super().__init__()
        self.library = library

    def __missing__(self, code: int) -> str:
        letter = self.library.normalizer.normalize_str(chr(code))
        pieces = self.library.pre_tokenizer.pre_tokenize_str(letter)
        self[code] = pieces[0][0] if len(pieces) == 1 else ""
        return self[code]


class WordTokenizer:
    """Encodes each distinct word once and puts the texts' ids together from them.

    Right for tokenizers that drop white space and split letters from
    punctuation, as word-level BPE does; a probe refuses others.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.letters = Letters(self.library)
        self.known: dict[str, bytes] = {"": b""}
        texts = ["Ab\ncd,. ef", "ab", "cd", ",.", "ef"]
        probe = [self.library.encode(x, add_special_tokens=False).ids for x in texts]
        if probe[0] != sum(probe[1:], []) or self._word("Ab") != array("I", probe[1]).tobytes():
            raise ValueError(f"{path} is no word-level tokenizer that drops white space and case")

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """One tokenizer per file and Python worker, with what it has learned from earlier tasks."""
        if path not in _LOADED:
            _LOADED[path] = cls(path)
        return _LOADED[path]

    def _word(self, word: str) -> bytes:
        """Ids of a word of letters only."""
        return array("I", [t.id for t in self.library.model.tokenize(word.translate(self.letters))]).tobytes()

    def _whole(self, core: str) -> bool:
        """Whether the library takes these characters as one word of letters."""
        return core.isalpha() and (core.isascii() or is_normalized("NFC", core) and all(self.letters[ord(c)] for c in core))

    def _learn(self, word: str) -> bytes:
        core = word.rstrip(".,")
        if not self._whole(core):
            ids = array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            low, tail = core.lower() if core.isascii() else core, word[len(core):]
            ids = self.known.get(low)
            if ids is None:
                ids = self.known[low] = self._word(low)
            if tail:
                if tail not in self.known:
                    self.known[tail] = array("I", self.library.encode(tail, add_special_tokens=False).ids).tobytes()
                ids += self.known[tail]
        self.known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, and how many each text has."""
        codes, lengths, vocabulary = split_words(texts)
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        words = vocabulary.to_pylist()
        coded = [self._learn(word) if ids is None else ids for word, ids in zip(words, map(self.known.get, words), strict=True)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        ids = np.frombuffer(b"".join(coded), "<u4")
        each = sizes[codes]
        total = np.concatenate([[0], np.cumsum(each)])
        stops = np.cumsum(lengths)
        return ids[ragged((np.cumsum(sizes) - sizes)[codes], each)], total[stops] - total[stops - lengths]
