"""Token ids of whole texts at the speed of word lookups.

The vocabulary drops white space and never joins characters across it, so a text's ids are
the ids of its words in a row. Each task keeps the ids of words that it has seen, as bytes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"
# Words remembered by one worker process, about 150 MB. More words only cost time.
REMEMBERED = 600_000
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # not the apostrophe, which starts units of its own
_LATIN = re.compile("[a-zß-öø-ÿ]+")


def _is_latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder`` or, by default, in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        # For words that are in normal form and single units already, without the patterns.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.zeros(self.tokenizer.get_vocab_size(True), bool)
        for token, number in self.tokenizer.get_vocab(True).items():
            self.ends[number] = token.endswith("</w>")
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str], latin: bool) -> None:
        """Lower-case Latin letters are one unit, which its last id ends, and so is a run of
        marks behind them. Many such words are encoded in one call, others one by one."""
        known, parts = self.known, []
        for word in words:
            stem = word.rstrip(_MARKS)
            if stem.isalpha() and stem.islower() and (latin or _LATIN.fullmatch(stem)):
                parts.append((word, stem, word[len(stem):]))
            else:
                known[word] = self._whole(word)
        new = list({stem for _, stem, _ in parts}.difference(known))
        if new:
            joined = self.plain.encode_batch_fast([" ".join(new)], add_special_tokens=False)
            ids = np.array(joined[0].ids, "<u4")
            data, start = ids.tobytes(), 0
            for stem, end in zip(new, ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist(), strict=True):
                known[stem] = data[start:end]
                start = end
        for word, stem, marks in parts:
            if marks:
                if marks not in known:
                    known[marks] = self._whole(marks)
                known[word] = known[stem] + known[marks]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for NULL or an empty text."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self._whole(text)
        latin = _is_latin(text)
        if latin:  # lower case is one letter for one there, whatever stands around it
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED:
                self.known = {"": b""}
                new = set(words).difference(self.known)
            self._learn(new, latin)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker process's encoder, kept from task to task."""
    return WordEncoder(path)
