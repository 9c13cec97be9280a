"""Token ids of whole texts, for packing them into training sequences."""

from __future__ import annotations

import os
import string
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from possum.llm.words import _SPACE, Words, hash_ranges

# Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
# Words that are encoded as one text at most.
JOINED_UNITS = 256

# White space outside ASCII joins with ASCII white space into one token.
_WHOLE = "[\u001c-\u001f\u0085   -     　]"
# Last bytes of white space characters; some other characters end like them.
_MAY_END_SPACE = _SPACE.copy()
_MAY_END_SPACE[list({x.encode()[-1] for x in _WHOLE[1:-1]} | set(range(0x1C, 0x20)) | set(range(0x80, 0x8B)))] = True
_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[list(string.ascii_letters.encode())] = True
_MARK[list(b'.,;:!?()-"')] = True


class WordTokens:
    """Token ids of texts, encoding each distinct word once.

    The tokenizer never joins a word with the white space behind it, nor a letter
    with a mark behind it. So a text's ids are those of its words, each with
    the white space before it, and of its marks.
    """

    def __init__(self, path: str):
        # Spark runs a worker on each core, so a worker needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.coder = Tokenizer.from_file(path)
        # A token's name has a character for each of its bytes.
        self.size = np.zeros(self.coder.get_vocab_size(), dtype=np.int64)
        for name, number in self.coder.get_vocab().items():
            self.size[number] = len(name)
        self.forget()

    def ids_of(self, texts: list[str]) -> np.ndarray:
        encoded = [x.ids for x in self.coder.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(encoded), dtype=np.uint32)

    def unit_ids(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the byte ranges in a row, and how many each has.

        Ranges are encoded together, which is faster than one by one, where
        the tokenizer surely parts them.
        """
        bounds = np.concatenate(([0], np.cumsum(ends - starts)))
        joined = raw[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], np.diff(bounds))]
        before, after = joined[bounds[1:-1] - 1], joined[bounds[1:-1]]
        apart = ~(_SPACE[after] & ~_MAY_END_SPACE[before] | _LETTER[before] & _MARK[after])
        apart[JOINED_UNITS - 1::JOINED_UNITS] = True
        cuts = [0, *bounds[1:-1][apart].tolist(), int(bounds[-1])]
        text = joined.tobytes()
        ids = self.ids_of([text[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])])
        last = np.searchsorted(np.cumsum(self.size[ids]), bounds[1:]) + 1
        return ids, np.diff(last, prepend=0)

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.begin = np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text's."""
        words = Words(texts)
        size = len(words.data)
        # A unit runs from the end of the one before to the end of a word or of the text, or to a mark behind a letter.
        is_end = np.zeros(size + 1, dtype=bool)
        is_end[words.ends] = is_end[words.bounds[words.bounds > 0]] = True
        is_end[1:-1] |= _LETTER[words.data[:-1]] & _MARK[words.data[1:]]
        ends = np.flatnonzero(is_end)
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)[:len(ends)]
        at, known = pd.factorize(hash_ranges(words.padded, starts, ends))
        keys = known.tolist()
        if len(self.place) + len(keys) > REMEMBERED_WORDS:
            self.forget()
        new = [i for i, key in enumerate(keys) if key not in self.place]
        if new:
            example = np.zeros(len(keys), dtype=np.int64)
            example[at[::-1]] = np.arange(len(at))[::-1]
            ids, lengths = self.unit_ids(words.data, starts[example[new]], ends[example[new]])
            base = len(self.begin) - 1
            self.place.update((keys[i], base + k) for k, i in enumerate(new))
            self.begin = np.concatenate((self.begin, self.begin[-1] + np.cumsum(lengths)))
            self.ids = np.concatenate((self.ids, ids))
        entry = np.fromiter(map(self.place.__getitem__, keys), dtype=np.int64, count=len(keys))[at]
        length = self.begin[entry + 1] - self.begin[entry]
        bounds = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.arange(bounds[-1]) + np.repeat(self.begin[entry] - bounds[:-1], length)]
        return ids, bounds[np.searchsorted(ends, words.bounds, side="right")] if size else np.zeros_like(words.bounds)


@cache
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_ids(texts: pa.Array, path: str) -> list[np.ndarray]:
    """The ids of each text; a null text has none."""
    texts = texts.fill_null("")
    coder = _word_tokens(path)
    ids, bounds = coder.encode(texts)
    out = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    for i in np.flatnonzero(pc.match_substring_regex(texts, _WHOLE).to_numpy(zero_copy_only=False)):
        out[i] = coder.ids_of([texts[int(i)].as_py()])
    return out
