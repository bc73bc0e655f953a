"""Token ids of whole texts, looked up by white-space-separated words.

A tokenizer whose split pattern never crosses white space gives a text the ids of its words one
after another. Natural text repeats its words, so a task encodes each word once and copies its ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewater.llm.common import portions


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class WordIds:
    """Ids of words in one flat array, with the place of each word's ids.

    ``encode_words`` gives the ids of new words, one after another, and each word's number of ids.
    Beyond ``most_words`` the table starts anew, which bounds its memory and costs only repeated
    work. With ``lower_case``, A-Z are lowered first, for tokenizers that ignore case.
    ``special_sign`` is a text that all special tokens hold; where it occurs, case is kept.
    ``split`` cuts texts into words: at white space, unless the tokenizer keeps that.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 lower_case: bool = False, special_sign: str = "<", most_words: int = 1_000_000,
                 split: Callable[[pa.Array], pa.ListArray] = pc.ascii_split_whitespace):
        self.encode_words, self.most_words, self.split = encode_words, most_words, split
        self.lower_case, self.special_sign = lower_case, special_sign
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each portion of the texts: their ids in one array, and the offsets between texts."""
        for first, after in portions(texts):
            yield self._encode_portion(texts[first:after])

    def _encode_portion(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.lower_case and not pc.any(pc.match_substring(texts, self.special_sign)).as_py():
            texts = pc.ascii_lower(texts)
        words = self.split(texts)
        offsets = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        places = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        lengths = self.lengths[places]
        return take_runs(self.ids, self.starts[places], lengths), np.r_[0, np.cumsum(lengths)][offsets]

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.places) > self.most_words:
            self.clear()
        found = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new = [words[i] for i in missing]
            ids, lengths = self.encode_words(new)
            found[missing] = np.arange(len(self.places), len(self.places) + len(new))
            self.places.update(zip(new, found[missing].tolist()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        return found
