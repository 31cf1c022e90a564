"""Distinct words of a stream of texts, and token ids looked up word by word.

Text repeats its words, so what is costly to compute for a word (its token ids, its probability in each language) is
computed once for each distinct word a task meets and then looked up.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache
from itertools import batched
from string import ascii_lowercase
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

KEEPS_CASE = r"<\||[A-Z][^\x00-\x7f]"
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # without the apostrophe, which may begin a token such as 's
BEFORE_MARK = r"([a-z])([!-&(-/:-@\[-`{-~])"


def text_groups(texts: Iterable, characters: int = 2_000_000) -> Iterator[list]:
    """Consecutive texts in lists of about so many characters, so that their new words are computed together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "") + 100
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


class WordSlots:
    """Numbers the distinct words of a task, and starts anew when ``limit`` of them are held.

    ``compute`` gets the words of a batch that have no number yet, in order; its caller keeps what it computes for them
    in arrays, at the numbers from ``len(self)`` on.  ``clear`` empties those arrays.
    """

    def __init__(self, compute: Callable[[list], None], clear: Callable[[], None], limit: int = 600_000) -> None:
        self.compute, self.clear, self.limit = compute, clear, limit
        self.numbers: dict[Hashable, int] = {}

    def of(self, words: list) -> np.ndarray:
        """The number of each word."""
        if len(self.numbers) > self.limit:
            self.numbers.clear()
            self.clear()
        found = list(map(self.numbers.get, words))
        if None in found:
            fresh = list(dict.fromkeys(w for w, number in zip(words, found) if number is None))
            self.compute(fresh)
            self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh))))
            found = map(self.numbers.__getitem__, words)
        return np.fromiter(found, np.int64, len(words))


class Chunks:
    """Arrays of different lengths, kept end to end: item ``i`` is ``data[starts[i]:starts[i] + sizes[i]]``."""

    def __init__(self, dtype: type) -> None:
        self.data, self.starts, self.sizes = np.empty(0, dtype), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, data: np.ndarray, sizes: np.ndarray, order: np.ndarray | slice = slice(None)) -> None:
        """Add items that lie end to end in ``data``; they are numbered in the given order of their places."""
        starts = np.cumsum(sizes) - sizes + len(self.data)
        self.data = np.concatenate([self.data, data.astype(self.data.dtype)])
        self.starts = np.concatenate([self.starts, starts[order]])
        self.sizes = np.concatenate([self.sizes, sizes[order]])

    def take(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The data of ``items`` end to end, and where each ends."""
        sizes = self.sizes[items]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[items] - (ends - sizes), sizes)
        at += np.arange(len(at))
        return self.data[at], ends


class TextEncoder:
    """Token ids of texts by a tokenizer file, with an end id after each text.

    A tokenizer that drops white space and never looks across it gives a text the ids of its words one after another;
    such a text is split at ASCII white space, and between a letter and the mark behind it if the tokenizer parts them too,
    and each distinct word is encoded once.  Any other tokenizer encodes whole texts.  A-Z are lower-cased first where the
    tokenizer does the same, except in texts that may spell a special token or put a mark on a capital letter: some marks
    join the small letter alone into one character.
    """

    def __init__(self, path: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("one \n two, B. ") == ids("one") + ids("two,") + ids("B.")
        self.lower = self.by_word and ids("ABZ.") == ids("abz.")
        self.parts_marks = self.lower and all(ids(f"one{m}{m}two") == ids("one") + ids(f"{m}{m}two") for m in MARKS)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.bare = Tokenizer(self.tokenizer.model)  # for words of small letters, which need no other preparation
        self.bare.pre_tokenizer = WhitespaceSplit()
        probe = f"{ascii_lowercase} {' '.join(ascii_lowercase)}"
        if ids(probe) != self.bare.encode(probe, add_special_tokens=False).ids:
            self.bare = self.tokenizer
        self.slots = WordSlots(self._encode, self._clear)
        self._clear()

    def _clear(self) -> None:
        self.chunks = Chunks(np.uint32)

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[bytes]) -> None:
        """Words of letters are encoded many at a time, and parted where a token ends a word; all others one by one."""
        texts = [w.decode("utf-8", "replace") for w in words]
        small, letters, alone = [], [], []
        for i, text in enumerate(texts):
            (alone if not text.isalpha() else small if text.isascii() and text.islower() else letters).append(i)
        order, data, sizes = [], [], []
        for tokenizer, kind in ((self.bare, small), (self.tokenizer, letters)):
            groups = list(batched(kind, 500 if self.ends_word.any() else 1))
            for places, ids in zip(groups, self._ids(tokenizer, [" ".join([texts[i] for i in places]) for places in groups])):
                ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(places) > 1 else np.array([len(ids)])
                if len(ends) == len(places):
                    order += places
                    data.append(ids)
                    sizes.append(np.diff(ends, prepend=0))
                else:  # some letter is none for the tokenizer
                    alone += places
        found = self._ids(self.tokenizer, [texts[i] for i in alone])
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        self.chunks.add(np.concatenate([*data, *found, np.empty(0, np.uint32)]), np.concatenate(sizes), np.argsort(order + alone))

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each with its end id, and where each text ends; a null text is empty."""
        if not self.by_word:
            found = [self.tokenizer.encode((t or b"").decode("utf-8", "replace"), add_special_tokens=False).ids
                     + [self.end_id] for t in texts]
            return (np.fromiter((i for ids in found for i in ids), np.uint32),
                    np.cumsum([len(ids) for ids in found], dtype=np.int64))
        column = pa.array(texts, pa.binary()).view(pa.string())
        if self.lower:
            small = pc.ascii_lower(column)
            if self.parts_marks:
                small = pc.replace_substring_regex(small, BEFORE_MARK, r"\1 \2")
            column = pc.if_else(pc.match_substring_regex(column, KEEPS_CASE), column, small)
        words = pc.ascii_split_whitespace(column)
        counts = pc.list_value_length(words).fill_null(0).to_numpy(zero_copy_only=False)
        words = words.flatten().dictionary_encode()
        numbers = self.slots.of(words.dictionary.view(pa.binary()).to_numpy(False).tolist())  # may start the chunks anew
        ids, ends = self.chunks.take(numbers[words.indices.to_numpy()])
        of_text = np.concatenate([[0], ends])[np.cumsum(counts)]
        return np.insert(ids, of_text, self.end_id), of_text + np.arange(1, len(texts) + 1)


@lru_cache(maxsize=2)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """One encoder for each worker process, so that its words last over tasks."""
    return TextEncoder(path, end_id)
