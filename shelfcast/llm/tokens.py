"""Token ids of whole texts with a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shelfcast.llm.texts import take_ragged, words

#: Distinct words whose ids a worker process remembers between batches.
REMEMBERED = 800_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """A letter as the model sees it: lower-cased, in the tokenizer's byte alphabet."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        plain = self._tokenizer.normalizer.normalize_str(letter)
        self[letter] = "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return self[letter]


class WordTokenizer:
    """Encode texts with a tokenizer that drops white space, each distinct word once.

    Such a tokenizer never joins characters across white space, so the ids of
    a text are those of its words in order.  It also separates letters from
    punctuation, so a word of Western European letters with full stops or commas behind
    it has the ids of its letters and then those of the rest.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._letters = _Letters(self._tokenizer)
        self._known: dict[str, bytes] = {}
        self._stems: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        known, stems = self._known, self._stems
        letter, tokenize = self._letters.__getitem__, self._tokenizer.model.tokenize
        rest = []
        for word in new:
            letters = word.rstrip(".,")
            if letters.isalpha() and max(letters) <= "ÿ":
                stem = letters.lower() if letters.isascii() else "".join(map(letter, letters))
                if stem not in stems:
                    stems[stem] = array("I", [token.id for token in tokenize(stem)]).tobytes()
                tail = word[len(letters):]
                known[word] = stems[stem] + (self._whole([tail])[0] if tail else b"")
            else:
                rest.append(word)
        self._whole(rest)

    def _whole(self, parts: list[str]) -> list[bytes]:
        if len(parts) == 1 and parts[0] in self._known:
            return [self._known[parts[0]]]
        found = [array("I", coded.ids).tobytes()
                 for coded in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        self._known.update(zip(parts, found))
        return found

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin and end."""
        codes, bounds, dictionary = words(texts)
        listed = dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in listed if word not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known, self._stems, new = {}, {}, listed
        self._learn(new)
        coded = list(map(self._known.__getitem__, listed))
        if end_id is not None:
            coded.append(array("I", [end_id]).tobytes())
            codes = np.insert(codes, bounds[1:], len(coded) - 1)
            bounds = bounds + np.arange(len(bounds))
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        ids, ends = take_ragged(np.frombuffer(b"".join(coded), "<u4"), np.cumsum(sizes) - sizes, sizes, codes)
        return ids, np.concatenate([[0], ends])[bounds]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once in each worker process."""
    return WordTokenizer(path)
