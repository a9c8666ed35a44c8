"""Token ids of whole texts with a public tokenizer file.

Texts are cut where no token of a word-based tokenizer can span the cut: before
a blank that a visible character follows, between a word and the punctuation
or line feed after it, and after a single line feed. The distinct parts of many
texts are found at once and only those not seen before are encoded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdlens.llm.words import chunks

CACHE_PARTS = 1 << 18
CHUNK_CHARACTERS = 1 << 22

_BYTE = np.arange(256)
_ALNUM = np.isin(_BYTE, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_VISIBLE = (_BYTE > 0x20) & (_BYTE < 0x7F)
# First bytes of characters that are no white space: ASCII, U+00C0-07FF and from U+4000 on.
_OPENS = _VISIBLE | ((_BYTE >= 0xC3) & (_BYTE < 0xE0)) | (_BYTE >= 0xE4)
# An apostrophe may belong to the letters after it, a blank to what follows it.
_ENDS_WORD = (_VISIBLE & ~_ALNUM & (_BYTE != ord("'"))) | (_BYTE == 0x0A)
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to TOKENIZER_DIR.

    It is read where the job is planned and sent to the tasks, so that the
    folder need not exist on the executors.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def parts_of(texts: Sequence[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The parts of some texts in UTF-8, and the first part of each text.

    Text k has the parts ``first[k]`` up to ``first[k + 1]``; null has none.
    """
    raw = [text.encode("utf-8", "replace") if text else b"" for text in texts]
    edges = np.cumsum([0, *map(len, raw)])
    data = b"".join(raw)
    at = np.frombuffer(data, np.uint8)
    cut = np.zeros(len(at) + 1, bool)
    if len(at) > 2:
        two, one, here = at[:-2], at[1:-1], at[2:]
        cut[1:-2] = (one == 0x20) & _OPENS[here]
        cut[edges[1:] - 1] = False  # a blank that ends a text isn't followed by the next text
        accented = (two == 0xC3) & (one != 0x97) & (one != 0xB7)
        cut[2:-1] |= (_ALNUM[one] | accented) & _ENDS_WORD[here]
        cut[2:-1] |= _VISIBLE[one] & (here == 0x0A)
        cut[2:-1] |= _VISIBLE[two] & (one == 0x0A) & _OPENS[here]
    cut[edges] = True
    bounds = np.flatnonzero(cut).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return parts.dictionary_encode(), np.searchsorted(bounds, edges)


class PartEncoder:
    """Encodes texts by their parts and keeps the ids of parts seen before.

    They are kept in two generations. When the recent one is full it becomes
    the older one, so frequent parts are never encoded again.
    """

    def __init__(self) -> None:
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part as little-endian unsigned 32-bit integers."""
        raise NotImplementedError

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text in the same form; none for null."""
        texts = list(texts)
        for start, stop in chunks(texts, CHUNK_CHARACTERS):
            parts, first = parts_of(texts[start:stop])
            distinct = self.known(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
            ids = np.frombuffer(b"".join(distinct), "<u4")
            sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
            begins = np.cumsum(sizes) - sizes
            places = parts.indices.to_numpy()
            sizes = sizes[places]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            ids = ids[np.repeat(begins[places] - ends[:-1], sizes) + np.arange(ends[-1])]
            bounds = ends[first].tolist()
            yield from (ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:]))

    def known(self, parts: list[bytes]) -> list[bytes]:
        """The ids of distinct parts, from memory where they are there."""
        if len(self.recent) > CACHE_PARTS:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        found = [recent.get(part) for part in parts]
        missing = [k for k, ids in enumerate(found) if ids is None]
        new = []
        for k in missing:
            found[k] = older.get(parts[k])
            if found[k] is None:
                new.append(k)
        for k, ids in zip(new, self.encode_parts([parts[k] for k in new])):
            found[k] = ids
        recent.update((parts[k], found[k]) for k in missing)
        return found


class TextEncoder(PartEncoder):
    """Encodes with a tokenizer file; names of special tokens are ordinary text.

    A part of Latin letters is a single word, which goes straight to the
    tokenizer's merges; other parts take all of its steps.
    """

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        letters = [chr(code) for code in range(256) if re.match(f"[{_LATIN}]", chr(code))]
        self.symbols = {ord(letter): "".join(self.words(letter)) for letter in letters}
        self.symbols[ord(" ")] = "".join(self.words(" a")).removesuffix(self.symbols[ord("a")])
        one_word = all(self.words(text) == [text.translate(self.symbols)] for text in (" Aé", "Éa"))
        self.is_word = re.compile(f" ?[{_LATIN}]+" if one_word else "(?!)").fullmatch

    def words(self, text: str) -> list[str]:
        """The words that the tokenizer's merges are applied to."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        texts = [part.decode() for part in parts]
        words = list(map(self.is_word, texts))
        others = [text for text, word in zip(texts, words) if not word]
        found = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        merge, symbols = self.model.tokenize, self.symbols
        ids = ([t.id for t in merge(text.translate(symbols))] if word else next(found).ids for text, word in zip(texts, words))
        return [array("I", row).tobytes() for row in ids]


@lru_cache(maxsize=2)
def text_encoder(content: str) -> TextEncoder:
    """One encoder per worker process and file, kept between tasks.

    Spark runs a task on every core, so the tokenizer starts no threads.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(content)
