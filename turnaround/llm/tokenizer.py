"""Token ids of Arrow text batches, with a cache of words where the tokenizer allows it."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnaround.llm.memory import give_back_memory

# Words kept by one Python worker, and their bytes; the cache starts anew beyond either.
CACHED_WORDS = 400_000
CACHED_BYTES = 64_000_000
# Documents are encoded in slices of about this many bytes.
SLICE_BYTES = 4_000_000
JOINED_WORDS = 1000

_loaded: dict[str, TextEncoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> tuple[str, str]:
    """A tokenizer file's content and its digest, which names the tokenizer's version."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    return content, hashlib.sha256(content.encode()).hexdigest()


def encoder(content: str, version: str) -> TextEncoder:
    """This worker's encoder for a tokenizer; it outlives a task."""
    if version not in _loaded:
        _loaded[version] = TextEncoder(content)
    return _loaded[version]


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of bounded bytes (one long text may exceed the bound)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        base = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, base + SLICE_BYTES, side="right")))
        yield texts.slice(at, end - at)
        at = end


class TextEncoder:
    """Encodes whole texts exactly as the tokenizer library does, without added special tokens.

    Tokenizers that drop white space encode each word by itself, so every
    distinct word is encoded once and looked up afterwards.  Others get the
    whole text.
    """

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        one, other, both = self._library(["one,", "Other", " one,\n  Other "])
        self.by_word = one + other == both
        apart, together = self._library(["one , other .", "One,OTHER."])
        self.plain_forms = self.by_word and apart == together
        self._clear()

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def release(self) -> None:
        """Forget all words at the end of a task, so that an idle worker takes little memory from the next stages."""
        self._clear()
        give_back_memory()

    def _clear(self) -> None:
        self.slot: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.start = np.zeros(1 << 18, np.int64)  # word i has ids[start[i]:start[i + 1]]
        self.bytes = 0

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        n = len(self.slot)
        while n + len(words) + 1 > len(self.start):
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
        used = self.start[n]
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used : used + len(ids)] = ids
        self.start[n + 1 : n + 1 + len(words)] = used + np.cumsum(lengths)
        self.slot.update(zip(words, range(n, n + len(words)), strict=True))

    def _learn(self, words: list[str]) -> None:
        """Encode new words; plain ones are joined by blanks, as the library has a cost per text."""
        pieces = [1 if w.isalpha() else 2 if w[-1:] in (",", ".") and w[:-1].isalpha() else 0 for w in words]
        if not self.ends_word.any():
            pieces = [0] * len(words)
        single = [w for w, n in zip(words, pieces, strict=True) if not n]
        plain = [(w, n) for w, n in zip(words, pieces, strict=True) if n]
        groups = [plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        for group, found in zip(groups, self._library([" ".join(w for w, _ in g) for g in groups]), strict=True):
            ids = np.array(found, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            last = np.cumsum([n for _, n in group])
            if len(ends) == last[-1] and ends[-1] == len(ids):
                self._add([w for w, _ in group], ids, np.diff(ends[last - 1], prepend=0))
            else:  # some letter fell into several pieces
                single += [w for w, _ in group]
        if single:
            found = self._library(single)
            self._add(single, np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found]))

    def _plain(self, texts: pa.Array) -> pa.Array:
        """Fewer different words where the tokenizer sees no difference: no capitals, and a blank before , and . of a word.

        Texts with special tokens' brackets, or with accents that could join a
        small letter but not its capital, stay as they are.
        """
        if not self.plain_forms:
            return texts
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([,.])", r"\1 \2")
        return pc.if_else(pc.match_substring_regex(texts, "<[|]|[\u0300-\u036f]"), texts, plain)

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Slots of all words, in order, and where each text's words begin."""
        lists = pc.split_pattern(pc.replace_substring(self._plain(pc.fill_null(texts, "")), "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        size = pc.sum(pc.binary_length(coded.dictionary)).as_py() or 0
        if len(self.slot) + len(words) > CACHED_WORDS or self.bytes + size > CACHED_BYTES:
            self._clear()
        self.bytes += size
        if new := [w for w in words if w not in self.slot]:
            self._learn(new)
        slots = np.fromiter(map(self.slot.__getitem__, words), np.int64, len(words))
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return slots[coded.indices.to_numpy()], offsets - offsets[0]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a null counts as empty."""
        if not self.by_word:
            return np.array([len(x) for x in self._library(pc.fill_null(texts, "").to_pylist())], np.int64)
        words, offsets = self._words(texts)
        total = np.concatenate([[0], np.cumsum(self.start[words + 1] - self.start[words])])
        return np.diff(total[offsets])

    def encode(self, texts: pa.Array, end: int | None = None) -> list[np.ndarray]:
        """Token ids (uint32) of each text, with ``end`` appended if given."""
        tail = np.array([] if end is None else [end], np.uint32)
        if not self.by_word:
            found = self._library(pc.fill_null(texts, "").to_pylist())
            return [np.concatenate([np.array(x, np.uint32), tail]) for x in found]
        words, offsets = self._words(texts)
        first = self.start[words]
        lengths = self.start[words + 1] - first
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], lengths)]
        at = total[offsets]
        return [np.concatenate([ids[a:b], tail]) for a, b in zip(at[:-1], at[1:], strict=True)]
