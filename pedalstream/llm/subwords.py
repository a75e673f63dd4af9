"""Subword ids of whole texts from the files of existing tokenizers.

Texts repeat their words, and no subword crosses the border between a word and the
space after it.  So a task encodes every distinct run of text between such borders
once and looks the rest up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np

# Spaces next to other white space belong to one run: they may share a subword.
CLOSE_SPACES = re.compile(r"(?:^|\s) ")
BORDER = re.compile(r"(?<=\S) ")


def read_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names.

    The driver reads it and sends the bytes, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def runs(text: str | None) -> list[str]:
    """Cut a text, with a space put before it, at every border; a run comes without its first space."""
    if not text:
        return []
    return BORDER.split(text) if CLOSE_SPACES.search(text) else text.split(" ")


class ByteLevelVocabulary:
    """Byte-level BPE from a ``tokenizers`` JSON file."""

    def __init__(self, file: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_buffer(file)
        self.model.encode_special_tokens = True
        # The alphabet writes printable Latin-1 characters as they are and all other bytes from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (byte for byte in range(256) if byte not in printable)
        alphabet = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
        names = map(self.model.id_to_token, range(self.model.get_vocab_size()))
        self.bytes = [bytes(alphabet[char] for char in name) for name in names]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of each run with its first space."""
        return (found.ids for found in self.model.encode_batch_fast([" " + text for text in texts], add_special_tokens=False))


class PieceVocabulary:
    """BPE with byte fallback from a ``sentencepiece`` model, which puts the first space itself."""

    def __init__(self, file: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=file)
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces
        ]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        space = [self.model.piece_to_id("▁")]
        return (ids or space for ids in self.model.encode(texts, num_threads=1))


class Numbers(dict):
    """Numbers texts in the order in which they are first asked for."""

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        return number


class Encoder:
    """Ids of runs of text in one or more vocabularies; remembers what it has encoded.

    ``ids[v]`` holds the ids of all known runs in vocabulary ``v``, those of run
    ``i`` between ``bounds[v][i]`` and ``bounds[v][i + 1]``; ``exact[i]`` tells
    whether the bytes of the ids are those of the run in every vocabulary.
    """

    def __init__(self, *vocabularies: ByteLevelVocabulary | PieceVocabulary, max_chars: int = 4 << 20) -> None:
        self.vocabularies = vocabularies
        self.max_chars = max_chars
        self._forget()

    def _forget(self) -> None:
        self.known = Numbers()
        self.chars = 0
        self.ids = [np.empty(0, np.int32) for _ in self.vocabularies]
        self.bounds = [np.zeros(1, np.int64) for _ in self.vocabularies]
        self.exact = np.empty(0, bool)

    def find(self, texts: list[str]) -> np.ndarray:
        """The numbers of the given runs, which are good until the next call."""
        if self.chars > self.max_chars:
            self._forget()
        before = len(self.known)
        found = np.fromiter(map(self.known.__getitem__, texts), np.int64, len(texts))
        if len(self.known) > before:
            self._learn(list(islice(self.known, before, None)))
        return found

    def _learn(self, new: list[str]) -> None:
        self.chars += sum(map(len, new))
        exact = np.ones(len(new), bool)
        wanted = [b" " + text.encode() for text in new]
        for v, vocabulary in enumerate(self.vocabularies):
            found = list(vocabulary.encode(new))
            exact &= [b"".join(map(vocabulary.bytes.__getitem__, ids)) == text for ids, text in zip(found, wanted)]
            ends = np.cumsum([len(ids) for ids in found]) + self.bounds[v][-1]
            self.bounds[v] = np.concatenate([self.bounds[v], ends])
            self.ids[v] = np.concatenate([self.ids[v], np.fromiter(chain.from_iterable(found), np.int32)])
        self.exact = np.concatenate([self.exact, exact])


def gathered(values: np.ndarray, bounds: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given items one after another, and how many each has."""
    counts = bounds[items + 1] - bounds[items]
    ends = np.cumsum(counts)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[items] - ends + counts, counts)
    return values[place], counts


def portions(texts: Iterable[list[str]], max_runs: int = 1 << 17) -> Iterator[tuple[list[str], list[tuple[int, bool]]]]:
    """Runs (or words) of several texts at a time, and (number of runs, whether the text ends) for each stretch of one text.

    A text of more runs goes over several portions, so a task's memory does not
    follow the longest one.
    """
    held: list[str] = []
    stretches: list[tuple[int, bool]] = []
    for own in texts:
        start = 0
        while True:
            end = min(len(own), start + max_runs - len(held))
            held += own[start:end]
            stretches.append((end - start, end == len(own)))
            start = end
            if len(held) == max_runs:
                yield held, stretches
                held, stretches = [], []
            if start == len(own):
                break
    if stretches:
        yield held, stretches
