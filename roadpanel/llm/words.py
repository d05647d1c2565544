"""Tokenise a batch of texts without allocating a Python object per word."""

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpanel.llm.batches import build_binary_array, sizes_to_offsets

# Word separators. All are ASCII, so UTF-8 can be split safely at the byte level.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def build_vocabulary(words: Iterable[bytes]) -> pa.Array:
    """Build the array of space-terminated words that :meth:`Words.find` expects."""
    return pa.array([word + b" " for word in words], pa.large_binary())


def plain_words(text: bytes) -> list[bytes]:
    """Tokenise a single text using the same rules as :meth:`Words.plain`."""
    return text.lower().translate(_build_separator_table(NOT_ALPHANUMERIC)).split()


class Words:
    """The words of a batch of texts, in order. Text ``i`` starts at word index ``bounds[i]``."""

    def __init__(self, texts: Sequence[bytes], separators: bytes, lower: bool = False):
        """Split on any byte in ``separators``, lowercasing ASCII letters if ``lower`` is set."""
        joined = b"\n".join([*texts, b""])
        normalized = (joined.lower() if lower else joined).translate(
            _build_separator_table(separators)
        )
        self._spaced = np.frombuffer(normalized, np.uint8)
        word_boundaries = np.flatnonzero(
            np.diff(self._spaced != ord(" "), prepend=False)
        )

        self.data = joined
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self.starts = word_boundaries[0::2].copy()
        self.stops = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def plain(cls, texts: Sequence[bytes]) -> "Words":
        """Tokenise ``texts``, ignoring ASCII case and punctuation."""
        return cls(texts, NOT_ALPHANUMERIC, lower=True)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def squeezed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their start offsets."""
        keep_mask = self._spaced != ord(" ")
        keep_mask[self.stops] = True
        return self._spaced[keep_mask], sizes_to_offsets(self.stops - self.starts + 1)

    def intern(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the space-terminated words and return ``(indices, dictionary)``."""
        encoded = build_binary_array(*self.squeezed()).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def find(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is absent."""
        return (
            pc.index_in(build_binary_array(*self.squeezed()), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each window of ``length`` words that fits within one text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def _build_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))
