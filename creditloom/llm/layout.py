"""Word and line segmentation for a chunk of texts, and style features for spans of words."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    factorize,
    flatten_strings,
    offsets_to_segment_ids,
    segment_sums,
)

# ASCII character classes. Any other byte is treated as lowercase.
CHAR_CLASSES = {
    "space": " \t\n\v\f\r",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".,;:?",
    "exclamation": "!",
    "symbol": "#*$%&|<>",
    "markup": "/\\=_~^{}[]@+`",
    "aside": "\"'()-",
}
CHAR_CLASS_IDS = {name: class_id for class_id, name in enumerate(CHAR_CLASSES)}
MARK_CLASSES = list(CHAR_CLASSES)[CHAR_CLASS_IDS["upper"] :]
REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            CHAR_CLASS_IDS[name]
            for name, chars in CHAR_CLASSES.items()
            if chr(byte) in chars
        ),
        CHAR_CLASS_IDS["lower"],
    )
    for byte in range(256)
)


def flatten_with_terminator(
    texts: pa.Array, terminator: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the texts, with ``terminator`` appended to each to keep adjacent texts separate."""
    return flatten_strings(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", terminator)
    )


def find_word_boundaries(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of True values. The last element must be False."""
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[::2], boundaries[1::2]


class TextLayout:
    """Splits texts into words on ASCII whitespace and into lines on line feeds.

    ``text_words``, ``line_words`` and ``text_lines`` are offset arrays that delimit the words of each text,
    the words of each line and the lines of each text, respectively.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bytes = flatten_with_terminator(texts, "\n")
        self.kinds = np.frombuffer(
            self.data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
        )
        in_word = self.kinds != CHAR_CLASS_IDS["space"]
        self.starts, self.ends = find_word_boundaries(in_word)
        self.line_bytes = np.concatenate(
            [[0], np.flatnonzero(self.data == ord("\n")) + 1]
        )
        self.text_words = np.searchsorted(self.starts, self.text_bytes)
        self.line_words = np.searchsorted(self.starts, self.line_bytes)
        self.text_lines = np.searchsorted(self.line_bytes, self.text_bytes)
        words = to_binary_array(
            self.data[in_word], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = words.dictionary
        self.word_ids = words.indices.to_numpy().astype(np.int64)

    def count_per_text(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.text_bytes))

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """Boolean mask of words in an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the same text."""
        n_words = len(self.word_ids)
        # Ids are scoped to each text, so an n-gram that crosses a text boundary never matches another.
        ngram_ids = factorize(
            offsets_to_segment_ids(self.text_words) * n_words + self.word_ids
        )
        width = 1
        while width < REPEAT_WINDOW:
            step = min(width, REPEAT_WINDOW - width)
            ngram_ids = factorize(ngram_ids[:-step] * n_words + ngram_ids[step:])
            width = width + step
        is_repeated = np.zeros(n_words, bool)
        is_repeated[
            np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)[:, None]
            + np.arange(width)
        ] = True
        return is_repeated

    @cached_property
    def repeated_lines(self) -> np.ndarray:
        """Boolean mask of non-blank lines that duplicate an earlier line in the same text."""
        line_ids = factorize(to_binary_array(self.data, self.line_bytes))
        _, first_indices = np.unique(
            offsets_to_segment_ids(self.text_lines) * len(line_ids) + line_ids,
            return_index=True,
        )
        is_repeated = np.diff(self.line_words) > 0
        is_repeated[first_indices] = False
        return is_repeated

    def style(self, word_offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the word count, mean word length, and character-class and word-type ratios for each span of words."""
        word_lengths = self.ends - self.starts
        word_counts = np.diff(word_offsets)
        byte_counts = segment_sums(word_lengths, word_offsets)
        mark_positions = np.flatnonzero(self.kinds > CHAR_CLASS_IDS["lower"])
        span_ids = offsets_to_segment_ids(
            np.searchsorted(
                mark_positions, np.append(self.starts, len(self.data))[word_offsets]
            )
        )
        class_counts = np.bincount(
            span_ids * len(CHAR_CLASS_IDS) + self.kinds[mark_positions],
            minlength=len(word_counts) * len(CHAR_CLASS_IDS),
        )
        first_classes = self.kinds[self.starts]
        last_classes = self.kinds[self.ends - 1]
        word_flags = {
            "short": word_lengths <= SHORT_WORD_BYTES,
            "capitalised": first_classes == CHAR_CLASS_IDS["upper"],
            "decorated": np.isin(
                last_classes,
                [
                    CHAR_CLASS_IDS["exclamation"],
                    CHAR_CLASS_IDS["symbol"],
                    CHAR_CLASS_IDS["markup"],
                ],
            ),
            "stuttered": (np.diff(self.word_ids, prepend=-1) == 0)
            & (np.diff(offsets_to_segment_ids(word_offsets), prepend=-1) == 0),
            "repeated": self.repeated_words,
        }
        return {
            "words": word_counts,
            "word_length": byte_counts / np.maximum(word_counts, 1),
            **{
                name: class_counts[CHAR_CLASS_IDS[name] :: len(CHAR_CLASS_IDS)]
                / np.maximum(byte_counts, 1)
                for name in MARK_CLASSES
            },
            **{
                name: segment_sums(flags, word_offsets) / np.maximum(word_counts, 1)
                for name, flags in word_flags.items()
            },
        }


def style_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    """Stack the features from :meth:`TextLayout.style` into a matrix with every column scaled to [0, 1]."""
    scaled = {
        name: features[name] / (features[name] + 5) for name in ("words", "word_length")
    }
    return np.column_stack(list((features | scaled).values())).astype(np.float32)
