"""Tokenize and dictionary-encode a batch of texts without creating a Python object per token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clustally.llm.arrays import lengths_to_offsets, pack_binary

WHITE_SPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SEPARATOR, _LETTER, _MARK = range(3)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened tokens for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray
    _content: bytes
    _text_starts: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def character_spans(
        self, text_index: int, spans: list[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert one text's sorted, non-overlapping token spans to code point spans."""
        byte_offset = self._text_starts[text_index]
        char_offset = 0
        char_spans = []
        for start_token, end_token in spans:
            start_byte = self._starts[self.bounds[text_index] + start_token]
            start_char = char_offset + len(
                self._content[byte_offset:start_byte].decode(errors="replace")
            )
            byte_offset = self._ends[self.bounds[text_index] + end_token - 1]
            char_offset = start_char + len(
                self._content[start_byte:byte_offset].decode(errors="replace")
            )
            char_spans.append((start_char, char_offset))
        return char_spans


def split_words(
    texts: pa.Array, separators: bytes, punctuation: bytes = b""
) -> TokenizedTexts:
    """Lowercase A-Z and split on the ASCII ``separators``, which must include the space character.

    Each ASCII character in ``punctuation`` becomes a separate token. Null texts have no tokens.
    """
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    content = b" ".join([*binary_texts.to_pylist(), b""]).lower()
    text_starts = lengths_to_offsets(pc.binary_length(binary_texts).to_numpy() + 1)

    class_table = bytes(
        _MARK if byte in punctuation else _SEPARATOR if byte in separators else _LETTER
        for byte in range(256)
    )
    byte_classes = np.frombuffer(content.translate(class_table), np.uint8)
    in_token = byte_classes != _SEPARATOR
    is_letter = byte_classes == _LETTER
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[1:] & is_letter[:-1])
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    ends = np.flatnonzero(in_token & is_boundary[1:]) + 1

    tokens = pack_binary(
        np.frombuffer(content, np.uint8)[in_token], lengths_to_offsets(ends - starts)
    )
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_starts),
        content,
        text_starts,
        starts,
        ends,
    )
