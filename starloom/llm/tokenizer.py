"""Byte-level BPE tokenizer loading, and pre-tokenization of texts into words."""

from __future__ import annotations

import codecs
import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from starloom.llm.workers import get_text_bytes

# Character classes used by the byte-level pre-tokenizer regex. EDGE represents text boundaries and
# special tokens, both of which isolate the characters on either side.
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE, _EDGE = range(6)

# Contraction suffixes that the regex keeps attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Tokenizer files map printable bytes to themselves and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_UNICODE_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, start=0x100))
_BYTE_TO_UNICODE = "".join(
    chr(b if b in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(0x100)
)


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def bytes_to_unicode(word: bytes) -> str:
    """Convert bytes to the Unicode representation used in tokenizer files."""
    return codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]


@dataclass(frozen=True)
class PreTokenizedTexts:
    """Texts concatenated as UTF-8 `data`, with their start positions in `offsets`.

    `ends_word` marks the last byte of each word, and `special` marks the bytes of special tokens.
    A special token counts as one word.
    """

    data: np.ndarray
    offsets: np.ndarray
    ends_word: np.ndarray
    special: np.ndarray


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer definition, small enough to broadcast to executors."""

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with default options"
            )
        self.special_ids = {
            t["content"].encode(): t["id"] for t in config["added_tokens"]
        }

    def merges(self) -> list[tuple[bytes, ...]]:
        """Return the BPE merge pairs, highest priority first."""
        merges = json.loads(self.definition)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return [
            tuple(part.translate(_UNICODE_TO_BYTE).encode("latin-1") for part in p)
            for p in pairs
        ]

    def split(self, texts: pa.Array) -> PreTokenizedTexts:
        """Split non-null texts into words, exactly as the pre-tokenizer regex would.

        A word boundary depends only on the classes of a few neighbouring characters, so the check
        is vectorized over all positions.
        """
        data, offsets = get_text_bytes(texts)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = True
        is_special = np.zeros(len(data), bool)
        for start, end in self._special_spans(data, offsets):
            is_special[start:end] = True
            is_word_start[[start, end]] = True

        classes = self._classes(data)
        classes[is_special[char_offsets]] = _EDGE
        is_word_start[char_offsets] = _find_word_starts(
            data[char_offsets], classes, is_word_start[char_offsets]
        )
        return PreTokenizedTexts(data, offsets, is_word_start[1:], is_special)

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        raw = data.tobytes()
        present_tokens = sorted(
            (token for token in self.special_ids if token in raw), key=len
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, reversed(present_tokens))))
        bounds = zip(offsets[:-1], offsets[1:], strict=True)
        return [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(raw, start, end)
        ]

    def _classes(self, data: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes = self._class_table[code_points]
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNKNOWN]):
            self._class_table[code_point] = _classify_character(chr(code_point))
        return self._class_table[code_points]

    @cached_property
    def _class_table(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.uint8)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for sample_char, character_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(sample_char + character)) == 1:
            return character_class
    return _SPACE


def _find_word_starts(
    lead_bytes: np.ndarray, classes: np.ndarray, forced_starts: np.ndarray
) -> np.ndarray:
    """Return a per-character mask of word starts, given lead bytes, classes and forced starts."""
    is_whitespace = classes == _SPACE
    starts = classes != np.roll(classes, 1)
    # A space attaches to the next word, and the last character of a whitespace run is split off.
    starts &= np.roll(lead_bytes, 1) != ord(" ")
    starts |= is_whitespace & np.roll(~is_whitespace & ~forced_starts, -1)
    starts |= forced_starts

    lookahead_bytes = np.concatenate(
        [np.where(forced_starts, 0, lead_bytes), np.zeros(2, np.uint8)]
    )
    apostrophes = np.flatnonzero(starts & (lead_bytes == ord("'")) & (classes != _EDGE))
    starts = np.append(starts, True)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[lookahead_bytes[matches + offset] == byte]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts[:-1]
