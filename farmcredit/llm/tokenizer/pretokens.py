"""Pre-tokenization: splits texts into the pre-tokens that byte-level BPE encodes independently.

The pre-tokens are the matches of ``SPLIT_PATTERN``. Each alternative of that pattern depends on at
most three adjacent characters, so all boundaries in a batch are found with vectorized comparisons.
"""

from collections.abc import Callable

import numpy as np

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

OTHER, LETTER, NUMBER, SPACE = range(4)

# Contraction suffixes that follow an apostrophe in the pattern's first alternatives.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Unicode has no letter, number or space beyond its first four planes.
_CODE_POINT_LIMIT = 0x40000


def build_character_classes(match_chars: Callable[[str, str], str]) -> np.ndarray:
    """Build a lookup table from code point to character class using a regex engine.

    Engines support different Unicode versions, so use the one that the vocabulary was built for.
    ``match_chars(pattern, text)`` returns the characters of the text that are in a character class.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, _CODE_POINT_LIMIT)]))
    class_table = np.full(_CODE_POINT_LIMIT + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        class_table[
            np.frombuffer(match_chars(pattern, characters).encode("utf-32-le"), "<u4")
        ] = char_class
    return class_table


def classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = (data[starts] & (0x7F >> width)).astype(np.int64)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        char_classes = class_table.take(code_points, mode="clip")
        for offset in range(width):
            byte_classes[starts + offset] = char_classes
    return byte_classes


def _split_off_last_spaces(
    is_split: np.ndarray,
    data: np.ndarray,
    byte_classes: np.ndarray,
    is_text_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before non-whitespace. An ASCII space joins the next pre-token."""
    is_space = byte_classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    is_split[1:-1] &= ~(is_last_space & (data[:-1] == 0x20))
    is_split[:-2] |= is_last_space & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    is_split[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True


def _split_off_contractions(
    is_split: np.ndarray, data: np.ndarray, is_text_boundary: np.ndarray
) -> None:
    """Make an apostrophe and its contraction suffix a separate pre-token, if the apostrophe starts a pre-token."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True


def find_pretoken_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, byte_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token boundaries over all byte positions, including the end of the data.

    ``text_offsets`` holds the start and end positions of the texts, and ``byte_classes`` the class of each byte.
    """
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    _split_off_last_spaces(is_split, data, byte_classes, is_text_boundary)
    _split_off_contractions(is_split, data, is_text_boundary)
    return is_split
