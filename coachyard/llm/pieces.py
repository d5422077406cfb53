"""Pre-tokenization: split texts into the pieces within which byte-level BPE merges apply.

Under the standard pattern, a piece starts wherever the character category changes, with two
exceptions that depend only on nearby characters. All boundaries in a batch of texts can therefore
be found with vectorized operations, without creating a Python object per piece. Any other pattern
is matched one text at a time.

What counts as a letter or number depends on the Unicode version. ``tiktoken`` and Arrow follow
version 16, while ``regex`` supports later ones. Characters that only ``regex`` recognises are
therefore masked before matching, so that token ids match ``tiktoken`` on every code point.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from coachyard.llm.batches import to_list_array, sizes_to_offsets

# The pattern used to train the published byte-level vocabularies; no token spans two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, BLANK = range(4)
NONCHARACTER = "\uffff"


def pretokenize(texts: pa.StringArray, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text as UTF-8 bytes. Texts must not be null."""
    if pattern != SPLIT_PATTERN:
        matches = (_find_matches(pattern, text) for text in texts.to_pylist())
        return pa.array(matches, pa.list_(pa.binary()))

    joined = "".join(texts.to_pylist())
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    piece_offsets = _find_piece_offsets(_to_code_points(joined), text_offsets)
    # Append a sentinel to mark the end. In UTF-8, every byte except 10xxxxxx starts a character.
    data = joined.encode() + b" "
    byte_offsets = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[piece_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    pieces = pa.Array.from_buffers(pa.binary(), len(piece_offsets) - 1, buffers)
    return to_list_array(pieces, np.diff(np.searchsorted(piece_offsets, text_offsets)))


def _find_piece_offsets(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the standard pattern's match offsets in concatenated texts, plus the end offset."""
    categories = _build_category_table()[code_points]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= categories[1:] != categories[:-1]

    # Split off the last whitespace character before a word; if it is a space, it prefixes the word.
    last_spaces = np.flatnonzero(
        (categories[:-1] == BLANK) & (categories[1:] != BLANK) & ~is_text_start[1:-1]
    )
    is_boundary[last_spaces], is_boundary[last_spaces + 1] = True, code_points[
        last_spaces
    ] != ord(" ")

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_boundary)


def _find_matches(pattern: str, text: str) -> list[str]:
    matches = regex.finditer(pattern, text.translate(_build_unicode_fallbacks()))
    return [text[match.start() : match.end()] for match in matches]


@cache
def _build_category_table() -> np.ndarray:
    """Build a lookup table from code point to character category."""
    categories = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for category, character_class in (
        (LETTER, r"\p{L}"),
        (NUMBER, r"\p{N}"),
        (BLANK, r"\s"),
    ):
        categories[_to_code_points(_expand_character_class(character_class))] = category
    categories[list(_build_unicode_fallbacks())] = OTHER
    return categories


@cache
def _build_unicode_fallbacks() -> dict[int, str]:
    """Map each code point that is alphanumeric in ``regex`` but not in Arrow to a placeholder."""
    alphanumerics = pa.array(list(_expand_character_class(r"\p{L}\p{N}")))
    unsupported = alphanumerics.filter(
        pc.invert(pc.utf8_is_alnum(alphanumerics))
    ).to_pylist()
    return dict.fromkeys(map(ord, unsupported), NONCHARACTER)


def _expand_character_class(character_class: str) -> str:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    return regex.sub(f"[^{character_class}]+", "", all_chars)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
