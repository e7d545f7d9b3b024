"""Pin pre-tokenization to Unicode 16 to match the tokenizer libraries, although `regex` supports newer versions."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Code points of letters and numbers assigned after Unicode 16. The tokenizer libraries split them like symbols.
_RECENT_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_RECENT = f"[{''.join('-'.join(chr(int(bound, 16)) for bound in span.split('-')) for span in _RECENT_RANGES)}]"


def has_recent_unicode(texts: pa.Array) -> list[bool]:
    """Return whether each text contains a letter or number assigned after Unicode 16."""
    return pc.match_substring_regex(texts, _RECENT).to_pylist()


def mask_recent_unicode(text: str) -> str:
    """Replace letters and numbers newer than Unicode 16 with U+FFFD so they split as symbols. Length is preserved."""
    return regex.sub(_RECENT, "\N{REPLACEMENT CHARACTER}", text)
