"""Splitting texts into words, a column of texts at a time."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

NOT_WORD = r"[^\pL\pN]+"


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased runs of letters and digits of each text; one empty word if it has none."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), NOT_WORD, " ")
    return pc.split_pattern(pc.utf8_trim(plain, " "), " ")
