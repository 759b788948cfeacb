"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import tables

CHARS_PER_SLICE = 4_000_000


def slices(texts: pa.Array, chars: int = CHARS_PER_SLICE) -> Iterator[pa.Array]:
    """Consecutive parts of a text column, of bounded size unless one text is longer."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for part in tables.slices(sizes.tolist(), chars):
        yield texts[part.start:part.stop]


def split(texts: pa.Array, separator: str = r"[\x20\x09-\x0D]+") -> tuple[pa.Array, np.ndarray]:
    """All lower-case words of the texts in order, and how many each text has (0 for NULL)."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())), pattern=separator)
    words = pc.list_flatten(lists)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    return words.filter(pa.array(filled)), tables.sum_by_row(filled, counts)
