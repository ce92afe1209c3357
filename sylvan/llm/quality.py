"""Quality rules for texts: size, symbols and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.words import covered, mix, owners, repeated, rolling, span_hashes, text_bytes, text_slices, word_bounds

#: Largest share of a text's word characters, in percent, that may lie inside later copies of runs of so many words.
MAX_REPEATED = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
#: Largest share, in percent, that may lie in lines equal to an earlier line.
MAX_REPEATED_LINES = 30
MIN_WORDS = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FLAGS = ("base_failed", "kept")
SCHEMA = ", ".join([*(f"{c} long" for c in _COUNTS), *(f"{c} boolean" for c in _FLAGS), "repeated_percent double"])


def quality_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure every text and judge whether it is fit for training.

    Returns the rows of ``docs`` with the struct column ``quality``:
    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``, words in
    3-word windows found twice or more; ``base_failed``, too short or mostly
    such words; ``repeated_percent``, the largest share of word characters
    inside later copies of runs of 5 to 10 words; and ``kept``, true when no share is
    over its limit and the base rules hold.

    Null and empty texts have no words and are not kept. Other columns, also
    one named ``quality``, are passed on or replaced; repeated rows are judged alike.
    """
    return docs.withColumn("quality", _measure(docs[text]))


def _measure(text):
    @F.arrow_udf(SCHEMA)
    def measure(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        parts = [_judged(part) for _, part in text_slices(batch, "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    return measure(text)


def _judged(texts: pa.Array) -> pa.Array:
    data, at = text_bytes(texts)
    n = len(texts)
    starts, ends, firsts = word_bounds(data, at)
    owner = owners(firsts)
    words = span_hashes(data, starts, ends)
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    # characters are bytes that do not continue one
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    sizes = chars[ends] - chars[starts]
    total = np.bincount(owner, sizes, n)
    symbols = np.r_[0, np.cumsum(_SYMBOL[data])]

    def coverage(size: int, select=lambda keys: np.flatnonzero(repeated(keys))) -> np.ndarray:
        """Whether each word lies in a run of ``size`` words found twice or more in its text."""
        runs = rolling(words, size)
        inside = np.flatnonzero(owner[: len(runs)] == owner[len(words) - len(runs) :])
        again = select(runs[inside] + salt[owner[inside]])
        return covered(inside[again], size, len(words))

    share = np.zeros(n)
    good = np.ones(n, bool)
    for size, limit in MAX_REPEATED.items():
        part = 100 * np.bincount(owner, sizes * coverage(size, _later_copies), n) / np.maximum(total, 1)
        share = np.maximum(share, part)
        good &= part <= limit
    repeat_words = np.bincount(owner, coverage(3), n).astype(np.int64)

    dup_lines, dup_chars = _repeated_lines(data, at, starts, firsts, chars, salt)
    good &= 100 * dup_chars <= MAX_REPEATED_LINES * np.maximum(total, 1)
    n_words = np.diff(firsts)
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > 50 * n_words)
    columns = [n_words, total.astype(np.int64), symbols[at[1:]] - symbols[at[:-1]], dup_lines, repeat_words, failed, good & ~failed, share]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*_COUNTS, *_FLAGS, "repeated_percent"])


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Places of the keys that equal an earlier one."""
    places = np.flatnonzero(repeated(keys))
    _, first = np.unique(keys[places], return_index=True)
    return np.delete(places, first)


def _repeated_lines(data, at, starts, firsts, chars, salt) -> tuple[np.ndarray, np.ndarray]:
    """Per text the lines with a word that equal an earlier line, and their characters."""
    n = len(at) - 1
    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.r_[at[:-1], breaks + 1])
    ends = np.sort(np.r_[at[1:], breaks])
    filled = np.searchsorted(starts, ends) > np.searchsorted(starts, begins)
    begins, ends = begins[filled], ends[filled]
    owner = np.searchsorted(at, begins, side="right") - 1
    keys = span_hashes(data, begins, ends) + salt[owner]
    places = _later_copies(keys)
    found = np.bincount(owner[places], minlength=n)
    return found, np.bincount(owner[places], chars[ends[places]] - chars[begins[places]], n)
