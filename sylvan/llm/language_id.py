"""Language identification by compression: which language's statistics describe a text in the fewest bits.

For every language a variable-order context tree over bytes is learnt. A byte
that its longest known context has seen costs the logarithm of its share there;
one that it has not seen costs an escape and is then coded in the next shorter
context. The statistics stay frozen, so the code length of a byte depends on
its context alone. Only contexts that were seen are stored, as sorted codes, so
their length is the same however many languages and kinds of bytes there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.words import text_bytes, text_slices

#: About so many different texts of each language are learnt from.
TEXTS_PER_LANGUAGE = 400
#: Longest context in bytes.
ORDER = 3
UNKNOWN = "und"
SCHEMA = "lang_pred string, score double"


def _symbols() -> np.ndarray:
    """Bytes as the model sees them: letters in lower case, one digit, one mark, one white space."""
    out = np.arange(256, dtype=np.uint8)
    out[:128] = ord(".")
    out[65:91] = out[97:123] = np.arange(97, 123)
    out[48:58] = ord("0")
    out[:33] = ord(" ")
    return out


_SYMBOLS = _symbols()
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """Counts of short byte strings by language, as bytes so that a model can be a cache key."""

    languages: tuple[str, ...]
    grams: bytes  # uint32: the context's bytes and the byte that follows
    rows: bytes  # int32: number of the language
    counts: bytes  # int64

    @lru_cache(maxsize=1)
    def statistics(self) -> tuple[float, list[list[_Level]]]:
        """Bits of a byte without any statistics, and the levels of every language from the shortest context on."""
        grams, rows = np.frombuffer(self.grams, np.uint32).astype(np.int64), np.frombuffer(self.rows, np.int32)
        counts = np.frombuffer(self.counts, np.int64)
        kinds = len(np.unique(grams & 255)) + 1
        owned = [rows == row for row in range(len(self.languages))]
        return float(np.log2(kinds)), [[_level(grams[own], counts[own], k) for k in range(ORDER + 1)] for own in owned]


@dataclass(frozen=True)
class _Level:
    """What one language has seen after contexts of one length; codes are sorted and end with one that no text has."""

    mask: int
    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def _level(grams: np.ndarray, counts: np.ndarray, length: int) -> _Level:
    mask = (1 << 8 * (length + 1)) - 1
    seen, inverse = np.unique(grams & mask, return_inverse=True)
    often = np.bincount(inverse, counts, len(seen))
    contexts, owner = np.unique(seen >> 8, return_inverse=True)
    kinds = np.bincount(owner, minlength=len(contexts))
    total = np.log2(np.bincount(owner, often, len(contexts)) + kinds)
    end = np.iinfo(np.int64).max
    return _Level(mask, np.r_[seen, end], np.r_[total[owner] - np.log2(often), 0], np.r_[contexts, end], np.r_[total - np.log2(kinds), 0])


def _code_lengths(codes: np.ndarray, unseen: float, levels: list[_Level]) -> np.ndarray:
    """Bits that one language needs for each of the sorted codes, a byte with its context."""
    bits = np.full(len(codes), unseen)
    for level in levels:
        own = codes & level.mask
        at = np.searchsorted(level.contexts, own >> 8)
        # a context that was never seen passes its byte on at no cost
        bits += np.where(level.contexts[at] == own >> 8, level.escapes[at], 0)
        at = np.searchsorted(level.grams, own)
        bits = np.where(level.grams[at] == own, level.bits[at], bits)
    return bits


def _codes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Every byte with the ORDER bytes before it as one number; contexts at a text's start are filled with blanks."""
    own = _SYMBOLS[data]
    code = np.zeros(len(own), np.uint32)
    for back in range(ORDER, -1, -1):
        part = np.full(len(own), ord(" "), np.uint8)
        part[back:] = own[: len(own) - back]
        for place in range(back):  # the first bytes of a text do not see the text before
            first = at[:-1] + place
            part[first[first < at[1:]]] = ord(" ")
        code = code << np.uint32(8) | part
    return code


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` different texts of each value of ``lang``, or from all if there are fewer.

    Texts are chosen by their hash: as hashes spread evenly, the limit follows
    from the number of texts. Rows with a null or empty text or a null language
    are left out. Only counts of short byte strings reach the driver.
    """
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND length(text) > 0")
    rows = rows.withColumn("h", F.xxhash64("text"))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), b"", b"", b"")
    limits = {name: int(2**64 * min(1, per_language / n)) - 2**63 - 1 for name, n in sizes.items()}
    most = F.create_map(*[F.lit(x) for pair in sorted(limits.items()) for x in pair])
    chosen = rows.where(F.col("h") <= most[F.col("lang")]).dropDuplicates(["lang", "h"]).select("lang", "text")

    def count(batches):
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                data, at = text_bytes(texts)
                names = part.column("lang").dictionary_encode()
                codes = _codes(data, at).astype(np.int64)
                owner = np.repeat(names.indices.to_numpy().astype(np.int64), np.diff(at))
                keys, n = np.unique(owner << 32 | codes, return_counts=True)
                yield pa.record_batch({
                    "lang": names.dictionary.take(pa.array(keys >> 32)), "gram": pa.array(keys & 0xFFFFFFFF), "n": pa.array(n),
                })

    counts = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(sizes))
    rows = pa.compute.index_in(counts["lang"], pa.array(languages)).to_numpy().astype(np.int32)
    return LanguageModel(languages, counts["gram"].to_numpy().astype(np.uint32).tobytes(), rows.tobytes(), counts["n"].to_numpy().tobytes())


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add the struct column ``language`` with ``lang_pred`` and ``score`` (its probability, 0 to 1).

    Every text is read in full. Null texts, texts without a letter, and all
    texts if nothing was learnt, are ``und`` with score 0. Equal code lengths go
    to the first language in order of name. Other columns are passed on; one
    named ``language`` is replaced.
    """

    def judge(texts: pa.Array) -> pa.Array:
        parts = [_judged(part, model) for _, part in text_slices(pa.record_batch({"text": texts}), "text")]
        return pa.concat_arrays(parts) if parts else _answer([], [])

    return docs.withColumn("language", F.arrow_udf(judge, SCHEMA)(docs[text]))


def _answer(names, scores) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])


def _judged(texts: pa.Array, model: LanguageModel) -> pa.Array:
    n = len(texts)
    data, at = text_bytes(texts)
    if not model.languages or not len(data):
        return _answer([UNKNOWN] * n, np.zeros(n))
    unseen, languages = model.statistics()
    codes, inverse = np.unique(_codes(data, at), return_inverse=True)
    codes = codes.astype(np.int64)
    filled = np.flatnonzero(np.diff(at))
    cost = np.zeros((n, len(languages)))
    for row, levels in enumerate(languages):
        cost[filled, row] = np.add.reduceat(_code_lengths(codes, unseen, levels)[inverse], at[filled])
    letters = np.r_[0, np.cumsum(_LETTER[data])]
    written = letters[at[1:]] > letters[at[:-1]]
    for k in np.flatnonzero(~written & (np.diff(at) > 0)):
        written[k] = any(map(str.isalpha, texts[int(k)].as_py()))
    best = cost.argmin(1)
    score = 1 / np.exp2(np.maximum(cost.min(1, keepdims=True) - cost, -1000)).sum(1)
    names = np.where(written, np.array(model.languages, object)[best], UNKNOWN)
    return _answer(names, np.where(written, score, 0.0))
