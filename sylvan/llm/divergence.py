"""How far the words of each source depart from the other sources of its language.

Two sources are compared term by term, but the price of a term depends only on
its two counts. So each source's counts become indicator columns, one for every
level that occurs, with a one for each term at that level. The product of these
columns with themselves holds, for every two sources, how many terms have each
pair of counts. Each such pair is priced once.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.words import text_slices
from sylvan.plans.storage import materialize

#: Counts (terms times sources) in one task's matrix.
CELLS = 1 << 21
#: Indicator columns multiplied at a time.
COLUMNS = 1024
#: Distinct terms counted in a task before they are passed on.
MAX_TERMS = 200_000
#: Shares are counted in parts of this.
UNIT = 1_000_000_000
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_PART = 1 << 20


def source_divergence(
    docs: DataFrame, min_docs: int = 10, top: int = 10, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Compare the term shares of every source with those of the other sources and of its language.

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z
    lower-cased. A language keeps the terms that ``min_docs`` of its documents
    hold. A term's share is ``p = 1 + floor(1e9 * (count + 2) / (n + 2 * terms))``,
    ``n`` being the source's (or language's) occurrences of kept terms; two shares
    are ``floor((p - q)^2 / (p + q))`` apart. All sums are exact.

    Returns ``lang, source, part, item, value, rank``. In part ``pair``, every
    other source of the language, with the sum over all its terms. In part
    ``term``, the ``top`` terms that the source uses more than its language does.
    Rank 1 has the highest value; ties go to the smaller item.

    Nulls in the three columns count as empty strings, which form groups of their
    own. Repeated rows count each time. Other columns are ignored. Work and result
    grow with the square of the sources of a language.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))))
    counted = rows.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("all"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    terms, _ = materialize(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")

    sizes = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_n"))
    sources = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = sources.na.fill(0, ["n", "terms", "lang_n"])
    # the terms of a language are dealt into blocks of equal size; each meets all its sources
    blocks = sources.groupBy("lang").agg(F.ceil(F.count("*") * F.max("terms") / CELLS).alias("blocks"))
    blocks = blocks.withColumn("blocks", F.greatest("blocks", F.lit(1)))
    sources = sources.join(blocks, "lang").withColumn("block", F.explode(F.sequence(F.lit(1), "blocks"))).drop("blocks")
    terms = terms.join(blocks, "lang").withColumn("block", 1 + F.pmod(F.xxhash64("term"), "blocks")).drop("blocks")
    schema = "lang string, source string, part string, item string, value long"
    priced = terms.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(lambda t, s: _priced(t, s, top), schema)

    value = priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = value.withColumn("rank", rank)
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def _counted(batches):
    """Occurrences of every term in each group of a task's documents, and the documents that hold it."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows():
        for (lang, source), (n, docs) in groups.items():
            same = lambda x: pa.array([x], pa.string()).take(pa.array(np.zeros(len(n), np.int64)))
            terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
            yield pa.record_batch({
                "lang": same(lang), "source": same(source), "term": terms,
                "n": pa.array(n.values(), pa.int64()), "docs": pa.array([docs[term] for term in n], pa.int64()),
            })
        groups.clear()

    for part, texts in (part for batch in batches for part in text_slices(batch, "text")):
        columns = part["lang"].to_pylist(), part["source"].to_pylist(), texts.cast(pa.large_binary()).to_pylist()
        for lang, source, text in zip(*columns, strict=True):
            n, docs = groups[lang, source]
            seen = set()
            for words in _words(text):
                n.update(words)
                seen.update(words)
            docs.update(seen)
        if sum(len(n) for n, _ in groups.values()) > MAX_TERMS:
            yield from rows()
    yield from rows()


def _words(text: bytes):
    """The terms of a text, about a MB at a time."""
    text = text.translate(_LETTERS)
    first = 0
    while first < len(text):
        last = text.find(b" ", first + _PART)
        last = len(text) if last < 0 else last
        yield text[first:last].split()
        first = last


def _shares(counts: np.ndarray, n: int, terms: int) -> np.ndarray:
    """Exact shares of the given counts, in parts of ``UNIT``."""
    return np.array([1 + UNIT * (int(count) + 2) // (n + 2 * terms) for count in counts], np.int64)


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _priced(terms: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """What one block of a language's terms adds to every pair of sources, and each source's best terms in it."""
    sources = sources.sort_by("source")
    names, sizes, width = sources["source"].combine_chunks(), sources["n"].to_pylist(), len(sources)
    lang, kept, lang_n = (sources[c][0].as_py() for c in ("lang", "terms", "lang_n"))
    # the rarest terms first: they share most levels
    terms = terms.sort_by([("all", "ascending"), ("term", "ascending")])
    words, counts = terms["term"].combine_chunks(), terms["counts"].combine_chunks()
    matrix = np.zeros((len(terms), width), np.int64)
    cells = counts.flatten()
    owners = np.repeat(np.arange(len(terms)), pc.list_value_length(counts).to_numpy(zero_copy_only=False))
    matrix[owners, pc.index_in(cells.field("source"), names).to_numpy(zero_copy_only=False)] = cells.field("n").to_numpy()

    pairs = np.zeros((width, width), np.int64)
    shares = np.zeros_like(matrix)
    todo = [(0, len(terms))] if len(terms) else []
    while todo:
        first, last = todo.pop()
        levels = [np.unique(column, return_inverse=True) for column in matrix[first:last].T]
        starts = np.cumsum([0, *[len(level) for level, _ in levels]])
        if starts[-1] > max(COLUMNS, 2 * width) and last - first > 1:
            middle = (first + last) // 2
            todo += [(first, middle), (middle, last)]
            continue
        prices = np.concatenate([_shares(level, n, kept) for (level, _), n in zip(levels, sizes, strict=True)])
        places = np.column_stack([start + place for (_, place), start in zip(levels, starts, strict=False)])
        shares[first:last] = prices[places]
        pairs += _products(places, prices, starts)

    out = [_rows(lang, names.take(pa.array(a)), "pair", names.take(pa.array(b)), pairs[a, b]) for a, b in [np.nonzero(~np.eye(width, dtype=bool))]]
    usual = _shares(terms["all"].to_numpy(), lang_n, kept)
    for k in range(width):
        rows = np.flatnonzero((matrix[:, k] > 0) & (shares[:, k] > usual))
        values = _apart(shares[rows, k], usual[rows])
        if len(rows) > top:
            high = values >= np.partition(values, len(values) - top)[len(values) - top]
            rows, values = rows[high], values[high]
        best = pa.table({"term": words.take(pa.array(rows)), "value": values}).sort_by([("value", "descending"), ("term", "ascending")])[:top]
        out.append(_rows(lang, pa.repeat(names[k], len(best)), "term", best["term"].combine_chunks(), best["value"].to_numpy()))
    return pa.concat_tables(out)


def _products(places: np.ndarray, prices: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Priced joint counts of all pairs of sources, from the indicator column of each term in every source."""
    total = np.zeros((len(starts) - 1,) * 2, np.int64)
    ones = np.zeros((len(places), len(prices)), np.float32)  # exact up to 2^24 terms
    ones[np.arange(len(places))[:, None], places] = 1
    # whole sources, as many as have about COLUMNS columns together
    cuts = [0]
    for k in range(1, len(starts)):
        if k == len(starts) - 1 or starts[k + 1] - starts[cuts[-1]] > COLUMNS:
            cuts.append(k)
    tiles = [(a, b, slice(starts[a], starts[b])) for a, b in zip(cuts, cuts[1:], strict=False)]
    for a, b, rows in tiles:
        for c, d, columns in tiles:
            joint = (ones[:, rows].T @ ones[:, columns]).astype(np.int64)
            value = joint * _apart(prices[rows, None], prices[None, columns])
            value = np.add.reduceat(value, starts[a:b] - starts[a], axis=0)
            total[a:b, c:d] = np.add.reduceat(value, starts[c:d] - starts[c], axis=1)
    return total


def _rows(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.Table:
    same = lambda x: pa.repeat(pa.scalar(x, pa.string()), len(source))
    return pa.table({"lang": same(lang), "source": source, "part": same(part), "item": item, "value": pa.array(value, pa.int64())})
