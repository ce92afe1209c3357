"""Removal of long passages that an earlier document already holds.

Every run of ``window`` words is a window. Consecutive windows with the same
minimiser (the smallest hash of the short runs of words inside) travel as one
packed string to the bucket of that minimiser. Equal windows have equal
minimisers, so they meet there, and sorting a bucket finds them all.

The minimisers of a passage that very many documents hold would fill single
buckets. They are found beforehand; their windows are reduced inside each task
and then dealt out one by one.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.llm.words import deal, mix, owners, pack, rolling, text_bytes, text_slices, unpack, word_bounds, word_hashes

#: Words in the short runs among which the minimiser is chosen.
SHORT = 12
#: Buckets for each shuffle partition; one bucket is held in memory at a time.
BUCKETS = 4
#: A minimiser is frequent if its windows' strings are more than this part of a mean bucket.
FREQUENT = 8
#: Bits of a window's hash that travel; its minimiser has 64 more.
_WINDOW = np.uint64(2**48 - 1)
_CUT = "text string, n_words long, n_removed long, kept_sha256 string"
_SPANS = "doc_id long, digest long, first int, last int"


def without_repeats(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from every text the windows of ``window`` words that also start in a document with a smaller id.

    Returns the rows of ``docs`` with ``text`` cut and the struct column
    ``repeats``: ``n_words``, ``n_removed`` and ``kept_sha256`` (the kept words
    joined by single spaces). A text without repeats stays as it is; otherwise
    each removed word goes with the white space after it. Windows are judged on
    the texts as given.

    Null texts stay null and have no words. Rows without an id neither lose
    words nor make others lose any. Rows that repeat an id do not affect each
    other. Other columns are passed on; one named ``repeats`` is replaced.
    """
    spans = repeated_spans(docs, window, doc_id, text).groupBy("doc_id", "digest").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    spans = spans.select(F.struct("doc_id", "digest").alias("__key"), "spans")
    key = F.struct(docs[doc_id].cast("long").alias("doc_id"), _digest(docs[text]).alias("digest"))
    joined = docs.withColumns({"__key": F.when(docs[doc_id].isNotNull(), key)}).join(spans.withColumnRenamed("spans", "__spans"), "__key", "left")
    cut = joined.withColumn("__cut", F.arrow_udf(_cut_words, _CUT)(F.col(text), F.col("__spans.first"), F.col("__spans.last")))
    fields = ("n_words", "n_removed", "kept_sha256")
    done = cut.withColumns({
        text: F.when(F.col("__cut.n_removed") > 0, F.col("__cut.text")).otherwise(F.col(text)),
        "repeats": F.struct(*[F.col(f"__cut.{f}").alias(f) for f in fields]),
    })
    return done.select(*[F.col(f"`{c}`") for c in docs.columns if c != "repeats"], "repeats")


def _digest(text: Column) -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.xxhash64(text)


def repeated_spans(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Word numbers ``first`` to ``last`` (inclusive, from 0) of the repeated windows; spans may overlap."""
    parts = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    frequent = _frequent(rows, window, parts)
    rows = rows.withColumn("digest", _digest(F.col("text")))
    dealt = rows.mapInArrow(lambda batches: _strings(batches, window, parts, frequent), f"part int, windows binary, {_SPANS}")
    found = dealt.groupBy("part").applyInArrow(lambda table: _judged(table, window), _SPANS)
    return found


def _frequent(rows: DataFrame, window: int, parts: int) -> np.ndarray:
    """Minimisers of so many strings that they would fill a bucket: at most ``FREQUENT * parts``.

    A minimiser with that share of all strings has it in some slice of the
    texts too, so each slice reports only those that reach it there.
    """

    def count(batches):
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                words, firsts = word_hashes(texts)
                least, _, begins = _runs(words, owners(firsts), window)
                keys, counts = np.unique(least[begins], return_counts=True)
                often = counts >= max(2, len(begins) // (FREQUENT * parts))
                yield pa.record_batch({
                    "key": pa.array([None, *keys[often].view(np.int64).tolist()], pa.int64()),
                    "n": pa.array([len(begins), *counts[often].tolist()], pa.int64()),
                })

    counts = rows.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    total = counts.where("key IS NULL").select(F.col("n").alias("total"))
    often = counts.where("key IS NOT NULL").crossJoin(F.broadcast(total)).where(F.col("n") * FREQUENT * parts > F.col("total"))
    return np.sort(np.array([r.key for r in often.select("key").collect()], np.int64).view(np.uint64))


def _runs(words: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser of every window inside a text, the word it starts at, and where a new minimiser or text begins."""
    short = min(SHORT, window)
    least, width = rolling(words, short), 1
    span = window - short + 1
    while width < span:  # the smallest of twice as many neighbours each time
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    n = max(0, len(words) - window + 1)
    starts = np.flatnonzero(owner[:n] == owner[len(words) - n :])
    least = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[starts[1:]] != owner[starts[:-1]])
    return least, starts, np.flatnonzero(new)


def _table(parts, blobs, spans) -> pa.Table:
    n, m = len(blobs), len(spans[0])
    column = lambda k, kind: pa.concat_arrays([pa.nulls(n, kind), pa.array(spans[k]).cast(kind)])
    return pa.table({
        "part": pa.array([*parts, *np.arange(m) % max(1, len(parts))], pa.int32()), "windows": pa.array([*blobs, *[None] * m], pa.binary()),
        "doc_id": column(0, pa.int64()), "digest": column(1, pa.int64()), "first": column(2, pa.int32()), "last": column(3, pa.int32()),
    })


def _strings(batches, window: int, parts: int, frequent: np.ndarray):
    """Pack the windows of each slice by bucket; spans repeated inside the slice may be found at once."""
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            words, firsts = word_hashes(texts)
            owner = owners(firsts)
            least, starts, begins = _runs(words, owner, window)
            if not len(starts):
                continue
            ids, digests = (rows.column(c).to_numpy() for c in ("doc_id", "digest"))
            hashes = rolling(words, window)[starts] & _WINDOW
            docs = owner[starts]
            places = starts - firsts[docs]
            counts = np.diff(np.r_[begins, len(starts)])

            hot = np.isin(least[begins], frequent)
            done = np.zeros(len(starts), bool)
            single = np.flatnonzero(np.repeat(hot, counts))
            if len(single):
                order = single[np.lexsort((ids[docs[single]], hashes[single], least[single]))]
                new = np.r_[True, (hashes[order[1:]] != hashes[order[:-1]]) | (least[order[1:]] != least[order[:-1]])]
                smallest = ids[docs[order]][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                later = ids[docs[order]] > smallest
                done[order[later]] = True
                single = np.sort(order[~later])

            # strings of the other minimisers as they are, those of frequent ones cut into single windows
            begins, counts = np.r_[begins[~hot], single], np.r_[counts[~hot], np.ones(len(single), np.int64)]
            keys = np.r_[least[begins[: len(begins) - len(single)]], mix(least[single] ^ hashes[single])]
            blobs, filled = [], []
            for part, chosen in deal((keys % np.uint64(parts)).astype(np.int64), parts):
                own = begins[chosen]
                inside = np.repeat(own - np.r_[0, np.cumsum(counts[chosen])[:-1]], counts[chosen]) + np.arange(counts[chosen].sum())
                filled.append(part)
                blobs.append(pack(least[own], ids[docs[own]], digests[docs[own]], places[own], counts[chosen], hashes[inside]))
            yield from _table(filled, blobs, _spans(done, ids[docs], digests[docs], places, window)).to_batches()


def _spans(marked: np.ndarray, ids, digests, places, window: int) -> tuple[np.ndarray, ...]:
    """Join neighbouring marked windows of a text into spans of words."""
    at = np.flatnonzero(marked)
    apart = (at[1:] != at[:-1] + 1) | (places[at[1:]] != places[at[:-1]] + 1) | (ids[at[1:]] != ids[at[:-1]])
    first, last = at[np.r_[True, apart][: len(at)]], at[np.r_[apart, True][: len(at)]]
    return ids[first], digests[first], places[first], places[last] + window - 1


def _judged(table: pa.Table, window: int) -> pa.Table:
    """Sort the windows of a bucket; those that a smaller id has too are repeated."""
    names = ["doc_id", "digest", "first", "last"]
    known = table.filter(table["doc_id"].is_valid()).select(names)
    blobs = [unpack(x) for x in table["windows"].drop_null().to_pylist()]
    if not blobs:
        return known
    least, ids, digests, places, counts, hashes = map(np.concatenate, zip(*blobs, strict=True))
    counts = counts.astype(np.int64)
    run = np.repeat(np.arange(len(counts)), counts)
    places = places.astype(np.int64)[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = mix(least)[run] + hashes
    # only windows found twice or more need their documents compared
    ordered = np.sort(keys)
    often = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    marked = np.zeros(len(run), bool)
    if len(often):
        group = np.minimum(np.searchsorted(often, keys), len(often) - 1)
        at = np.flatnonzero(often[group] == keys)
        smallest = np.full(len(often), np.iinfo(np.int64).max)
        owner = ids.view(np.int64)[run[at]]
        np.minimum.at(smallest, group[at], owner)
        marked[at] = owner > smallest[group[at]]
    spans = _spans(marked, ids.view(np.int64)[run], digests.view(np.int64)[run], places, window)
    found = pa.table(dict(zip(names, spans, strict=True))).cast(known.schema)
    return pa.concat_tables([known, found])


def _cut_words(texts: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    out, begun = [], 0
    for _, part in text_slices(pa.record_batch({"text": texts}), "text"):
        data, at = text_bytes(part)
        starts, _, firsts = word_bounds(data, at)
        for k, text in enumerate(part.to_pylist()):
            n, spans = int(firsts[k + 1] - firsts[k]), first[begun + k].as_py()
            raw, kept, gone = text.encode(), None, np.zeros(0, bool)
            if spans:
                a, b = np.array(spans), np.array(last[begun + k].as_py())
                gone = np.cumsum(np.bincount(a, minlength=n + 1) - np.bincount(b + 1, minlength=n + 1))[:n] > 0
                begins = np.r_[starts[firsts[k] : firsts[k + 1]] - at[k], len(raw)]
                edge = np.flatnonzero(np.diff(np.r_[False, ~gone, False].astype(np.int8)))
                pieces = [raw[begins[x] : begins[y]] for x, y in edge.reshape(-1, 2).tolist()]
                raw = b"".join([raw[: begins[0]], *pieces])
                kept = raw.decode()
            out.append((kept, n, int(gone.sum()), sha256(b" ".join(raw.split())).hexdigest()))
        begun += len(part)
    columns = list(zip(*out, strict=True)) or [[]] * 4
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["text", "n_words", "n_removed", "kept_sha256"])
