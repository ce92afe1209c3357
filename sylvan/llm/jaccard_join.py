"""Near duplicates: documents whose shingle sets have a high Jaccard similarity.

The search is exact. Shingles are counted over all documents first. A document
can only have a partner if enough of its shingles occur elsewhere too, so most
documents leave the search at once. The others are brought together by their
rarest shared shingles and searched in small blocks, where inverted lists are
merged and probed for documents that reach the required overlap.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.plans.components import connected_components
from sylvan.llm.words import SLICE_ROWS, deal, mix, owners, pack, rolling, text_slices, unpack, word_hashes
from sylvan.plans.storage import materialize, materialize_observed

#: Documents in one block of the search.
BLOCK = 100
#: Buckets of shingles for each shuffle partition; one bucket is held in memory at a time.
BUCKETS = 4
#: Low bits of a posting name the document inside its slice, the others the shingle.
_DOC_BITS = np.uint64(SLICE_ROWS.bit_length() - 1)
_FACTS = "doc_id long, n_shingles long, a long, b long"


def near_duplicates(
    docs: DataFrame, percent: int = 85, shingle: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents linked by ``100 * intersection >= percent * union`` of their shingle sets.

    A set holds the distinct runs of ``shingle`` words, A-Z lower-cased; a text
    with fewer words is one shingle. Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest document reachable by links,
    itself included) and ``n_links`` (documents it is directly linked with).

    Null and empty texts have no shingles and no links. Rows that repeat an id
    are one document with all their shingles. Rows without an id are left out.
    Other columns are ignored. Shingles are compared by 52-bit hashes.
    """
    profiles, _ = materialize(_profiles(docs, percent, shingle, doc_id, text), "profiles")
    sharing = profiles.where("tokens IS NOT NULL")
    same = ["n_shingles", "a", "b"]
    classes = sharing.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes, _ = materialize(classes, "classes")
    firsts = classes.select(F.col("first").alias("doc_id"), "copies").join(
        sharing.select("doc_id", "n_shingles", "tokens", "keys"), "doc_id"
    )
    linked = _linked(firsts, percent)
    classes = classes.join(linked, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    )
    found = sharing.select("doc_id", *same).join(classes, same)
    alone = profiles.where("tokens IS NULL")
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("links").alias("n_links")).unionByName(
        alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    )


def _profiles(docs: DataFrame, percent: int, shingle: int, doc_id: str, text: str) -> DataFrame:
    """Per document its set size and, if it can have a partner, its shared shingles.

    ``tokens`` holds their numbers, packed; ``keys`` the rarest of them, so many
    that two linked documents have one in common.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    schema = f"part int, {_FACTS}, postings binary"
    dealt = rows.mapInArrow(lambda batches: _postings(batches, shingle, BUCKETS * parts), schema)
    shared = dealt.groupBy("part").applyInArrow(lambda table: _shared(table, parts, BUCKETS * parts), schema)
    return shared.groupBy("part").applyInArrow(
        lambda table: _assembled(table, percent), f"{_FACTS}, tokens binary, keys array<long>"
    )


def _rows(parts, blobs, facts=None) -> pa.Table:
    """Rows with postings for each part, then rows with the facts of single documents."""
    n, facts = len(blobs), facts or (np.zeros(0, np.int64),) * 5
    column = lambda k: pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(facts[k].astype(np.int64))])
    return pa.table({
        "part": pa.array(np.concatenate([np.array(parts, np.int32), facts[4].astype(np.int32)])),
        "doc_id": column(0), "n_shingles": column(1), "a": column(2), "b": column(3),
        "postings": pa.array([*blobs, *[None] * len(facts[0])], pa.binary()),
    })


def _owner_part(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _postings(batches, shingle: int, parts: int):
    """Distinct (shingle, document) pairs of each slice, dealt by shingle, and the facts of its documents."""
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            ids = rows.column("doc_id").to_numpy()
            tokens, docs = shingles(texts, shingle)
            pairs = np.unique((tokens >> _DOC_BITS << _DOC_BITS) | docs.astype(np.uint64))
            docs = (pairs & np.uint64(SLICE_ROWS - 1)).astype(np.int64)
            sizes = np.bincount(docs, minlength=len(ids))
            a, b = _set_digest(pairs >> _DOC_BITS, docs, len(ids))
            step = 2**64 // parts + 1
            cuts = np.searchsorted(pairs, np.array([min(k * step, 2**64 - 1) for k in range(parts)] , np.uint64))
            cuts = [*cuts.tolist(), len(pairs)]
            filled = [k for k in range(parts) if cuts[k] < cuts[k + 1]]
            blobs = [pack(pairs[cuts[k] : cuts[k + 1]], ids) for k in filled]
            table = _rows(filled, blobs, (ids, sizes, a, b, _owner_part(ids, parts)))
            yield from table.to_batches()


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside a text, and the number of that text."""
    words, firsts = word_hashes(texts, fold_case=True)
    owner, counts = owners(firsts), np.diff(firsts)
    runs = rolling(words, size)
    inside = owner[: len(runs)] == owner[len(words) - len(runs) :]
    tokens, docs = [runs[inside]], [owner[: len(runs)][inside]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        value = np.full(len(short), n, np.uint64)
        for k in range(n):
            value = mix(value + words[firsts[short] + k])
        tokens.append(value)
        docs.append(short)
    return np.concatenate(tokens), np.concatenate(docs)


def _set_digest(tokens: np.ndarray, docs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two sums over the mixed members of each set; equal sets have equal sums."""
    a, b = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    first = mix(tokens + np.uint64(1))
    np.add.at(a, docs, first)
    np.add.at(b, docs, mix(first + np.uint64(1)))
    return a.view(np.int64), b.view(np.int64)


def _shared(table: pa.Table, parts: int, buckets: int) -> pa.Table:
    """Count each shingle of a bucket and return those found twice or more to their documents.

    They are numbered, since a number takes fewer bytes than a hash.
    """
    facts = table.filter(table["doc_id"].is_valid())
    facts = facts.set_column(0, "part", pa.array(_owner_part(facts["doc_id"].to_numpy(), parts).astype(np.int32)))
    facts = facts.select(_rows([], []).column_names).cast(_rows([], []).schema)
    blobs = [unpack(x) for x in table["postings"].drop_null().to_pylist()]
    if not blobs:
        return facts
    tokens = np.sort(np.concatenate([pairs >> _DOC_BITS for pairs, _ in blobs]))
    first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    counts = np.diff(np.r_[first, len(tokens)])
    often = tokens[first][counts > 1]
    counts = counts[counts > 1]
    if not len(often):
        return facts
    found = []
    for pairs, ids in blobs:
        own = pairs >> _DOC_BITS
        at = np.minimum(np.searchsorted(often, own), len(often) - 1)
        hit = often[at] == own
        found.append((ids[(pairs[hit] & np.uint64(SLICE_ROWS - 1)).astype(np.int64)], at[hit]))
    ids, at = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((ids, at))
    ids, at = ids[order], at[order]
    again = np.r_[False, (ids[1:] == ids[:-1]) & (at[1:] == at[:-1])]
    twice = ids[again].view(np.int64)  # rows that repeat an id: take back what they counted twice
    a, b = _set_digest(often[at[again]], np.arange(len(twice)), len(twice))
    taken_back = (twice, np.full(len(twice), -1), -a, -b, _owner_part(twice, parts))
    ids, at = ids[~again], at[~again]
    numbers = at.astype(np.uint64) * np.uint64(buckets) + np.uint64(table["part"][0].as_py())
    out_parts, out = [], []
    for part, places in deal(_owner_part(ids, parts), parts):
        out_parts.append(part)
        out.append(pack(ids[places], numbers[places], counts[at[places]]))
    return pa.concat_tables([_rows(out_parts, out, taken_back), facts])


def _assembled(table: pa.Table, percent: int) -> pa.Table:
    """Bring the shared shingles of each document together and keep those that allow a partner."""
    facts = table.filter(table["doc_id"].is_valid())
    ids, inverse = np.unique(facts["doc_id"].to_numpy(), return_inverse=True)
    sizes, a, b = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for total, column in ((sizes, "n_shingles"), (a, "a"), (b, "b")):
        np.add.at(total, inverse, facts[column].to_numpy())
    blobs = [unpack(x) for x in table["postings"].drop_null().to_pylist()]
    docs = np.zeros(0, np.int64)
    tokens = np.zeros(0, np.uint64)
    if blobs:
        owner, tokens, counts = map(np.concatenate, zip(*blobs, strict=True))
        docs = np.searchsorted(ids, owner.view(np.int64))
        order = np.lexsort((tokens, counts, docs))
        docs, tokens = docs[order], tokens[order]
    firsts = np.searchsorted(docs, np.arange(len(ids) + 1))
    shared = np.diff(firsts)
    n_keys = shared - -(-percent * sizes // 100) + 1
    able = (n_keys > 0) & (shared > 0)
    own = [tokens[firsts[k] : firsts[k + 1]] if able[k] else None for k in range(len(ids))]
    return pa.table({
        "doc_id": ids, "n_shingles": sizes, "a": a, "b": b,
        "tokens": pa.array([None if x is None else pack(np.sort(x)) for x in own], pa.binary()),
        "keys": pa.array([None if x is None else x[:n].view(np.int64) for x, n in zip(own, n_keys.tolist(), strict=True)], pa.list_(pa.int64())),
    })


def _linked(firsts: DataFrame, percent: int) -> DataFrame:
    """Links between documents with different sets: ``node``, ``component`` and ``links`` of each linked one."""
    keys = firsts.select("doc_id", F.explode("keys").alias("key"))
    keys, _ = materialize(keys, "keys")
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    meeting = connected_components(keys.join(hubs, "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    sizes = meeting.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    placed, state = materialize_observed(meeting.join(sizes, "component"), "meeting", {"rows": F.count(F.lit(1))})

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    bins = max(1, state["rows"] // BLOCK)
    small = F.array(F.struct((-1 - F.pmod(F.xxhash64("component"), F.lit(bins))).alias("u"), F.lit(0).alias("i"), F.lit(0).alias("j")))
    large = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda x: F.struct(F.col("component").alias("u"), F.least(own, x).alias("i"), F.greatest(own, x).alias("j")),
    )
    units = (
        firsts.join(placed.withColumnRenamed("node", "doc_id"), "doc_id")
        .select("doc_id", "n_shingles", "copies", "tokens", own.alias("own"), F.explode(F.when(blocks == 1, small).otherwise(large)).alias("at"))
        .select("doc_id", "n_shingles", "copies", "tokens", F.when(F.col("at.i") == F.col("at.j"), 0).when(F.col("own") == F.col("at.i"), 1).otherwise(2).alias("side"), "at.u", "at.i", "at.j")
    )
    schema = "node long, hub long, links long, split boolean"
    links, state = materialize_observed(
        units.groupBy("u", "i", "j").applyInArrow(lambda table: _search(table, percent), schema), "links",
        {"split": F.coalesce(F.sum(F.col("split").cast("long")), F.lit(0))},
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"), F.min("hub").alias("hub"))
    if not state["split"]:
        return counts.select("node", F.col("hub").alias("component"), "links")
    joined = connected_components(links.where("split").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return counts.join(joined, "node", "left").select("node", F.coalesce("component", "hub").alias("component"), "links")


def _search(table: pa.Table, percent: int) -> pa.Table:
    """Find all links inside a block, or between its two sides, by T-occurrence search."""
    table = table.sort_by("n_shingles")
    ids, sizes, copies, side = (table[c].to_pylist() for c in ("doc_id", "n_shingles", "copies", "side"))
    sets = [unpack(x)[0].tolist() for x in table["tokens"].to_pylist()]
    root, links = list(range(len(ids))), [0] * len(ids)

    def top(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for x, y in linked_pairs(sets, sizes, side, percent):
        links[x] += copies[y]
        links[y] += copies[x]
        x, y = top(x), top(y)
        if x != y:
            x, y = (x, y) if ids[x] < ids[y] else (y, x)
            root[y] = x
    split = bool(len(ids)) and table["u"][0].as_py() >= 0
    found = [k for k, n in enumerate(links) if n]
    return pa.table({
        "node": pa.array([ids[k] for k in found], pa.int64()), "hub": pa.array([ids[top(k)] for k in found], pa.int64()),
        "links": pa.array([links[k] for k in found], pa.int64()), "split": pa.array([split] * len(found), pa.bool_()),
    })


def linked_pairs(sets: list[list[int]], sizes: list[int], side: list[int], percent: int):
    """Yield the linked pairs of sets, given in order of size.

    ``sets`` may leave out members that no other set has; ``sizes`` counts all.
    Sets of side 1 are compared with those of side 2, sets of side 0 with each
    other. For each set, the lists of its members are split in two: the short
    ones are merged with a heap, and sets found there often enough are looked
    up in the long ones by binary search until they cannot qualify any more.
    """
    index: dict[int, list[int]] = defaultdict(list)
    for k, members in enumerate(sets):
        if side[k] != 1:
            for member in members:
                index[member].append(k)
    for x, members in enumerate(sets):
        if side[x] == 2:
            continue
        least = -(-percent * sizes[x] // 100)
        lists = []
        for member in members:
            places = index.get(member)
            if places and side[x] == 0:  # each pair once: only sets that follow
                places = places[bisect_right(places, x) :]
            if places:
                lists.append(places)
        if len(lists) < least:
            continue
        lists.sort(key=len)
        long = min(least - 1, int(least / (0.0085 * log2(len(lists[-1]) + 1) + 1)))
        short, probed = lists[: len(lists) - long], lists[len(lists) - long :]
        for y, same in groupby(heapq.merge(*short)):
            overlap = sum(1 for _ in same)
            need = max(least, -(-percent * (sizes[x] + sizes[y]) // (100 + percent)))
            left = long
            for places in probed:
                if overlap + left < need:
                    break
                left -= 1
                at = bisect_left(places, y)
                overlap += at < len(places) and places[at] == y
            if overlap >= need:
                yield x, y
