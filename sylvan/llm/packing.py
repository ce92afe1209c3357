"""Packing of documents into token sequences of a fixed length.

Only documents longer than a sequence are cut. The pieces that do not fill a
sequence alone are packed in large groups, each by local search: starting from
a best-fit packing, pieces are moved and exchanged so that fuller sequences
become fuller still, until the emptiest ones are empty.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.units import byte_level_encoder, little_endian
from sylvan.llm.words import text_slices
from sylvan.plans.storage import materialize

#: Pieces packed together in one task. Each group leaves at most about one sequence part empty.
GROUP = 20_000
#: Two pieces are exchanged for one only if they leave less room than this.
NEAR = 8
#: The emptiest sequences, from which pairs are taken.
DONORS = 64
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame, tokenizer: str, end: int, size: int = 1024, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack the tokens of all documents, each closed by ``end``, into few sequences of at most ``size``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Returns one row per piece:
    ``doc_id``; ``piece`` from 0; ``start``, its document's ids before it;
    ``length``; ``ids_crc32`` of its ids as little-endian unsigned 32-bit
    integers; ``sequence_id``; and ``offset``, its place there, without gaps.
    A document over ``size`` is cut into full pieces after a first one that may be shorter.

    Null texts count as empty: they have the end token alone. Rows that repeat
    an id, or have none, are packed one by one. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces, n = materialize(rows.mapInArrow(lambda batches: _pieces(batches, tokenizer, end, size), _PIECES), "pieces")
    # one sequence for each full piece: negative numbers, apart from those of the groups
    full = pieces.where(F.col("length") == size).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )
    groups = -(-n // GROUP) or 1
    shared = pieces.where(F.col("length") < size).withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    packed = shared.groupBy("group").applyInArrow(lambda table: _packed(table, size), f"{_PIECES}, sequence_id long, offset long")
    return full.unionByName(packed)


def _pieces(batches, tokenizer: str, end: int, size: int):
    encode, _ = byte_level_encoder(tokenizer)
    for rows, texts in (part for batch in batches for part in text_slices(batch, "text")):
        out = []
        for doc, text in zip(rows.column("doc_id").to_pylist(), texts.to_pylist(), strict=True):
            ids = little_endian([*encode(text), end])
            total = len(ids) // 4
            first = total % size or size
            cuts = [0, *range(first, total + 1, size)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                out.append((doc, k, a, b - a, crc32(ids[4 * a : 4 * b])))
        columns = zip(*out, strict=True) if out else [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
        yield pa.record_batch(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])


def _packed(table: pa.Table, size: int) -> pa.Table:
    lengths = table["length"].to_pylist()
    order, sequences, offsets = [], [], []
    base = table["group"][0].as_py() << 32
    for number, members in enumerate(pack_lengths(lengths, size)):
        at = 0
        for k in members:
            order.append(k)
            sequences.append(base + number)
            offsets.append(at)
            at += lengths[k]
    return table.drop_columns(["group"]).take(pa.array(order, pa.int64())).append_column("sequence_id", pa.array(sequences, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))


def pack_lengths(lengths: list[int], size: int) -> list[list[int]]:
    """Numbers of the items in each bin of ``size``: a best-fit packing improved by local search."""
    bins = best_fit(lengths, size)
    while True:
        better = improve(bins, lengths, size)
        if len(better) == len(bins):
            return better
        bins = better


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Put the longest items first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a bin has room r
    for k in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[k]
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(k)
        by_room[room - n].append(at)
        rooms |= 1 << (room - n)
    return bins


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """One pass of local search over the bins with room; bins that become empty go.

    From the fullest to the emptiest, each bin takes from emptier ones by the
    step that fills it most: an item moved, one exchanged for one, or two from
    one bin for one. Every step raises the sum of the squared fills.
    """
    fills = [sum(lengths[k] for k in members) for members in bins]
    closed = [members for members, fill in zip(bins, fills, strict=True) if fill == size]
    rest = sorted((b for b, fill in enumerate(fills) if fill < size), key=lambda b: -fills[b])
    bins = [list(members) for members in bins]
    # (length, item) of all items in bins that are still to come, in order
    pool = sorted((lengths[k], k) for b in rest for k in bins[b])
    home = {k: b for b in rest for k in bins[b]}
    coming = set(home)
    pairs = _pair_sums([bins[b] for b in rest[-DONORS:]], lengths, size)

    def out(k: int) -> None:
        pool.pop(bisect_right(pool, (lengths[k], k)) - 1)
        coming.discard(k)

    for b in rest:
        for k in bins[b]:
            out(k)
        while fills[b] < size and pool:
            room, best = size - fills[b], (0, None, ())
            for given in (None, *bins[b]):
                n = lengths[given] if given is not None else 0
                at = bisect_right(pool, (n + room, len(lengths))) - 1
                if at >= 0 and pool[at][0] - n > best[0]:
                    taken = pool[at][1]
                    if fills[b] > fills[home[taken]] - pool[at][0] + n:
                        best = (pool[at][0] - n, given, (taken,))
                for total in range(n + room, n + max(best[0], room - NEAR), -1):
                    found = next((p for p in pairs.get(total, ()) if coming.issuperset(p) and home[p[0]] == home[p[1]] and fills[home[p[0]]] <= fills[b]), None)
                    if found:
                        best = (total - n, given, found)
                        break
                if best[0] == room:
                    break
            gain, given, taken = best
            if not gain:
                break
            donor = home[taken[0]]
            for k in taken:
                out(k)
                bins[donor].remove(k)
                bins[b].append(k)
                home[k] = b
            if given is not None:
                bins[b].remove(given)
                bins[donor].append(given)
                home[given] = donor
                insort(pool, (lengths[given], given))
                coming.add(given)
            fills[b] += gain
            fills[donor] -= gain
    return closed + [bins[b] for b in rest if bins[b]]


def _pair_sums(bins: list[list[int]], lengths: list[int], size: int) -> dict[int, list[tuple[int, int]]]:
    """Pairs of items that share one of the bins, by their joint length."""
    sums: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for members in bins:
        for x, y in combinations(members, 2):
            sums[lengths[x] + lengths[y]].append((x, y))
    return sums
