"""How the tokens of two tokenizers lie over each other in every text.

Both cuts of a text are sorted lists of byte offsets. Merging the two lists
gives every pair of overlapping tokens, and the offsets in both lists end the
groups of tokens that cover the same bytes. The merge is divided by binary
search along its diagonals into pieces of equal work, however long a single
text is; a group that spans pieces is put together from them.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.units import byte_level_encoder
from sylvan.llm.words import text_slices
from sylvan.plans.storage import materialize

#: Ends merged at a time.
PIECE = 1 << 16
#: Bytes of text whose pair counts are looked up together.
SLICE = 1 << 23
_ENCODED = "slice long, docs array<long>, sizes_a array<int>, sizes_b array<int>, a binary, b binary"
_ARROW = pa.schema([
    ("slice", pa.int64()), ("docs", pa.list_(pa.int64())), ("sizes_a", pa.list_(pa.int32())), ("sizes_b", pa.list_(pa.int32())),
    ("a", pa.binary()), ("b", pa.binary()),
])
_SPACE = "▁"


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align a byte-level BPE tokenizer (A) with a sentencepiece model (B) on every whole text.

    ``byte_level`` is the JSON text of A, ``pieces`` the model file of B. Both
    read the text with a space before it. Returns per row ``doc_id``; the numbers of
    tokens ``n_a`` and ``n_b``; ``n_groups``, the groups of tokens that cover the
    same bytes; ``n_links``, the pairs of tokens that share bytes; ``groups``, the
    ids as ``a1,a2|b1;a3|b2,b3``; and, from the counts of linked id pairs over all
    texts, ``n_best``, the links whose pair is the most frequent one of its B id
    (ties included), and ``count_sum``, the counts of all links together.

    Null and empty texts, and those that B does not give back unchanged, have
    zeros and empty groups. Repeated rows count each time. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    encoded, _ = materialize(
        rows.mapInArrow(lambda batches: _encoded(batches, byte_level, pieces), _ENCODED), "encoded"
    )
    # every slice asks once for each of its pairs, so frequent pairs are rare here
    pairs, _ = materialize(encoded.mapInArrow(lambda batches: _pairs(batches, byte_level, pieces), "slice long, a int, b int, n long"), "pairs")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    wanted = pairs.select("slice", "a", "b").join(counts, ["a", "b"])
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return encoded.groupBy("slice").cogroup(wanted.groupBy("slice")).applyInArrow(
        lambda part, known: _described(part, known, byte_level, pieces), schema
    )


class Tokenizers:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece

        self.encode_a, self.bytes_a = byte_level_encoder(byte_level)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [self._piece_bytes(k) for k in range(self.model.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in y], np.int64) for y in (self.bytes_a, self.bytes_b))
        # ids as text, with the mark that follows inside and at the end of a group
        self.texts_a, self.texts_b = (
            np.array([f"{k}{mark}" for mark in marks for k in range(n)], object)
            for marks, n in ((",|", len(self.bytes_a)), (",;", len(self.bytes_b)))
        )

    def _piece_bytes(self, k: int) -> bytes:
        piece = self.model.id_to_piece(k)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(k) else piece.replace(_SPACE, " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of each text by both; none where the tokens do not give the text back."""
        out = []
        for text, b in zip(texts, self.model.encode(texts, num_threads=1), strict=True):
            a, plain = self.encode_a(" " + text), b" " + text.encode()
            fits = text and all(b"".join(map(of.__getitem__, ids)) == plain for of, ids in ((self.bytes_a, a), (self.bytes_b, b)))
            out.append((a, b) if fits else ([], []))
        return out


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def _encoded(batches, byte_level: str, pieces: bytes):
    """The ids of about a MB of texts in each row."""
    both = _tokenizers(byte_level, pieces)
    number, size = TaskContext.get().partitionId() << 32, 0
    for rows, texts in (part for batch in batches for part in text_slices(batch, "text")):
        a, b = zip(*both.encode(texts.to_pylist()), strict=True)
        row = {
            "slice": number, "docs": rows.column("doc_id").to_pylist(), "sizes_a": [*map(len, a)], "sizes_b": [*map(len, b)],
            "a": _packed(a), "b": _packed(b),
        }
        yield pa.RecordBatch.from_pylist([row], _ARROW)
        size += texts.nbytes
        if size >= SLICE:
            number, size = number + 1, 0


def _packed(texts: tuple[list[int], ...]) -> bytes:
    """Ids of some texts, compressed byte by byte, as their high bytes vary less."""
    ids = np.fromiter(chain.from_iterable(texts), "<u4", sum(map(len, texts)))
    return zstandard.ZstdCompressor(level=3).compress(ids.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


class Run:
    """Some texts' tokens end to end, aligned."""

    def __init__(self, row: dict, both: Tokenizers):
        self.docs = row["docs"]
        self.a, self.b = _unpacked(row["a"]), _unpacked(row["b"])
        self.first_a, self.first_b = (np.r_[0, np.cumsum(row[c], dtype=np.int64)] for c in ("sizes_a", "sizes_b"))
        ends_a, ends_b = np.cumsum(both.sizes_a[self.a]), np.cumsum(both.sizes_b[self.b])
        self.link_a, self.link_b, self.last_a, self.last_b = align(ends_a, ends_b)
        self.keys = self.b[self.link_b] << 32 | self.a[self.link_a]


def _on_diagonal(a: np.ndarray, b: np.ndarray, diagonal: int) -> int:
    """How many of the first ``diagonal`` values of the merged lists come from ``a``; of equal ones, that of ``a`` is first."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - 1 - middle]:
            low = middle + 1
        else:
            high = middle
    return low


def align(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two cuts of the same bytes, given as rising ends with the same last one.

    Returns the numbers of the tokens of every overlapping pair, in two arrays,
    and the numbers of the last tokens of every group, in two more.
    """
    none = np.zeros(0, np.int64)
    parts, i, j = [(none, none, none, none)], 0, 0
    for diagonal in [*range(piece, len(a) + len(b), piece), len(a) + len(b)]:
        next_i = _on_diagonal(a, b, diagonal)
        next_j = diagonal - next_i
        parts.append(_merged(a, b, i, next_i, j, next_j))
        i, j = next_i, next_j
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _merged(a: np.ndarray, b: np.ndarray, i: int, next_i: int, j: int, next_j: int) -> tuple[np.ndarray, ...]:
    """The overlaps that end in one piece of the merge, and the groups that do."""
    ends_a, ends_b = a[i:next_i], b[j:next_j]
    # an end of A closes its overlap with the token of B that reaches it
    tokens_a, tokens_b = np.arange(i, next_i), j + np.searchsorted(ends_b, ends_a)
    # so does an end of B, unless A ends there too: then a group ends, and the overlap is known
    before = i + np.searchsorted(ends_a, ends_b, side="right") - 1
    common = (before >= 0) & (a[before] == ends_b) if len(a) else np.zeros(len(ends_b), bool)
    numbers = np.arange(j, next_j)
    return (
        np.concatenate([tokens_a, before[~common] + 1]), np.concatenate([tokens_b, numbers[~common]]),
        before[common], numbers[common],
    )


def _pairs(batches, byte_level: str, pieces: bytes):
    """Every pair of linked ids in each slice, with its number of links."""
    both = _tokenizers(byte_level, pieces)

    def rows(number: int, found: list) -> pa.RecordBatch:
        keys, places = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
        n = np.zeros(len(keys), np.int64)
        np.add.at(n, places, np.concatenate([x[1] for x in found]))
        columns = {"slice": np.full(len(keys), number), "a": (keys & 0xFFFFFFFF).astype(np.int32), "b": (keys >> 32).astype(np.int32), "n": n}
        return pa.record_batch({name: pa.array(x) for name, x in columns.items()})

    number, found = None, []
    for row in (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
        if row["slice"] != number:
            if found:
                yield rows(number, found)
            number, found = row["slice"], []
        found.append(np.unique(Run(row, both).keys, return_counts=True))
    if found:
        yield rows(number, found)


def _described(part: pa.Table, known: pa.Table, byte_level: str, pieces: bytes) -> pa.Table:
    """The result for the texts of one slice, given the counts of its pairs over all texts."""
    both = _tokenizers(byte_level, pieces)
    keys = known["b"].to_numpy().astype(np.int64) << 32 | known["a"].to_numpy()
    order = np.argsort(keys)
    keys, counts, best = keys[order], known["count"].to_numpy()[order], known["best"].to_numpy()[order]
    out = []
    for row in (row for k in range(len(part)) for row in part.slice(k, 1).to_pylist()):
        run = Run(row, both)
        n = len(run.docs)
        place = np.searchsorted(keys, run.keys)
        owner = np.searchsorted(run.first_a, run.link_a, side="right") - 1
        sums = np.zeros((2, n), np.int64)
        np.add.at(sums[0], owner, best[place])
        np.add.at(sums[1], owner, counts[place])
        groups = np.bincount(np.searchsorted(run.first_a, run.last_a, side="right") - 1, minlength=n)
        columns = [np.diff(run.first_a), np.diff(run.first_b), groups, np.bincount(owner, minlength=n), *sums]
        names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
        out.append(pa.table(
            {"doc_id": pa.array(run.docs, pa.int64())} | {k: pa.array(x.astype(np.int64)) for k, x in zip(names, columns, strict=True)}
            | {"groups": pa.array(_groups(run, both), pa.string())}
        ))
    return pa.concat_tables(out)


def _groups(run: Run, both: Tokenizers) -> list[str]:
    """The ids of every text, group by group."""
    ids = np.empty(len(run.a) + len(run.b), object)
    for tokens, last, other, texts in ((run.a, run.last_a, np.r_[-1, run.last_b[:-1]], both.texts_a), (run.b, run.last_b, run.last_a, both.texts_b)):
        ends = np.zeros(len(tokens), np.int64)
        ends[last] = len(texts) // 2
        # before a token stand those of its own list, and those of the other up to its group
        others = np.repeat(other + 1, np.diff(last, prepend=-1)) if len(last) else ends
        ids[np.arange(len(tokens)) + others] = texts[tokens + ends]
    firsts = (run.first_a + run.first_b).tolist()
    return ["".join(ids[first:last].tolist())[:-1] for first, last in zip(firsts, firsts[1:], strict=False)]
