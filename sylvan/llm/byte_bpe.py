"""Byte-level BPE by a transducer that is made while it reads, and streaming decoding.

Merging the lowest ranks first gives the only cut of a text in which every two
neighbouring tokens, put together and merged afresh, fall apart into the same
two. So a text can be read once, byte by byte, keeping for each token that may
still grow the tokens before it. What all of these agree on is final and is
written at once. A set of such hypotheses is a state; states and their
transitions are kept, so that frequent stretches cost one look-up per byte.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.units import SPLIT, Units
from sylvan.llm.words import text_slices

#: States kept by one task's transducer; when there are more, it starts afresh.
MAX_STATES = 250_000
SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class Transducer:
    """Turns the bytes of one piece of text into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.fits: dict[int, bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.none = max(self.bytes, default=0) + 1
        # a trie of the tokens that merging can make; longer tokens go on from its inner places
        self.trie: dict[int, int] = {}  # 256 * place + byte: next place
        self.token: list[int | None] = [None]
        for token, rank in ranks.items():
            if len(token) > 1:
                if self.merged(token) != [rank]:
                    continue
                self.halves[rank] = tuple(self.merged(token, rank))
            node = 0
            for byte in token:
                edge = node << 8 | byte
                if edge not in self.trie:
                    self.trie[edge] = len(self.token)
                    self.token.append(None)
                node = self.trie[edge]
            self.token[node] = rank
        self.inner = {edge >> 8 for edge in self.trie}
        self.restart()

    def restart(self) -> None:
        """Forget all states but the first: one hypothesis, nothing read."""
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}  # 256 * state + byte
        self.number(((0, None, ()),))

    def number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def merged(self, text: bytes, below: int | None = None) -> list[int]:
        """Merge the pair of lowest rank, again and again, as long as it is ``below`` a rank; for short strings."""
        parts = [text[k : k + 1] for k in range(len(text))]
        none = self.none
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b, none) for a, b in pairwise(parts)]
            least = min(pairs)
            if least >= (none if below is None else below):
                break
            at = pairs.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[x] for x in parts]

    def follows(self, token: int, last: int | None) -> bool:
        """Whether ``token`` may stand behind ``last``."""
        if last is None:
            return True
        pair = last << 32 | token
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) > 4 * MAX_STATES:
                self.fits.clear()
            known = self.fits[pair] = self.apart(last, token)
        return known

    def apart(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before those that made the two tokens.

        Undoes the merges of both sides along the border, the latest first. The
        two parts at the border stood side by side until that merge, so one of a
        lower rank would have joined them. Of equal ranks, the left one is first.
        """
        ranks, strings, halves = self.ranks, self.bytes, self.halves
        until = self.none
        while True:
            joined = ranks.get(strings[left] + strings[right])
            if joined is not None and joined < until:
                return False
            a, b = halves.get(left), halves.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                until, left = left, a[1]
            else:
                until, right = right + 1, b[0]

    def step(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens that have become final.

        A hypothesis is a place in the trie, the last token before it, and the
        tokens that are not final yet. The one at the root has just ended a token.
        """
        grown, whole = [], None
        for node, last, open_ in self.states[number]:
            node = self.trie.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                grown.append((node, last, open_))
            token = self.token[node]
            if token is not None and self.follows(token, last):
                whole = (0, token, (*open_, token))
        if whole:
            grown.append(whole)
        done = 0
        shortest = min(len(x[2]) for x in grown)
        while done < shortest and len({x[2][done] for x in grown}) == 1:
            done += 1
        final = grown[0][2][:done]
        state = tuple(sorted(((node, last, open_[done:]) for node, last, open_ in grown), key=lambda x: x[0]))
        return self.number(state), final

    def encode(self, text: bytes) -> list[int]:
        """Ids of a piece of text that is merged on its own."""
        if text in self.ranks:
            return [self.ranks[text]]
        if len(self.states) > MAX_STATES:
            self.restart()
        number, out, steps = 0, [], self.steps
        for byte in text:
            known = steps.get(number << 8 | byte)
            if known is None:
                known = steps[number << 8 | byte] = self.step(number, byte)
            number, final = known
            if final:
                out += final
        whole = [open_ for node, _, open_ in self.states[number] if node == 0]
        return [*out, *whole[0]]


class ByteBPE:
    """Encodes and decodes whole texts with a file of ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.transducer = Transducer(ranks)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.find = regex.compile(split).findall
        self.units = Units(lambda texts: [np.array(self._encoded(x), "<u4").tobytes() for x in texts])

    def _encoded(self, text: str) -> list[int]:
        return [token for piece in self.find(text) for token in self.transducer.encode(piece.encode())]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        return self.units.encode_batch(texts)

    def decode_stream(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text of ids that arrive in parts; a character cut by a part's end comes with the next part.

        Bytes that are no UTF-8 become replacement characters.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, part)))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=1)
def load(ranks: bytes) -> ByteBPE:
    """A coder for the content of a file with a base64 token and its rank in every line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return ByteBPE({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_decode(docs: DataFrame, ranks: bytes, text: str = "text", part: int = 4096) -> DataFrame:
    """Encode every text and decode its ids again, ``part`` ids at a time.

    Adds the struct column ``bpe`` with ``n_tokens``, ``ids_sha256`` (ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (the decoded
    text's bytes). Null texts count as empty. Other columns are passed on; one
    named ``bpe`` is replaced.
    """

    def code(texts: pa.Array) -> pa.Array:
        coder, out = load(ranks), []
        parts = (part.to_pylist() for _, part in text_slices(pa.record_batch({"text": texts}), "text"))
        for ids in (ids for part in parts for ids in coder.encode_batch(part)):
            numbers = np.frombuffer(ids, "<u4").tolist()
            decoded = sha256()
            for piece in coder.decode_stream(numbers[k : k + part] for k in range(0, len(numbers), part)):
                decoded.update(piece.encode())
            out.append({"n_tokens": len(numbers), "ids_sha256": sha256(ids).hexdigest(), "decoded_sha256": decoded.hexdigest()})
        kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
        return pa.array(out, kind)

    return docs.withColumn("bpe", F.arrow_udf(code, SCHEMA)(docs[text]))
