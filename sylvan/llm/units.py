"""Encode texts stretch by stretch, each distinct stretch once.

For tokenizers that never join characters across white space, except for one
space taken into the word behind it, a text can be cut before its single spaces
and each stretch encoded alone. Most stretches occur again and again.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level BPE cuts texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How BPE with marked word ends cuts lower-case texts before merging, and the same for ASCII, with tabs apart.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+|\t")
#: Stretches whose ids are kept at a time, unless a caller has memory for more.
MAX_UNITS = 200_000
#: Stretches encoded as one text.
JOINED = 64
#: Longer stretches are not kept.
MAX_LENGTH = 64
_JOINED = re.compile(r" \s| \Z")


def little_endian(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers; for short lists, faster than numpy."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class _Known(dict):
    """What is kept; ``once`` holds the rest of the texts at hand."""

    def __missing__(self, part: str) -> bytes:
        return self.once[part]


class Units:
    """Remembers the encoded form of recent stretches.

    ``encode`` turns a list of texts into their ids, as bytes that can be joined.
    ``keep`` is the number of stretches remembered.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], keep: int = MAX_UNITS):
        self.encode, self.keep = encode, keep
        self.known = _Known()

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of every text. A text with a space before other white space is encoded whole."""
        out: list[bytes] = []
        for first in range(0, len(texts), 256):
            out += self._encode(texts[first : first + 256])
        return out

    def _encode(self, texts: list[str]) -> list[bytes]:
        # the first stretch has no space before it, so it is encoded with the whole texts
        cut = [None if _JOINED.search(text) else text.split(" ") for text in texts]
        heads = [text if parts is None else parts[0] for text, parts in zip(texts, cut, strict=True)]
        heads = self.encode(heads)
        known = self.known
        known.once = once = {}
        new = list({part for parts in cut if parts for part in parts[1:] if part not in known})
        if len(known) >= self.keep and 2 * len(new) > sum(len(parts) for parts in cut if parts):
            known.clear()  # texts of another kind have come
            new = list({part for parts in cut if parts for part in parts[1:]})
        # the first stretches seen are the frequent ones, so later ones are not kept when it is full
        room = self.keep - len(known)
        for k, (part, ids) in enumerate(zip(new, self.encode([" " + part for part in new]), strict=True)):
            (known if k < room and len(part) <= MAX_LENGTH else once)[part] = ids
        return [head if parts is None else head + b"".join(map(known.__getitem__, parts[1:])) for head, parts in zip(heads, cut, strict=True)]


@lru_cache(maxsize=1)
def tokenizer_units(definition: str, keep: int = MAX_UNITS) -> Units:
    """Stretches encoded by the tokenizers library, from a tokenizer's JSON text.

    Special tokens in a text count as ordinary text. Ids are little-endian unsigned 32-bit integers.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    special = {token["content"]: token["id"] for token in json.loads(definition)["added_tokens"] if not token["normalized"]}
    between, mark = next(iter(special.items()), ("", -1))
    joining = Tokenizer.from_str(definition)

    def encode(texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for first in range(0, len(texts), JOINED):
            some = texts[first : first + JOINED]
            # many short texts cost less as one, with a special token between them that nothing merges with
            whole = between.join(some)
            if between and sum(map(whole.count, special)) == len(some) - 1:
                ids = np.array(joining.encode_batch_fast([whole], add_special_tokens=False)[0].ids, "<u4")
                cuts = np.flatnonzero(ids == mark).tolist()
                data = ids.tobytes()
                out += [data[4 * a : 4 * b] for a, b in zip([0, *[x + 1 for x in cuts]], [*cuts, len(ids)], strict=True)]
            else:
                out += [little_endian(x.ids) for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        return out

    ascii_encode = _ascii_encoder(json.loads(definition))
    if ascii_encode is None:
        return Units(encode, keep)

    def encode_by_kind(texts: list[str]) -> list[bytes]:
        plain = [text.isascii() and text.replace("\n", " ").isprintable() for text in texts]
        quick, others = (iter(f([text for text, x in zip(texts, plain, strict=True) if x == kind])) for f, kind in ((ascii_encode, True), (encode, False)))
        return [next(quick if x else others) for x in plain]

    return Units(encode_by_kind, keep)


def _ascii_encoder(definition: dict) -> Callable[[list[str]], list[bytes]] | None:
    """An encoder of printable ASCII and line breaks for tokenizers that cut lower-case texts into ``WORDS`` and mark their ends; None for others.

    The tiktoken library gives the ids of the tokenizers library in an eighth of the time. It knows no
    word ends, so a line break closes every word; white space is no part of words in these vocabularies.
    """
    model, end = definition["model"], definition["model"].get("end_of_word_suffix")
    steps = [(definition.get(kind) or {}).get(name, []) for kind, name in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
    if not end or [x["type"] for part in steps for x in part] != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or steps[1][0]["pattern"] != {"Regex": WORDS}:
        return None
    merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
    if merged != sorted(merged) or not all(token["special"] for token in definition["added_tokens"]):
        return None  # tiktoken merges in the order of the ids, and only special tokens count as ordinary text
    import tiktoken

    special = {token["content"] for token in definition["added_tokens"]}
    ranks = {
        token.removesuffix(end).encode() + b"\n" * token.endswith(end): k
        for token, k in model["vocab"].items() if token.isascii() and token not in special
    }
    for byte in range(256):  # the library wants all of them
        ranks.setdefault(bytes([byte]), len(model["vocab"]) + byte)
    library, tab = tiktoken.Encoding("word-ends", pat_str=r"\S+\n|\t", mergeable_ranks=ranks, special_tokens={}), ranks[b"\t"]

    def encode(texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for first in range(0, len(texts), 1024):
            words = _ASCII_WORDS.findall("\t".join([*texts[first : first + 1024], ""]).lower())
            ids = np.array(library.encode_ordinary("\n".join(words)), "<u4")
            cuts, data = np.flatnonzero(ids == tab).tolist(), ids.tobytes()
            out += [data[4 * a : 4 * b] for a, b in zip([0, *[x + 1 for x in cuts[:-1]]], cuts, strict=True)]
        return out

    return encode


@lru_cache(maxsize=1)
def byte_level_encoder(definition: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """An encoder for a byte-level BPE tokenizer, and the bytes of every token, from the tokenizer's JSON text.

    Made for vocabularies whose ids rise with the order of the merges. For them the
    tiktoken library gives the ids of the tokenizers library in a ninth of the time.
    Special tokens in a text count as ordinary text.
    """
    import tiktoken

    model = json.loads(definition)
    # printable bytes stand for themselves, the others for the letters from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {token["content"] for token in model["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): k for token, k in model["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, tokens
