"""Token counts under a unigram model, without writing the tokens out.

The best cut of a word is found by the usual forward pass: for each place, the
best score of the text before it. Words with the same beginning share the
passes of that beginning: distinct words are visited in the order of a trie,
and each of its places is scored once.

The pieces come from an existing vocabulary; their scores are learnt from the
corpus. The model is the JSON text of an ordinary tokenizer file, whose own
library gives the same counts.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import inf, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose counts are kept at a time.
MAX_WORDS = 400_000
#: Marks the start of a word in the vocabulary.
START = "▁"
UNKNOWN = "<unk>"
BYTES = tuple(f"<0x{k:02X}>" for k in range(256))
#: How much worse than the worst piece a character without one is. The tokenizer library fixes this value.
PENALTY = 10.0


class UnigramCounter:
    """Finds the best-scored cut of words. A character that no piece has is written as bytes."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.scores = dict(vocabulary)
        self.unknown = min(self.scores.values(), default=0.0) - PENALTY
        # all ends of pieces, so that a search to the left stops where no piece can follow
        self.ends = {piece[k:]: -inf for piece in self.scores for k in range(1, len(piece))} | self.scores
        self.known: dict[str, int] = {}

    def passes(self, words: set[str]) -> Iterator[tuple[str, str, list[int], list[int]]]:
        """Each word, its marked form, and for every place in that the tokens before it and the start of the last one."""
        find, unknown = self.ends.get, self.unknown
        last, best, tokens, starts = "", [0.0], [0], [0]
        for marked, word in sorted((word if word.startswith(START) else START + word, word) for word in words):
            shared, most = 0, min(len(marked), len(last))
            while shared < most and marked[shared] == last[shared]:
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                top, start = -inf, -1
                for first in range(end - 1, -1, -1):
                    score = find(marked[first:end])
                    if score is None:
                        break
                    score += best[first]
                    if score >= top:  # of equal cuts, the one with the longest last piece
                        top, start = score, first
                n = 1
                if best[end - 1] + unknown > top:
                    top, start, n = best[end - 1] + unknown, end - 1, len(marked[end - 1].encode("utf-8", "surrogatepass"))
                best.append(top)
                starts.append(start)
                tokens.append(tokens[start] + n)
            last = marked
            yield word, marked, tokens, starts

    def count_batch(self, texts: list[str]) -> list[int]:
        """Tokens of each text: the sum over its words."""
        out: list[int] = []
        for first in range(0, len(texts), 256):
            words = [text.split() for text in texts[first : first + 256]]
            if len(self.known) > MAX_WORDS:
                self.known = {}
            new = {word for part in words for word in part if word not in self.known}
            self.known |= {word: tokens[-1] for word, _, tokens, _ in self.passes(new)}
            out += [sum(map(self.known.__getitem__, part)) for part in words]
        return out

    def count_pieces(self, words: dict[str, int]) -> Counter[str]:
        """How often each piece occurs in the best cuts of words that occur so often."""
        used: Counter[str] = Counter()
        for word, marked, _, starts in self.passes(set(words)):
            end = len(marked)
            while end:
                used[marked[starts[end] : end]] += words[word]
                end = starts[end]
        return used


def sentencepiece_vocabulary(model_file: str) -> tuple[str, ...]:
    """The ordinary pieces of a sentencepiece model, most frequent first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda k: model.is_control(k) or model.is_unknown(k) or model.is_byte(k)
    return tuple(model.id_to_piece(k) for k in range(model.get_piece_size()) if not special(k))


def _word_counts(batches):
    counts: Counter[str] = Counter()

    def rows():
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update((text.as_py() or "").split())
            if len(counts) > MAX_WORDS:
                yield rows()
                counts = Counter()
    yield rows()


def learn_unigram(docs: DataFrame, pieces: tuple[str, ...], text: str = "text") -> str:
    """Score ``pieces``, given most frequent first, by their use in all texts; return a tokenizer file's JSON text.

    Every distinct word is cut once, under scores that fall with a piece's rank.
    A piece's new score is the logarithm of its share among the pieces of those
    cuts, each word counted as often as it occurs. Pieces without use count as
    half a one. One count for each used piece reaches the driver.
    """
    start = [(piece, -log(rank + 2.7)) for rank, piece in enumerate(pieces)]

    def used(batches):
        counter, total = UnigramCounter(start), Counter()
        for batch in batches:
            total.update(counter.count_pieces(dict(zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True))))
        found = [(piece, n) for piece, n in total.items() if piece in counter.scores]
        yield pa.record_batch([pa.array([p for p, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["piece", "n"])

    words = docs.select(F.col(text).alias("text")).mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = words.mapInArrow(used, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    uses = {row.piece: row.n for row in counts}
    total = log(sum(uses.values()) + len(pieces) / 2 + 1)
    learnt = [(piece, log(uses.get(piece, 0) + 0.5) - total) for piece in pieces]
    return _tokenizer_file(learnt)


def _tokenizer_file(learnt: list[tuple[str, float]]) -> str:
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    least = min((score for _, score in learnt), default=0.0)
    own = {piece for piece, _ in learnt}
    vocabulary = [(piece, least) for piece in (UNKNOWN, *BYTES) if piece not in own] + learnt
    names = [piece for piece, _ in vocabulary]
    tokenizer = Tokenizer(models.Unigram(vocabulary, names.index(UNKNOWN), True))
    # words end at white space and at the four separators that Python's split() takes for it
    spaces = pre_tokenizers.Split(Regex(r"[\s\x{1c}-\x{1f}]+"), "removed")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([spaces, pre_tokenizers.Metaspace(START, "always", False)])
    return tokenizer.to_str()


@lru_cache(maxsize=1)
def _counter(model: str) -> UnigramCounter:
    return UnigramCounter([(piece, score) for piece, score in json.loads(model)["model"]["vocab"]])


def count_tokens(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long), the tokens of every whole text under a model that ``learn_unigram`` made.

    Null texts and texts of white space have none. Other columns are passed on;
    one named ``n_tokens`` is replaced.
    """

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(model).count_batch(texts.fill_null("").to_pylist()), pa.int64())

    return docs.withColumn("n_tokens", F.arrow_udf(count, "long")(docs[text]))
