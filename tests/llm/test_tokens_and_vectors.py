"""Tokens and vectors, compared with the tokenizer libraries and plain Python on rows made up for these tests."""

import base64
import json
import math
import os
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from sylvan.llm.byte_bpe import SPLIT, encode_decode, load
from sylvan.llm.packing import pack_documents, pack_lengths
from sylvan.llm.token_counts import count_tokens, learn_unigram, sentencepiece_vocabulary
from sylvan.llm.token_files import FrameReader, FrameWriter, read_token_files, write_token_files
from sylvan.llm.top_k import SortedLists, top_k
from sylvan.llm.units import _ascii_encoder, tokenizer_units


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def texts():
    draw = Random(1)
    parts = ["a", "b", " ", " ", "  ", "\n", "\t", " \n", "é", "ß", "日本", "😀", "'s", "'ll", "0", "12", "!", "--", "́", "Σ", "<|endoftext|>", "\x00", "\x85", "the", "Word"]
    odd = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(400)]
    return [*odd, "", "a" * 3000, " " * 500, "ab" * 2000, "x y " * 4000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, 1) for k, text in enumerate([None, *texts])]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def test_bpe_equals_the_library_and_decodes_again(spark, docs, texts):
    import tiktoken

    raw = open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r.bpe for r in encode_decode(docs, raw, part=7).collect()}
    for k, text in enumerate(["", *texts]):
        ids = library.encode_ordinary(text)
        assert tuple(found[k]) == (len(ids), sha256(as_bytes(ids)).hexdigest(), sha256(text.encode()).hexdigest())


def test_bpe_on_a_tiny_vocabulary_with_ties():
    tokens = [*(bytes([b]) for b in range(256)), b"aa", b"ab", b"aab", b"aaa", b"ba", b"bab"]
    coder = load(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    draw = Random(4)
    for _ in range(2000):
        text = bytes(draw.choices(b"ab", k=draw.randint(1, 12)))
        if text not in tokens:
            assert coder.transducer.encode(text) == coder.transducer.merged(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stretches_give_the_ids_of_whole_texts(texts, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    whole = [as_bytes(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert tokenizer_units(open(tokenizer_file(name)).read()).encode_batch(texts) == whole


def test_plain_words_with_marked_ends_take_the_quick_encoder():
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, definition = Tokenizer.from_file(path), json.load(open(path))
    tokenizer.encode_special_tokens = True
    draw = Random(9)
    parts = [token.removesuffix("</w>") for token in definition["model"]["vocab"] if token.isascii()]
    odd = ["", " ", "\n", "Don't", "we'LL'd", "a1b22", "--x\ny.", "<|endoftext|>", " <|startoftext|> I", "a" * 3000]
    texts = [*odd, *("".join(draw.choices([*parts, " ", "'", "\n"], k=draw.randint(1, 5))) for _ in range(20_000))]
    quick = _ascii_encoder(definition)
    assert quick(texts) == [as_bytes(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    # others keep to the library that defines them
    assert _ascii_encoder(json.load(open(tokenizer_file("byte_bpe_50k.json")))) is None
    assert _ascii_encoder(definition | {"normalizer": None}) is None


def test_packed_sequences_hold_every_token_once(docs, texts):
    definition = open(tokenizer_file("byte_bpe_50k.json")).read()
    ids = [x + as_bytes([2]) for x in tokenizer_units(definition).encode_batch(["", *texts])]
    rows = pack_documents(docs, definition, end=2, size=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, own in enumerate(ids):
        parts = sorted(pieces[k], key=lambda r: r.piece)
        assert [r.start for r in parts] == [sum(x.length for x in parts[:i]) for i in range(len(parts))]
        assert all(crc32(own[4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32 for r in parts)
        assert sum(r.length for r in parts) == len(own) // 4 and {r.length for r in parts[1:]} <= {64}
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.01 * sum(map(len, ids)) / 4 / 64 + 2


def test_local_search_improves_on_best_fit():
    draw = Random(0)
    lengths = [draw.randint(330, 349) for _ in range(999)]  # three fit, if chosen well
    bins = pack_lengths(lengths, 1024)
    assert sorted(k for members in bins for k in members) == list(range(999))
    assert all(sum(lengths[k] for k in members) <= 1024 for members in bins)
    assert len(bins) <= 340
    assert pack_lengths([], 10) == []


def test_token_files_round_trip(spark, docs, texts, scratch):
    definition = open(tokenizer_file("word_bpe_49k.json")).read()
    index = write_token_files(docs, f"file://{scratch}/ids", definition, end=2)
    found = {r.doc_id: r for r in read_token_files(index, f"file://{scratch}/ids").collect()}
    start = 0
    for k, ids in enumerate(tokenizer_units(definition).encode_batch(["", *texts])):
        ids += as_bytes([2])
        assert (found[k].start, found[k].n_tokens, bytes(found[k].ids), found[k].ids_crc32) == (start, len(ids) // 4, ids, crc32(ids))
        start += len(ids) // 4


def test_damaged_frames_are_noticed():
    import pyarrow as pa

    out = pa.BufferOutputStream()
    writer = FrameWriter(out)
    parts = [Random(k).randbytes(4 * 50_000) for k in range(5)]
    for part in parts:
        writer.write(part)
    writer.finish()
    data = out.getvalue().to_pybytes()
    assert FrameReader(pa.BufferReader(data)).read(len(parts[0]), 2 * len(parts[0])) == parts[1] + parts[2]
    broken = bytearray(data)
    broken[1000] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        FrameReader(pa.BufferReader(bytes(broken))).read(0, 10)


def test_top_k_matches_all_products(spark):
    draw = np.random.default_rng(7)
    vectors = np.round(draw.normal(size=(900, 6)), 1)  # coarse, so that scores tie
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(1000, None, ""), (1100, [], ""), (1200, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (1300, [float("nan")] * 6, ""), (1400, [float("inf")] * 6, ""), (1500, [1.0, 2.0], ""), (None, [1.0] * 6, "")]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>, score string")
    found = {}
    for r in top_k(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    scaled = np.floor(1024 * vectors).astype(int)
    assert sorted(found) == list(range(0, 900, 100))
    for query, got in found.items():
        scores = scaled @ scaled[query]
        best = [k for k in np.lexsort((np.arange(900), -scores)) if k != query][:10]
        assert sorted(got) == [(n + 1, k, scores[k]) for n, k in enumerate(best)]


def test_reading_stops_early_when_few_vectors_stand_out():
    ids = np.arange(5000)
    matrix = np.ones((5000, 3), np.int64)
    matrix[:20] = 1000 + np.arange(20)[:, None]
    found, scores = SortedLists(ids, matrix).best(np.array([1, 2, 1]), 5, without=-1)
    assert found.tolist() == [19, 18, 17, 16, 15] and scores[0] == 4 * 1019


def test_lists_are_read_once_for_all_queries(monkeypatch):
    draw = np.random.default_rng(3)
    matrix = draw.integers(-3, 4, (900, 5)) * 2**20  # coarse, so that scores tie
    queries = np.vstack([matrix[:40], np.zeros((1, 5), np.int64)])
    lists, read = SortedLists(np.arange(900), matrix), []
    known = SortedLists.read
    monkeypatch.setattr(SortedLists, "read", lambda self, depth, most: read.append((depth, most)) or known(self, depth, most))
    for k, (query, (ids, scores)) in enumerate(zip(queries, lists.best_of_each(queries, 10, np.arange(41)), strict=True)):
        products = matrix @ query
        best = [x for x in np.lexsort((np.arange(900), -products)) if x != k][:10]
        assert ids.tolist() == best and scores.tolist() == products[best].tolist()
    assert len(read) == len(set(read)) > 0


ODD_TEXTS = ["", "  ", "▁", "▁▁ab ▁b", "<0x41> <unk>", "a\x1cb\u00a0c\u2003d\x85e", "日本語 🙂🙂 é", "ab" * 3000, "the\nthe\tthe"]


@pytest.mark.parametrize("small", [True, False])
def test_token_counts_equal_those_of_the_tokenizer_library(spark, texts, small):
    pieces = ("▁", "a", "b", "▁a", "ab", "▁ab", "aba", "é", "the", "▁the", "!")
    pieces = pieces if small else sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    rows = [None, *ODD_TEXTS, *texts[:300]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    model = learn_unigram(docs, pieces)
    library = Tokenizer.from_str(model)
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, model).collect()}
    for k, text in enumerate(rows):
        assert found[k] == len(library.encode(text or "", add_special_tokens=False).ids), text


def test_unigram_scores_follow_the_use_of_pieces(spark):
    docs = spark.createDataFrame([("ab ab ab c",), ("ab c",), (None,)], "text string")
    scores = dict(json.loads(learn_unigram(docs, ("▁ab", "▁", "c", "zz")))["model"]["vocab"])
    # the cuts hold four times the first piece and twice each of the next two
    assert [round(scores[p], 9) for p in ("▁ab", "▁", "c", "zz")] == [round(math.log((n + 0.5) / 11), 9) for n in (4, 2, 2, 0)]


def test_empty_tables(spark, docs, scratch):
    none, definition = docs.limit(0), open(tokenizer_file("byte_bpe_50k.json")).read()
    assert pack_documents(none, definition, 2).count() == 0
    assert write_token_files(none, f"file://{scratch}/none", definition, 2).count() == 0
    assert count_tokens(none, learn_unigram(none, ("a",))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(vectors, vectors).count() == 0
