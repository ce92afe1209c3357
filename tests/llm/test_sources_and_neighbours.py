"""Alignment of tokenizers, source divergence and neighbour search against plain versions, on rows made up for these tests."""

import os
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from sylvan.llm.alignment import Tokenizers, align, align_tokenizers
from sylvan.llm.divergence import source_divergence
from sylvan.llm.neighbours import nearest

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenizer_file(name):
    return open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read()


@pytest.fixture(scope="module")
def texts():
    draw = Random(3)
    parts = ["a", "the", "Word", "over", " ", " ", " ", "  ", "\n", "\t", "é", "ß", "日本", "😀", "'s", "12", "!", "▁", "<s>", "<0x41>", "<|endoftext|>", "\x00", "\x85", "ﬁ"]
    odd = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(300)]
    return [None, "", " ", "▁", *odd, odd[0], "x" * 3000, "one more word " * 4000]


# --- tokenizers -------------------------------------------------------------


def plain_alignment(texts):
    """Every overlap by comparing all token ranges of a text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    both = Tokenizers(tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))

    def spans(ids, of):
        ends = np.cumsum([len(of[k]) for k in ids]).tolist()
        return list(zip(ids, [0, *ends], ends, strict=False))

    out, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        plain = (" " + (text or "")).encode()
        if not text or any(b"".join(of[k] for k in ids) != plain for ids, of in ((ids_a, both.bytes_a), (ids_b, both.bytes_b))):
            out.append(([], [], [], ""))
            continue
        spans_a, spans_b = spans(ids_a, both.bytes_a), spans(ids_b, both.bytes_b)
        links, at = [], 0
        for x, first, last in spans_a:
            while spans_b[at][2] <= first:
                at += 1
            k = at
            while k < len(spans_b) and spans_b[k][1] < last:
                links.append((x, spans_b[k][0]))
                k += 1
        common = {x[2] for x in spans_a} & {x[2] for x in spans_b}
        groups = [[[], []]]
        for end in sorted({x[2] for x in spans_a} | {x[2] for x in spans_b}):
            for side, found in enumerate((spans_a, spans_b)):
                groups[-1][side] += by_end(found).get(end, [])
            if end in common:
                groups.append([[], []])
        out.append((ids_a, ids_b, links, ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups[:-1])))
        counts.update(links)
    return out, counts


_ends = {}


def by_end(spans):
    if id(spans) not in _ends:
        _ends.clear() if len(_ends) > 1 else None
        _ends[id(spans)] = (spans, {last: [k] for k, _, last in spans})
    return _ends[id(spans)][1]


def test_alignment_equals_the_plain_one(spark, texts):
    wanted, counts = plain_alignment(texts)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, slice int").repartition(3)
    rows = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    assert sum(len(x[0]) > 0 for x in wanted) > 150
    for row in rows:
        a, b, links, groups = wanted[row.doc_id]
        assert row.groups == groups
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(links))
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_the_merge_give_the_whole_alignment(piece):
    draw = np.random.default_rng(piece)
    for _ in range(60):
        end = int(draw.integers(1, 40))
        a, b = (np.unique(np.r_[draw.integers(1, end + 1, draw.integers(0, 30)), end]) for _ in range(2))
        first_a, first_b = np.r_[0, a[:-1]], np.r_[0, b[:-1]]
        links = {(i, j) for i in range(len(a)) for j in range(len(b)) if max(first_a[i], first_b[j]) < min(a[i], b[j])}
        link_a, link_b, last_a, last_b = align(a, b, piece)
        assert len(link_a) == len(links)
        assert set(zip(link_a.tolist(), link_b.tolist(), strict=True)) == links
        assert a[last_a].tolist() == b[last_b].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")).count() == 0


# --- sources ----------------------------------------------------------------


def plain_divergence(docs, min_docs, top):
    n, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        words = [w.translate(FOLD) for w in TERM.findall(text)]
        groups[lang].add(source)
        n[lang, source].update(words)
        held[lang].update(set(words))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, d in held[lang].items() if d >= min_docs]
        total = {t: sum(n[lang, s][t] for s in sources) for t in kept}

        def share(count, kept=kept):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (size + 2 * len(kept)) for t in kept}

        p = {s: share(n[lang, s]) for s in sources}
        q = share(total)
        apart = lambda x, y: (x - y) ** 2 // (x + y)
        for s in sources:
            pairs = sorted((-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-apart(p[s][t], q[t]), t.encode()) for t in kept if n[lang, s][t] and p[s][t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def sourced():
    draw = Random(8)
    words = ["Tree", "tree", "LEAF", "été", "ÉTÉ", "日本", "a_b", "x1y", "root,", "é è", *(f"w{chr(97 + k)}" for k in range(26)), *(f"{chr(97 + k)}z" for k in range(26))]
    rows = []
    for _ in range(700):
        lang, source = draw.choice(["en", "en", "de", None, ""]), draw.choice(["s1", "s1", "s1", "s2", "s3", "é", None])
        rows.append((" ".join(draw.choices(words, k=draw.randint(0, 60))), lang, source))
    return [*rows, *rows[:20], (None, "en", "only null"), ("12 34", "en", "no words"), ("rare words", "xx", "alone"), ("rare", "xx", "other"), ("tree " * 300_000, "de", "s2")]


def test_divergence_equals_the_plain_one(spark, sourced, monkeypatch):
    docs = spark.createDataFrame(sourced, "text string, lang string, source string").selectExpr("*", "1 as n", "'x' as term").repartition(3)
    found = [tuple(r) for r in source_divergence(docs).collect()]
    wanted = plain_divergence(sourced, 10, 10)
    assert len(found) == len(set(found)) == len(wanted)
    assert set(found) == wanted


def test_divergence_in_small_blocks(sourced, monkeypatch):
    """Blocks of few terms and tiles of few columns give the same sums."""
    from sylvan.llm import divergence

    draw = np.random.default_rng(1)
    levels = [np.unique(draw.geometric(0.3, 500), return_inverse=True) for _ in range(9)]
    starts = np.cumsum([0, *[len(level) for level, _ in levels]])
    prices = draw.integers(1, 10**9, starts[-1])
    places = np.column_stack([start + place for (_, place), start in zip(levels, starts, strict=False)])
    shares = prices[places]
    wanted = [[((x - y) ** 2 // (x + y)).sum() for y in shares.T] for x in shares.T]
    for columns in (1, 20, 1000):
        monkeypatch.setattr(divergence, "COLUMNS", columns)
        assert divergence._products(places, prices, starts).tolist() == np.array(wanted).tolist()


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


# --- neighbours -------------------------------------------------------------


def exact_neighbours(ids, matrix, query, own, k):
    scores = (matrix * query).sum(axis=1)
    order = [r for r in np.lexsort((ids, -scores)) if ids[r] != own][:k]
    return ids[order].tolist(), scores[order]


@pytest.mark.parametrize("kind", ["directions", "lengths", "clusters"])
def test_neighbours_are_found(spark, kind):
    draw = np.random.default_rng(5)
    matrix = draw.standard_normal((3000, 24))
    if kind == "clusters":
        matrix = matrix[:40].repeat(75, axis=0) + 0.2 * matrix
    if kind != "lengths":
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = np.arange(3000)
    rows = spark.createDataFrame([(int(k), v.tolist()) for k, v in zip(ids, matrix, strict=True)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest(rows, rows.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert len(found) == 150
    hits = 0
    for query, best in found.items():
        wanted, _ = exact_neighbours(ids, matrix, matrix[query], query, 10)
        hits += len(set(wanted) & {x for x, _ in best})
        assert len(best) == 10
        assert all(score == pytest.approx(matrix[x] @ matrix[query]) for x, score in best)
    assert hits / 1500 >= 0.93


def test_neighbours_of_odd_vectors(spark):
    """Many equal vectors, repeated ids and vectors that take no part."""
    nan, same = float("nan"), [1.0, 0.0]
    rows = [(k, same, 7) for k in range(500)] + [(500, [0.0, 0.0], 1), (501, None, 1), (502, [1.0, None], 1), (503, [nan, 1.0], 1), (504, [], 1), (505, [2.0, 0.0], 1), (505, [0.5, 0.0], 1), (None, same, 1), (506, [1.0, 0.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = nearest(table, table.where("vec_id >= 499 or vec_id = 3"), k=4).orderBy("query_id", "rank").collect()
    best = defaultdict(list)
    for r in found:
        best[r.query_id].append((r.rank, r.vec_id, r.score))
    assert best == {
        3: [(1, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0), (4, 4, 1.0)],
        499: [(1, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0)],
        505: [(1, 0, 0.5), (2, 1, 0.5), (3, 2, 0.5), (4, 3, 0.5)],
    }
    assert nearest(table.limit(0), table.limit(0)).count() == 0
