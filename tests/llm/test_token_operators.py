"""Token counts and alignment.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from venue_analytics.llm import token_alignment, token_counts

SCRAPS = [" ", "  ", "\n", " \n", "\t", " ", "　", "\x85", "a", "word", "word,", "don't", "'s", "12", "é", "ß", "語", "🙂", ".", "<|endoftext|>",
          "՘", "﻿", "\x00", "Straße"]


def odd_texts(seed: int, n: int = 400) -> list[str | None]:
    draw = random.Random(seed)
    made = ["".join(draw.choice(SCRAPS) for _ in range(draw.randint(0, 30))) for _ in range(n)]
    return [None, "", " ", *made, "long words and " * 60_000, "x" * 200_000, *made[:5]]


@pytest.mark.parametrize("remembered", [token_counts.REMEMBERED, 20])
def test_counts_are_the_librarys(spark, monkeypatch, remembered):
    """Also where workers forget words all the time."""
    monkeypatch.setattr(token_counts, "REMEMBERED", remembered)
    texts = odd_texts(1)
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i or None: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    got = token_counts.token_counts(docs, token_counts.read_model()).collect()
    assert len(got) == len(texts) and {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    assert token_counts.token_counts(docs.limit(0), token_counts.read_model()).isEmpty()


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_other_models_encode_whole_texts(spark, name):
    texts = odd_texts(2, 50)[:-6]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model, kind = token_counts.read_model(name), name.rsplit(".")[-1]
    library = token_counts._Library(model, kind)
    assert not library.by_word
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, model, kind=kind).collect()}
    assert got == dict(enumerate(library.counts([t or "" for t in texts])))


def test_frequent_words_come_from_all_documents(spark):
    docs = spark.createDataFrame([(f"x common {i} words", ) for i in range(200)] + [(None,), ("",)], "text string")
    assert "common" in token_counts.frequent_words(docs)


def test_merge_path_pieces_have_equal_work():
    draw = np.random.default_rng(2)
    for _ in range(200):
        a, b = (np.unique(draw.integers(1, 60, draw.integers(1, 40))) for _ in range(2))
        a[-1] = b[-1] = 60
        points = token_alignment.merge_path(a, b, 7)
        assert points[0] == (0, 0) and points[-1] == (len(a), len(b))
        for (i, j), (k, m) in zip(points, points[1:]):
            assert 0 < k - i + m - j <= 8
            if k < len(a) and m < len(b):
                assert a[k - 1:k].tolist() < [b[m]] and b[m - 1:m].tolist() < [a[k]]


def plainly_aligned(texts: list[str | None]) -> list[tuple]:
    """Ends of tokens as Python sets, overlaps as a double loop over tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    tokens, links = [], []
    for text in texts:
        whole, sides = (" " + (text or "")).encode(), [[], []]
        if text:
            encoding = first.encode(" " + text, add_special_tokens=False)
            for i, entry in zip(encoding.ids, encoding.tokens):
                sides[0].append((i, len(entry)))  # one character of an entry is one byte
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                sides[1].append((i, 1 if second.is_byte(i) else len(piece.replace("\u2581", " ").encode())))
            spoken = b"".join(bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                              else second.id_to_piece(i).replace("\u2581", " ").encode() for i, _ in sides[1])
            if spoken != whole:
                sides = [[], []]
        spans = [[(i, end - n, end) for (i, n), end in zip(side, np.cumsum([n for _, n in side]).tolist())] for side in sides]
        tokens.append(spans)
        links.append([(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e])
    count = Counter(link for found in links for link in found)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for (a, b), found in zip(tokens, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(i) for i, _, e in a if low < e <= cut) + "|" + ",".join(str(i) for i, _, e in b if low < e <= cut)
                  for low, cut in zip([0, *cuts], cuts)]
        out.append((len(a), len(b), len(cuts), len(found), sum(count[x] == best[x[1]] for x in found),
                    sum(count[x] for x in found), ";".join(groups)))
    return out


@pytest.mark.parametrize("piece,texts_of_block", [(token_alignment.PIECE, token_alignment.TEXTS), (5, 7)])
def test_alignment_against_all_token_pairs(spark, monkeypatch, piece, texts_of_block):
    """Also with pieces so small that most words are stitched together."""
    monkeypatch.setattr(token_alignment, "PIECE", piece)
    monkeypatch.setattr(token_alignment, "TEXTS", texts_of_block)
    texts = [t for t in odd_texts(3, 150) if t is None or len(t) < 1000] + ["internationalisation of " * 300, "\u2581 mark", "日本語のテキスト"]
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    models = token_counts.read_model("byte_bpe_50k.json"), token_counts.read_model("piece_bpe_32k.model")
    got = token_alignment.align_tokens(docs, *models).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i or None: row for i, row in enumerate(plainly_aligned(texts))}
    assert len(got) == len(texts)
    assert token_alignment.align_tokens(docs.limit(0), *models).isEmpty()
