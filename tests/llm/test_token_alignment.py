"""Token alignment against a version that compares all pairs of tokens of whole texts."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadpulse.llm.merge_path import overlaps
from roadpulse.llm.token_alignment import aligned_blocks, alignment_report

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A_FILE, B_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = [
    "The quick brown fox, unéquivocally, jumps.", "", None, " ", "  two  spaces   and end  ", "tab\tand\nline\n  indented\n",
    "windows\r\nlines {\r\n", "no break   spaces　here", "▁ is a block", "emoji \U0001F600\U0001F600 and 日本語",
    "<s> is <|endoftext|> text", "x" * 3000, "the the the the fox", "The quick brown fox, unéquivocally, jumps.", "a\x00b\x0bc\x0cd", "\n", "½ ﬁ",
]


def _spans(sizes: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends[:-1]], ends))


def _all_pairs(texts: list[str | None]) -> list[tuple]:
    a_model, b_model = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a_model.encode_special_tokens = True

    def b_bytes(i: int) -> bytes:
        return bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()

    rows, links = [], []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False) if text else None
        b = b_model.encode(text) if text else []
        if not text or b"".join(map(b_bytes, b)) != (" " + text).encode():
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        a_spans = _spans([len(t) for t in a.tokens])  # a character stands for a byte
        b_spans = _spans([len(b_bytes(i)) for i in b])
        links.append([(x, y) for x, (s, e) in zip(a.ids, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e])
        written, start = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            written.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= end)
                                    for ids, spans in ((a.ids, a_spans), (b, b_spans))))
            start = end
        rows.append((len(a.ids), len(b), len(written), len(links[-1]), sha256(";".join(written).encode()).hexdigest()))
    counts = Counter(pair for own in links for pair in own)
    best: dict[int, int] = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    return [(*row, sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own)) for row, own in zip(rows, links)]


def test_alignment_equals_comparing_all_tokens(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in alignment_report(docs, A_FILE, B_FILE).collect()}
    for number, expected in enumerate(_all_pairs(TEXTS)):
        assert found[number] == expected, TEXTS[number]


def test_alignment_keeps_repeated_and_null_ids_and_empty_tables(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = alignment_report(docs.selectExpr("*", "1 AS block", "2 AS pair"), A_FILE, B_FILE).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in found) == [(0, 1), (1, 2), (1, 2)]
    assert alignment_report(docs.limit(0), A_FILE, B_FILE).count() == 0


def test_no_aligned_row_grows_with_the_number_of_documents(spark):
    """Rows that held a whole block filled the memory of tasks with many blocks."""
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('some words and number ', id) AS text").coalesce(1)
    rows = aligned_blocks(docs, A_FILE, B_FILE).collect()
    assert sum(r["doc"] is not None for r in rows) == 400
    assert max(len(r["own"] or ()) for r in rows) < 20


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_pieces_of_any_size_find_the_same_overlaps(a, b, steps):
    a, b = (np.array(sorted({*side, 60})) for side in (a, b))
    found = overlaps(a, b, steps)
    starts = [np.concatenate(([0], side[:-1])) for side in (a, b)]
    expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
    assert sorted(zip(found.a.tolist(), found.b.tolist())) == expected
    common = np.intersect1d(a, b)
    assert found.a_group.tolist() == np.searchsorted(common, a).tolist()
    assert found.b_group.tolist() == np.searchsorted(common, b).tolist()


@pytest.mark.parametrize("size", [0, 1])
def test_no_or_one_token(size):
    ends = np.arange(1, size + 1)
    assert overlaps(ends, ends).a.tolist() == [0] * size
