import base64
import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crisol.llm import bpe
from crisol.llm.packed import N_CODE_POINTS, Texts
from crisol.llm.pretokenize import find_piece_starts
from crisol.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

tricky_texts = st.lists(
    st.text("'' strevmldSé日7½!😀\n\t\u00a0\u0301\0", max_size=14), max_size=6
)


def tiktoken_encoding():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    return tiktoken_encoding()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(VOCABULARY_FILE)


@settings(deadline=None, max_examples=1500)
@given(tricky_texts)
def test_pretokenization_matches_regex(texts):
    packed = Texts.of(pa.array(texts, pa.string()))
    pieces = Texts(packed.data, np.append(find_piece_starts(packed), len(packed.data)))
    matches = [
        match.encode() for text in texts for match in regex.findall(PATTERN, text)
    ]
    assert pieces.to_arrow().to_pylist() == matches


def test_code_point_classification_matches_tiktoken():
    # In this vocabulary a byte merges with the following suffix unless a piece boundary separates them.
    tokens = [
        bytes([byte]) + suffix
        for suffix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "probe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    chars = [
        chr(code_point)
        for code_point in range(N_CODE_POINTS)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(chars), 2**15):
        text = "".join(f"{c}a\n{c}1\n{c}!\n" for c in chars[start : start + 2**15])
        ids, _ = bpe.Vocabulary(ranks).encode(Texts.of(pa.array([text])))
        assert np.array_equal(
            ids.flatten().to_numpy(), reference.encode_ordinary(text)
        ), hex(start)


def test_ids_offsets_and_round_trip(spark, vocabulary, expected):
    rng = random.Random(3)
    texts = [
        "They'll say it's 3.14,   won't they?\n\n<|endoftext|> ",
        generate_text(rng, 200_000, "es"),
        "".join(rng.choices("abcdefgh", k=20_000)),
        generate_text(rng, 40, "ru"),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "Decoded")
    results = bpe.encode(docs, vocabulary, round_trip=True).collect()

    assert len(results) == len(rows)
    for row in results:
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        lengths = map(len, expected.decode_tokens_bytes(row.ids))
        assert row.offsets == list(accumulate(lengths, initial=0))[:-1]
        assert row["a.b"] == "other"


def test_decodes_stored_ids(spark, vocabulary, expected):
    token_ids = expected.encode_ordinary("héllo wörld")
    rows = [(1, token_ids), (2, None), (3, []), (4, [-1, None, 10**6])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "id int, ids array<int>"), vocabulary
    )
    texts = [bytes(row.decoded).decode() for row in decoded.orderBy("id").collect()]
    assert texts == ["héllo wörld", "", "", "\ufffd" * 3]


def test_full_cache_does_not_affect_encoding(monkeypatch, expected):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 5)
    text = generate_text(random.Random(4), 500)
    ids, _ = bpe.Vocabulary.load(VOCABULARY_FILE).encode(Texts.of(pa.array([text])))
    assert ids.to_pylist() == [expected.encode_ordinary(text)]


def test_empty_table(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
