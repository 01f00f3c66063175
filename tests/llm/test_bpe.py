"""Test BPE encoding against tiktoken, and decoding with round-trip checks."""

import random

import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.rows import create_df
from tilestats.llm import bpe
from tilestats.llm.queries import load_production_ranks

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def assert_encodes_like_tiktoken(spark, ranks, texts):
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    result = sorted(
        bpe.decode(
            bpe.encode(create_documents_df(spark, list(enumerate(texts))), ranks), ranks
        ).collect()
    )
    assert [row.token_ids for row in result] == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in result] == [(text or "").encode() for text in texts]


def test_multilingual_vocabulary_matches_tiktoken(spark):
    rng = random.Random(9)
    snippets = [*"abc deé \n\t\r\x1c\x85　٣½12.,!区я😀́", "'s", "'LL", "  ", " the"]
    texts = ["".join(rng.choices(snippets, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        "".join(rng.choices("etaoin", k=size)) for size in (*range(1, 140), 20_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 30_001,
        " " * 500 + "x",
        "many words " * 250_000,
    ]
    assert_encodes_like_tiktoken(spark, load_production_ranks(spark), texts)


def test_merge_ties_and_out_of_order_ranks_match_tiktoken(spark):
    rng = random.Random(10)
    tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randrange(2, 7))) for _ in range(60)}
    )
    ranks = BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 999), len(tokens))))
    assert_encodes_like_tiktoken(
        spark, ranks, ["".join(rng.choices("aab", k=size)) for size in range(300)]
    )


def test_pretokenizer_character_classes_match_tiktoken(spark):
    # Each token spans a letter, digit or punctuation mark and the next byte, revealing any pre-tokenizer split there.
    tokens = [
        first + bytes([second]) for first in (b"a", b"1", b"!") for second in range(256)
    ]
    planes = (
        range(0xD800),
        range(0xE000, 0x10000),
        *(range(plane << 16, plane + 1 << 16) for plane in (1, 2, 3)),
    )
    texts = [
        "\n".join(first + chr(code) for code in code_points)
        for first in "a1!"
        for code_points in planes
    ]
    assert_encodes_like_tiktoken(
        spark,
        BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)},
        texts,
    )


def test_unknown_ids_decode_to_null(spark):
    cases = [[104, 105], [], None, [1, 256], [-1], [9999], [None], [195]]
    ids_df = create_df(spark, [(ids,) for ids in cases], "token_ids ARRAY<INT>")
    assert [row.decoded for row in bpe.decode(ids_df, BYTE_RANKS).collect()] == [
        b"hi",
        b"",
        *[None] * 5,
        b"\xc3",
    ]


@pytest.mark.parametrize(
    ("ranks", "pattern"),
    [
        ({b"a": 0}, "."),
        (BYTE_RANKS | {b"ab": 3}, "."),
        (BYTE_RANKS, "(.)"),
        (BYTE_RANKS, "a*"),
    ],
)
def test_rejects_invalid_vocabularies_and_patterns(spark, ranks, pattern):
    with pytest.raises(ValueError):
        bpe.encode(create_documents_df(spark, []), ranks, pattern)
