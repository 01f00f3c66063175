"""Tests that word-by-word encoding matches the tokenizer libraries' full-text encoding."""

import json
import random
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm import published
from tests.llm.corpus import EDGE_CASE_TEXTS, random_mixed_text
from tilestats.llm import queries, tokenizing


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.load().encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(30)
    return [
        *EDGE_CASE_TEXTS,
        "ends in spaces  ",
        "and goes on",
        *(random_mixed_text(rng, rng.randrange(30)) for _ in range(4000)),
    ]


@pytest.mark.parametrize("match_special", [False, True])
def test_byte_level_ids_match_full_text_encoding(spark, texts, match_special):
    reference_tokenizer = published.byte_level(match_special)
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        encode_to_lists(
            published.broadcast(spark, queries.BYTE_LEVEL_FILE, match_special), texts
        )
        == expected
    )
    assert any(50256 in ids for ids in expected) == match_special


def test_sentencepiece_ids_match_full_text_encoding(spark, texts):
    expected = published.pieces().encode([text or "" for text in texts])
    assert (
        encode_to_lists(published.broadcast(spark, queries.PIECE_FILE), texts)
        == expected
    )


def test_cache_eviction_does_not_change_token_ids(spark, texts, monkeypatch):
    tokenizer = published.broadcast(spark, queries.BYTE_LEVEL_FILE)
    expected = encode_to_lists(tokenizer, texts)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 100_000)
    assert [
        ids
        for start in range(0, len(texts), 50)
        for ids in encode_to_lists(tokenizer, texts[start : start + 50])
    ] == expected
    assert encode_to_lists(tokenizer, []) == [] and encode_to_lists(
        tokenizer, [None, ""]
    ) == [[], []]


def test_rejects_tokenizer_with_normalizer(spark, tmp_path):
    lowercase_config = json.loads(published.byte_level().to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="change no text"):
        tokenizing.read_tokenizer(spark, str(tmp_path / "lower.json")).load()


def test_tokenizer_unpickles_without_tilestats_installed():
    script = "import pickle, sys; sys.modules['tilestats'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(tokenizing.Tokenizer),
        check=True,
    )
