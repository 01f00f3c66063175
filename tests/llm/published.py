"""Load the pretrained tokenizers in ``$TOKENIZER_DIR`` with their reference libraries."""

import os
from functools import cache

import sentencepiece
import tokenizers

from tilestats.llm import queries
from tilestats.llm.tokenizing import read_tokenizer


@cache
def byte_level(match_special=False):
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_LEVEL_FILE)
    )
    tokenizer.encode_special_tokens = not match_special
    return tokenizer


@cache
def pieces():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_FILE)
    )


def broadcast(spark, name, match_special=False):
    return read_tokenizer(spark, queries.tokenizer_path(name), match_special)
