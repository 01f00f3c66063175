"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

from tests.rows import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00 \x7f",
    "?!",
    "Ünï ÇODE 区分 😀",
    "a b c",
    "MiXed\fcase\vText",
]

# Tokenizer edge cases: contractions, whitespace runs, multi-byte characters and special tokens.
_SNIPPETS = [
    *"the The ing a s t re 7 42 é è à ß ñ 区 。 😀 ² ' 's 'll . , ! -- _ ( ) ://".split(),
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u2028\u3000\u200b\u0301\ufffd",
    *[
        " ",
        " ",
        " ",
        "  ",
        "    ",
        "\n\n",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "\u2581",
    ],
]


def random_mixed_text(rng: random.Random, num_snippets: int) -> str:
    return "".join(rng.choices(_SNIPPETS, k=num_snippets))


def random_words(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison, supporting nulls, lists and duplicates."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, rows))
