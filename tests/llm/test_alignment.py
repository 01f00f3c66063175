"""Test token alignment against a byte-by-byte alignment of the reference tokenizers' output."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tests.compare import shared_tables_dir
from tests.llm import published
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    random_words,
    random_mixed_text,
)
from tilestats.llm import alignment, bpe, queries


@pytest.fixture(scope="module")
def both(spark):
    return [
        published.broadcast(spark, name)
        for name in (queries.BYTE_LEVEL_FILE, queries.PIECE_FILE)
    ]


@pytest.fixture(scope="module")
def align(spark):
    """Return a reference aligner that maps a text to ``(a_ids, b_ids, groups, links)``.

    Tokenizer A's token bytes come from the rank file for its vocabulary.
    """
    ranks = bpe.read_ranks(spark, queries.tokenizer_path("byte_bpe_50k.tiktoken"))
    a_bytes = {rank: token for token, rank in ranks.items()}
    sp = published.pieces()

    def get_b_bytes(token_id):
        piece = sp.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def reference_align(text):
        a = published.byte_level().encode(f" {text}", add_special_tokens=False).ids
        b = sp.encode(text or "")
        sides = [a_bytes[token_id] for token_id in a], [
            get_b_bytes(token_id) for token_id in b
        ]
        if not text or any(b"".join(side) != f" {text}".encode() for side in sides):
            return [], [], [], []
        a_indices, b_indices = (
            [index for index, token in enumerate(side) for _ in token] for side in sides
        )
        a_ends, b_ends = (set(accumulate(map(len, side))) for side in sides)
        bounds = [
            (0, 0),
            *(
                (a_indices[end - 1] + 1, b_indices[end - 1] + 1)
                for end in sorted(a_ends & b_ends)
            ),
        ]
        return (
            a,
            b,
            [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(bounds, bounds[1:])],
            sorted(set(zip(a_indices, b_indices))),
        )

    return reference_align


def id_pairs(aligned):
    a_ids, b_ids, _, links = aligned
    return [(a_ids[i], b_ids[j]) for i, j in links]


def reference_link_counts(alignments):
    counts = Counter(pair for aligned in alignments for pair in set(id_pairs(aligned)))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return counts, {
        pair for pair, count in counts.items() if count == max_counts[pair[0]]
    }


def reference_link_scores(aligned, counts, best_pairs):
    pairs = id_pairs(aligned)
    return (
        len(pairs),
        sum(pair in best_pairs for pair in pairs),
        sum(counts[pair] for pair in pairs),
    )


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(34)
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        " ",
        *(random_mixed_text(rng, rng.randrange(25)) for _ in range(500)),
    ]
    return [*enumerate(texts), (7, texts[7]), (None, "no id"), (None, None)]


def test_groups_and_links_match_reference(spark, both, align, rows):
    columns = ["a_ids", "b_ids", "groups", "links", "groups_text"]
    actual = alignment.align_tokens(
        create_documents_df(spark, rows), *both, columns
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, text, *align(text), format_groups(align(text)[2]))
        for doc_id, text in rows
    )
    assert any(len(a) > 1 and len(b) > 1 for row in actual for a, b in row.groups)
    assert all(
        bool(row.groups) == bool(row.text and "▁" not in row.text) for row in actual
    )


def test_group_ends_match_token_boundaries_and_links_cover_all_bytes(spark, both, rows):
    a_bytes, b_bytes = (tokenizer.load().token_bytes.to_pylist() for tokenizer in both)
    columns = ["a_ids", "b_ids", "groups", "group_ends", "links", "link_bytes"]
    for row in alignment.align_tokens(
        create_documents_df(spark, rows), *both, columns
    ).collect():
        bounds, prefixed_bytes = [
            0,
            *(end + 1 for end in row.group_ends),
        ], f" {row.text}".encode()
        group_bytes = [
            b"".join(b_bytes[token_id] for token_id in group.b_ids)
            for group in row.groups
        ]
        assert [
            prefixed_bytes[start:end] for start, end in zip(bounds, bounds[1:])
        ] == group_bytes

        sides = (a_bytes, row.a_ids), (b_bytes, row.b_ids)
        a_indices, b_indices = (
            [i for i, token_id in enumerate(ids) for _ in vocab[token_id]]
            for vocab, ids in sides
        )
        assert dict(zip(row.links, row.link_bytes, strict=True)) == Counter(
            zip(a_indices, b_indices)
        )


@pytest.mark.parametrize("limit", [alignment.BROADCAST_PAIRS, 0])
def test_scores_links_with_counts_from_another_corpus(
    spark, monkeypatch, both, align, rows, limit
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", limit)
    counts, best_pairs = reference_link_counts(align(text) for _, text in rows[::2])
    counts_df = alignment.count_links(
        alignment.align_tokens(
            create_documents_df(spark, rows[::2]), *both, ["id_pairs"]
        )
    )
    assert to_multiset(counts_df.collect()) == to_multiset(
        (*pair, count, pair in best_pairs) for pair, count in counts.items()
    )
    assert len({a_id for a_id, _ in best_pairs}) < len(best_pairs) < len(counts)

    aligned_df = alignment.align_tokens(
        create_documents_df(spark, rows), *both, ["n_links", "id_pairs"]
    )
    scored_df = alignment.score_links(aligned_df, counts_df)
    assert to_multiset(scored_df.collect()) == to_multiset(
        (doc_id, text, *reference_link_scores(align(text), counts, best_pairs))
        for doc_id, text in rows
    )


def test_long_text_is_fully_aligned_and_counted_once(spark, both, align):
    text = random_words(random.Random(35), 120_000)
    docs, (a, b, groups, links) = create_documents_df(spark, [(1, text)]), align(text)
    aligned_df = alignment.align_tokens(
        docs, *both, ["n_a", "n_b", "groups_text", "id_pairs"]
    )
    stored_df = alignment.store_alignments(aligned_df)
    scored_df = alignment.score_links(stored_df, alignment.count_links(stored_df))
    assert scored_df.drop("text").collect() == [
        (1, len(a), len(b), format_groups(groups), len(links), len(links))
    ]


def test_token_alignments_query_matches_reference(spark, align):
    rows = (
        pq.read_table(f"{shared_tables_dir('sf0.001')}/documents.parquet")
        .to_pandas()
        .iloc[:, :2]
        .values.tolist()
    )
    alignments = {doc_id: align(text) for doc_id, text in rows}
    link_stats = reference_link_counts(alignments.values())
    expected = (
        (
            doc_id,
            *map(len, aligned[:3]),
            *reference_link_scores(aligned, *link_stats),
            hashlib.sha256(format_groups(aligned[2]).encode()).hexdigest(),
        )
        for doc_id, aligned in alignments.items()
    )
    actual_df = queries.token_alignments(spark, shared_tables_dir("sf0.001"))
    assert to_multiset(actual_df.collect()) == to_multiset(expected)
    assert not any(
        "documents.parquet" in file for file in actual_df.inputFiles()
    ), "scoring reads no text again"


def test_text_without_tokens_has_zero_counts_and_empty_digest(spark, tmp_path):
    create_documents_df(spark, [(1, None), (2, ""), (3, "a▁b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.token_alignments(spark, str(tmp_path)).collect()) == [
        (k, *[0] * 6, "") for k in (1, 2, 3)
    ]
