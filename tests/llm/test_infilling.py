"""Test fill-in-the-middle (FIM) against a string-slicing reference and verify a lossless round trip."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
import regex

from tests.compare import shared_tables_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    random_mixed_text,
)
from tilestats.llm import infilling, queries


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fim_example(
    key, units, seed=1, percent=90, spm_percent=20, markers=infilling.DEFAULT_MARKERS
):
    digest, text, (prefix_marker, suffix_marker, middle_marker) = (
        sha256(f"{seed}:{'' if key is None else key}"),
        "".join(units),
        markers,
    )
    draws = [int(digest[pos : pos + 8], 16) for pos in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in markers)
        or draws[2] % 100 >= percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < spm_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            suffix_marker + suffix + prefix_marker + prefix + middle_marker + middle,
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        prefix_marker + prefix + suffix_marker + suffix + middle_marker + middle,
    )


def collect_fim_examples(spark, rows, **options):
    restored_text = infilling.restore_text(
        markers=options.get("markers", infilling.DEFAULT_MARKERS)
    )
    return (
        infilling.fill_in_middle(create_documents_df(spark, rows), **options)
        .withColumn("text", restored_text)
        .collect()
    )


@pytest.mark.parametrize("stretch", [infilling.STRETCH_UNITS, 3])
@pytest.mark.parametrize("unit", infilling.UNIT_PATTERNS)
def test_fim_examples_match_reference_and_round_trip(spark, monkeypatch, unit, stretch):
    monkeypatch.setattr(infilling, "STRETCH_UNITS", stretch)
    rng = random.Random(33)
    marker_like_texts = ("".join(rng.choices("<>PSM", k=8)) for _ in range(150))
    texts = [
        *EDGE_CASE_TEXTS,
        "a<P>",
        "<S>",
        "<M>b",
        "🇫🇷🇩🇪é\r\n" * 4,
        *marker_like_texts,
    ]
    rows = [
        *enumerate(
            [*texts, *(random_mixed_text(rng, rng.randrange(25)) for _ in range(200))],
            -5,
        ),
        *[(None, "no id")] * 2,
    ]
    split_units = regex.compile(infilling.UNIT_PATTERNS[unit], regex.DOTALL).findall
    actual = collect_fim_examples(spark, rows, unit=unit)
    assert to_multiset(actual) == to_multiset(
        (doc_id, text or "", *reference_fim_example(doc_id, split_units(text or "")))
        for doc_id, text in rows
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_seed_rates_and_markers_are_configurable(spark):
    options = {
        "seed": 7,
        "percent": 50,
        "spm_percent": 100,
        "markers": infilling.Markers("«a»", "«b»", "\x01"),
    }
    rows = [(doc_id, f"<P> is plain text in line {doc_id}") for doc_id in range(40)] + [
        (40, "«b»")
    ]
    expected = (
        (doc_id, text, *reference_fim_example(doc_id, text, **options))
        for doc_id, text in rows
    )
    assert to_multiset(collect_fim_examples(spark, rows, **options)) == to_multiset(
        expected
    )


def test_split_points_can_fall_anywhere_in_long_text(spark):
    rows = [
        (doc_id, random_mixed_text(random.Random(doc_id), 1000) * 1500)
        for doc_id in (1, 2)
    ]
    assert all(len(text) > 2 * infilling.STRETCH_UNITS for _, text in rows)
    assert sorted(collect_fim_examples(spark, rows)) == [
        (doc_id, text, *reference_fim_example(doc_id, text)) for doc_id, text in rows
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic input containing an invalid UTF-8 byte.
    result_df = infilling.fill_in_middle(
        spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    )
    assert result_df.select("n_units", infilling.restore_text()).first() == (3, "a�b")


@pytest.mark.parametrize(
    "markers", [("a", "a", "b"), ("", "a", "b"), ("ab", "bc", "d"), ("aa", "b", "c")]
)
def test_ambiguous_markers_are_rejected(spark, markers):
    with pytest.raises(ValueError, match="Markers"):
        infilling.fill_in_middle(
            create_documents_df(spark, []), markers=infilling.Markers(*markers)
        )


def test_infill_examples_query_matches_reference_without_shuffle(spark):
    rows = (
        pq.read_table(f"{shared_tables_dir('sf0.001')}/documents.parquet")
        .to_pandas()
        .iloc[:, :2]
        .values.tolist()
    )
    result_df = queries.infill_examples(spark, shared_tables_dir("sf0.001"))
    expected = (
        (doc_id, text, *reference_fim_example(doc_id, text)) for doc_id, text in rows
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (doc_id, *fields, sha256(output), sha256(text))
        for doc_id, text, *fields, output in expected
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
