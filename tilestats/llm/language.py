"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a *profile*: a reference text sampled from labelled documents and stored as a suffix automaton. A
document is parsed greedily into the longest phrases that occur in the reference text. Encoding a phrase costs the
logarithm of the reference size, so phrase count times that cost estimates the cross-entropy. The language with the
lowest estimate is predicted.

Case, digits and punctuation say little about language, so texts are normalised to lowercase words first.
"""

import math
import zlib
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tilestats.llm.arrays import (
    run_start_mask,
    counts_to_offsets,
    offsets_to_segment_ids,
    range_sums,
    concat_ranges,
)
from tilestats.llm.sampling import sample_texts
from tilestats.llm.texts import (
    NON_LETTER_TABLE,
    SPACE,
    normalise_unicode,
    normalised_bytes,
    with_computed_columns,
)

UNDETERMINED = "und"

_PASSAGE_BYTES = 256
_LANE_BYTES = 256
_LETTER_PATTERN = r"\p{L}"


class LanguageProfile(NamedTuple):
    """The suffix automaton of a language's reference text of ``size`` bytes. State 0 is the initial state.

    ``edges`` has three rows: source state, input byte and target state.
    """

    lang: str
    size: int
    edges: np.ndarray


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the edges of the suffix automaton of ``text``, whose paths correspond exactly to its substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        lengths.append(lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            lengths.append(lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte], state = clone, suffix_links[state]
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3).T.copy()


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lowercase words, each followed by one space, and return the bytes and offsets."""
    data, offsets = normalised_bytes(normalise_unicode(texts), NON_LETTER_TABLE)
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    return data[keep_mask], counts_to_offsets(range_sums(keep_mask, offsets))


def _build_language_profile(sample: pa.Table, reference_bytes: int) -> pa.Table:
    """Build a profile from short passages drawn across the sample, so that no long document dominates it."""
    data = _normalise_texts(sample.sort_by("key")["text"].combine_chunks())[0].tobytes()
    passages = {
        data[start : start + _PASSAGE_BYTES]
        for start in range(0, len(data), _PASSAGE_BYTES)
    }
    text = b"".join(
        sorted(passages, key=lambda passage: (zlib.crc32(passage), passage))
    )[:reference_bytes]
    lang = pc.cast(sample["label"][:1], pa.string())
    return pa.table(
        {
            "lang": lang,
            "size": [len(text)],
            "edges": [build_suffix_automaton(text).tobytes()],
        }
    )


def fit_languages(
    docs: DataFrame,
    label: str = "lang",
    reference_bytes: int = 1 << 16,
    sample_rows: int = 1000,
    sample_bytes: int = 4 << 20,
    max_languages: int = 256,
) -> list[LanguageProfile]:
    """Build a language profile from up to ``reference_bytes`` of text for each value of ``label``.

    The text comes from a sample of up to ``sample_rows`` distinct texts and ``sample_bytes`` per language. Unlabelled
    rows are ignored, and a language whose sample has no letters is omitted. Each profile takes at most 36 bytes per
    byte of reference text. More than ``max_languages`` languages raises an error.
    """
    profiles = (
        sample_texts(docs, label, sample_rows, sample_bytes, max_languages)
        .groupBy("label")
        .applyInArrow(
            lambda sample: _build_language_profile(sample, reference_bytes),
            "lang string, size long, edges binary",
        )
    )
    rows = sorted(profiles.filter("size > 0").collect())
    return [
        LanguageProfile(lang, size, np.frombuffer(edges, np.int32).reshape(3, -1))
        for lang, size, edges in rows
    ]


def _split_into_lanes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into zero-padded lanes of ``_LANE_BYTES``. Return one column per lane and each text's lane offsets."""
    sizes = np.diff(offsets)
    lane_counts = -(-sizes // _LANE_BYTES)
    lane_offsets = counts_to_offsets(lane_counts)
    remaining_bytes = sizes[
        offsets_to_segment_ids(lane_offsets)
    ] - _LANE_BYTES * concat_ranges(np.zeros_like(lane_counts), lane_counts)
    lanes = np.zeros((len(remaining_bytes), _LANE_BYTES), np.uint8)
    lanes[np.arange(_LANE_BYTES) < remaining_bytes[:, None]] = data
    return lanes.T.copy(), lane_offsets


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column mapping and a flattened transition table with one row per state.

    A missing edge starts a new phrase. Each entry is twice the offset of the next state's row, plus 1 if a phrase
    begins. Bytes absent from the reference text map to column 0.
    """
    source, byte, target = edges
    byte_to_column = np.zeros(256, np.uint8)
    alphabet = byte[source == 0]
    byte_to_column[alphabet] = np.arange(1, len(alphabet) + 1)
    width = len(alphabet) + 1
    restart_row = (
        np.concatenate([[0], target[source == 0]]).astype(np.int32) * 2 * width + 1
    )
    table = np.tile(restart_row, int(target.max()) + 1)
    table[source * width + byte_to_column[byte]] = target * 2 * width + (source == 0)
    return byte_to_column, table


def _parse_lanes(
    lanes: np.ndarray, is_continuation: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Count the phrases that begin in each lane, resuming continuation lanes from the previous lane's end state.

    All lanes are first parsed from the initial state in one vectorised pass. They are then reparsed from their
    predecessors' end states, but only until the two parses converge, which usually takes a few phrases. If they never
    converge, the lane's end state changes, so the following lanes are reparsed sequentially until one's start state
    matches the assumed one.
    """
    byte_to_column, table = _build_transition_table(edges)
    end_states, phrase_counts = np.zeros((2, lanes.shape[1]), np.int32)
    for step in lanes:
        entries = table.take(end_states + byte_to_column.take(step))
        end_states = entries >> 1
        phrase_counts = phrase_counts + (entries & 1)

    start_states = np.roll(end_states, 1) * is_continuation
    unconverged = np.flatnonzero(start_states)
    state_pairs = np.stack([start_states[unconverged], np.zeros_like(unconverged)])
    for step in takewhile(lambda _: len(unconverged), lanes):
        entries = table.take(state_pairs + byte_to_column.take(step[unconverged]))
        phrase_counts[unconverged] += (entries[0] & 1) - (entries[1] & 1)
        states_differ = entries[0] >> 1 != entries[1] >> 1
        unconverged, state_pairs = (
            unconverged[states_differ],
            entries[:, states_differ] >> 1,
        )
    end_states[unconverged] = state_pairs[0]

    transitions = memoryview(table)
    for lane in (unconverged + 1).tolist():
        while (
            lane < len(end_states)
            and is_continuation[lane]
            and start_states[lane] != end_states[lane - 1]
        ):
            start_states[lane] = end_states[lane - 1]
            entry = 2 * int(start_states[lane])
            phrase_count = 0
            for step in byte_to_column.take(lanes[:, lane]).tolist():
                entry = transitions[(entry >> 1) + step]
                phrase_count += entry & 1
            end_states[lane], phrase_counts[lane], lane = (
                entry >> 1,
                phrase_count,
                lane + 1,
            )
    return phrase_counts


def count_phrases(texts: pa.Array, books: Sequence[LanguageProfile]) -> np.ndarray:
    """Count the longest-match phrases of each full text (rows) against each language profile (columns).

    Phrase length is unbounded. A byte absent from the reference text counts as one phrase.
    """
    data, offsets = _normalise_texts(texts)
    lanes, lane_offsets = _split_into_lanes(data, offsets)
    padding = np.diff(lane_offsets) * _LANE_BYTES - np.diff(offsets)
    is_continuation = ~run_start_mask(offsets_to_segment_ids(lane_offsets))
    counts = np.empty((len(texts), len(books)), np.int64)
    for index, profile in enumerate(books):
        counts[:, index] = (
            range_sums(
                _parse_lanes(lanes, is_continuation, profile.edges), lane_offsets
            )
            - padding
        )
    return counts


def _predict_languages(
    texts: pa.Array, books: Sequence[LanguageProfile]
) -> tuple[np.ndarray, np.ndarray]:
    if not books:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    # A tiny profile matches barely more than one byte per phrase, so charge at least two literal bytes for each.
    phrase_bits = np.array([math.log2(profile.size + (1 << 16)) for profile in books])
    bits = count_phrases(texts, books) * phrase_bits
    scores = 1 / np.exp2(
        (bits.min(axis=1, keepdims=True) - bits) / phrase_bits.mean()
    ).sum(axis=1)
    predictions = np.array([profile.lang for profile in books], object)[
        bits.argmin(axis=1)
    ]
    find_letter = regex.compile(_LETTER_PATTERN).search
    has_letter = np.array(
        [find_letter(text or "") is not None for text in texts.to_pylist()]
    )
    return np.where(has_letter, predictions, UNDETERMINED), np.where(
        has_letter, scores, 0.0
    )


def identify_languages(docs: DataFrame, books: Sequence[LanguageProfile]) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full ``text``, and its ``score`` from 0 to 1.

    The score is the predicted language's normalised weight, where each additional phrase of average cost halves a
    language's weight. A text that is null or has no letters gets ``und`` and 0, as do all texts when ``books`` is empty.
    Ties go to the earlier profile. Rows are scored independently and without a shuffle, so duplicate rows are preserved
    and empty input returns no rows.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        [tuple(profile) for profile in books]
    )

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _predict_languages(
            texts, [LanguageProfile(*fields) for fields in broadcast_profiles.value]
        )

    return with_computed_columns(
        docs, "lang_pred string, score double", predict_batch, "text", limit=8 << 20
    )
