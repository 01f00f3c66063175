"""Fill-in-the-middle training examples (Bavarian and others, 2022).

A text is cut at two borders between its *units*, and its middle moves to the end, behind markers. One full match of
``(unit)*`` finds all borders at once, because the ``regex`` library keeps every repetition of a group: their ends give
the number of units and both cuts. The draws and the assembly are native expressions, and nothing is shuffled.
"""

import uuid
from collections.abc import Callable, Sequence
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.llm.texts import with_computed_columns

UNIT_PATTERNS = {
    "code_point": r".",
    "grapheme": r"\X",
    "word": r"\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}

# A retained repetition takes about 100 bytes, so a longer text is matched in stretches of so many units.
STRETCH_UNITS = 1 << 20

# The order of the parts in each rearranged form.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
PLAIN_FORMAT = "plain"


class Markers(NamedTuple):
    """The strings that announce the three parts."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


DEFAULT_MARKERS = Markers()


def _validate_markers(markers: Markers) -> None:
    """A marker that can overlap one could seem to begin in the text beside it."""
    nested = any(inner in outer for inner, outer in permutations(markers, 2))
    if nested or any(
        b.startswith(a[i:])
        for a, b in product(markers, repeat=2)
        for i in range(1, len(a))
    ):
        raise ValueError(
            f"Markers must not be empty, nor contain or overlap each other or themselves: {markers}"
        )


def _make_splitter(
    unit: str, limit: int
) -> Callable[[str, Sequence[int]], tuple[int, int, int]]:
    """A function of a text and two draws that gives the number of units and both cuts, in code points."""
    repeated = regex.compile(f"({unit})*", regex.DOTALL)
    stretch = regex.compile(f"(?:{unit}){{1,{limit}}}", regex.DOTALL)

    def cut(text: str, draws: Sequence[int]) -> tuple[int, int, int]:
        *full, last = stretch.findall(text) if len(text) > limit else [text]
        last_ends = repeated.fullmatch(last).ends(1)
        n = len(full) * limit + len(last_ends)

        def end_of(units: int) -> int:
            number, index = divmod(units - 1, limit)
            ends = (
                last_ends
                if number == len(full)
                else repeated.fullmatch(full[number]).ends(1)
            )
            return sum(map(len, full[:number])) + ends[index]

        return n, *(
            end_of(units) if units else 0
            for units in sorted(draw % (n + 1) for draw in draws)
        )

    return cut


def _seeded_random_columns(seed: int) -> list[Column]:
    """Four 32-bit numbers per document: the start of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(digest.substr(8 * number + 1, 8), 16, 10).cast("long")
        for number in range(4)
    ]


def _select_by_format(
    form: Column, rearranged: Callable[[Sequence[str]], Column], plain: Column
) -> Column:
    return F.coalesce(
        *(
            F.when(form == name, rearranged(order))
            for name, order in FIM_FORMATS.items()
        ),
        plain,
    )


def fill_in_middle(
    docs: DataFrame,
    unit: str = "code_point",
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    markers: Markers = DEFAULT_MARKERS,
) -> DataFrame:
    """Rearrange ``percent`` of the documents, ``spm_percent`` of them with the suffix first.

    Adds ``n_units``; the ``form``, which is ``plain``, ``psm`` or ``spm``; ``prefix_chars`` and ``middle_chars`` in
    code points, null if plain; and the ``output``. Both cuts are drawn from the ``n_units + 1`` borders, so any part
    may be empty. A text that is empty or holds a marker stays plain, so :func:`restored_text` can undo every output.

    The draws depend on ``seed`` and ``doc_id`` alone, so repeated rows come out alike; a null id counts as an empty
    one. A null text is empty, bytes that are not UTF-8 become U+FFFD, and a text of any length is used whole. Columns
    of the added names are replaced, and an empty table gives no rows.
    """
    if unit not in UNIT_PATTERNS or not (
        0 <= percent <= 100 and 0 <= spm_percent <= 100
    ):
        raise ValueError(
            f"The unit must be one of {', '.join(UNIT_PATTERNS)}, and percentages must be from 0 to 100"
        )
    _validate_markers(markers)
    pattern = UNIT_PATTERNS[unit]
    limit = STRETCH_UNITS

    def find_cuts(texts: pa.Array, draws: pa.Array) -> list[pa.Array]:
        found = np.array(
            list(
                map(
                    _make_splitter(pattern, limit), texts.to_pylist(), draws.to_pylist()
                )
            ),
            np.int64,
        )
        return [pa.StructArray.from_arrays(list(found.T), ["n", "first", "second"])]

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    draws = _seeded_random_columns(seed)
    own = f"cuts_{uuid.uuid4().hex}"
    cut = with_computed_columns(
        docs,
        f"{own} struct<n: long, first: long, second: long>",
        find_cuts,
        text,
        F.array(*draws[:2]),
    )
    n, first, second = (F.col(own)[name] for name in ("n", "first", "second"))

    stays = (n == 0) | (draws[2] % 100 >= percent)
    for marker in markers:
        stays |= text.contains(marker)
    chosen = (
        F.when(stays, PLAIN_FORMAT)
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    parts = {
        "prefix": F.left(text, first),
        "middle": F.substr(text, first + 1, second - first),
        "suffix": F.substr(text, second + 1),
    }

    def marked(order: Sequence[str]) -> Column:
        return F.concat(
            *(
                piece
                for name in order
                for piece in (F.lit(getattr(markers, name)), parts[name])
            )
        )

    form = F.col("form")
    described = {
        "prefix_chars": F.when(form != PLAIN_FORMAT, first),
        "middle_chars": F.when(form != PLAIN_FORMAT, second - first),
        "output": _select_by_format(form, marked, text),
    }
    return (
        cut.withColumns({"n_units": n, "form": chosen}).withColumns(described).drop(own)
    )


def restore_text(
    output: str = "output", form: str = "form", markers: Markers = DEFAULT_MARKERS
) -> Column:
    """The text that :func:`fill_in_middle` started from, rebuilt from its output and form alone."""

    def in_reading_order(order: Sequence[str]) -> Column:
        parts = {
            name: F.substring_index(output, getattr(markers, name), -1)
            for name in order
        }
        for name, following in zip(order, order[1:]):
            parts[name] = F.substring_index(parts[name], getattr(markers, following), 1)
        return F.concat(parts["prefix"], parts["middle"], parts["suffix"])

    return _select_by_format(F.col(form), in_reading_order, F.col(output))
