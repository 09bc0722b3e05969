"""Fill-in-the-middle (FIM) examples: split a text in three and move the middle to the end (Bavarian et al., 2022).

Texts are never tokenized. Instead, each byte is assigned one of four character classes and indexed in a wavelet matrix.
Summing the ranks of the token-start classes gives the token count, binary search on that sum finds both split points,
and further rank queries convert them to code points. The UDF returns only these numbers; Spark assembles the output.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import flatten_bytes, iter_batch_slices, to_utf8_bytes
from firmatlas.llm.wavelet_matrix import WaveletMatrix

PLAIN, PSM, SPM = "plain", "psm", "spm"

# The high bit is set if a byte continues the previous character or token, and the low bit if it is a letter.
_OTHER, _FIRST_LETTER, _LATER_BYTE, _LATER_LETTER = range(4)
_UNIT_START_CLASSES = {
    "token": (_OTHER, _FIRST_LETTER),
    "character": (_OTHER, _FIRST_LETTER, _LATER_LETTER),
}
_SPLIT_COLUMNS = [
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
]
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class InfillConfig:
    """Split settings and sentinel tokens for FIM examples.

    ``unit`` is either "character" (a code point) or "token" (a run of ASCII letters, or any other single character).
    ``infill_percent`` of the documents are transformed, and ``suffix_first_percent`` of those put the suffix first.
    Change ``seed`` to get different split points and formats, for example for each epoch.
    """

    seed: int = 1
    infill_percent: int = 90
    suffix_first_percent: int = 20
    unit: str = "token"
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if self.unit not in _UNIT_START_CLASSES:
            raise ValueError(
                f"The unit must be {' or '.join(_UNIT_START_CLASSES)}, not {self.unit!r}."
            )
        if not all(
            0 <= percent <= 100
            for percent in (self.infill_percent, self.suffix_first_percent)
        ):
            raise ValueError("Percentages must lie between 0 and 100.")
        has_nested_sentinel = any(
            inner in outer for inner, outer in itertools.permutations(self.marks, 2)
        )
        proper_suffixes = tuple(
            sentinel[start:]
            for sentinel in self.marks
            for start in range(1, len(sentinel))
        )
        if has_nested_sentinel or any(
            sentinel.startswith(proper_suffixes) for sentinel in self.marks
        ):
            raise ValueError(
                "No mark may hold or overlap another or itself, or texts could not be restored."
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def with_infilling(
    docs: DataFrame,
    rules: InfillConfig = InfillConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add an ``output`` column with each text's FIM training example. The transform is row-wise and needs no shuffle.

    ``form`` is psm (prefix, suffix, middle, each preceded by its sentinel), spm (suffix first) or plain (unchanged).
    Also adds ``n_units``, plus ``prefix_chars`` and ``middle_chars`` in code points, which are null for plain rows.

    The result is deterministic: four 32-bit random draws are taken from the SHA-256 of "seed:id". The first two, modulo
    ``n_units + 1``, are the split points, so any part may be empty. The last two, modulo 100, select the format.

    Null and empty texts produce an empty, plain output. Texts containing a sentinel stay plain. Long texts can be split
    anywhere along their full length. Duplicate rows are preserved, equal ids get the same draws, and a null id is
    treated as an empty string. Empty input returns no rows. Existing columns with an output column's name are replaced.
    """
    digest = F.sha2(
        F.concat(F.lit(f"{rules.seed}:".encode()), to_utf8_bytes(doc_id)), 256
    )
    first_draw, second_draw, infill_draw, order_draw = (
        F.expr(f"bigint(conv(substr(digest, {8 * n + 1}, 8), 16, 10))")
        for n in range(4)
    )
    body, (prefix_sentinel, suffix_sentinel, middle_sentinel) = F.col("body"), (
        F.lit(sentinel.encode()) for sentinel in rules.marks
    )
    has_sentinel = (
        F.contains(body, prefix_sentinel)
        | F.contains(body, suffix_sentinel)
        | F.contains(body, middle_sentinel)
    )
    fim_format = (
        F.when(
            (F.length(body) == 0)
            | has_sentinel
            | (infill_draw % 100 >= rules.infill_percent),
            PLAIN,
        )
        .when(order_draw % 100 < rules.suffix_first_percent, SPM)
        .otherwise(PSM)
    )
    splits_df = (
        docs.select(
            F.struct("*").alias("doc"),
            to_utf8_bytes(text).alias("body"),
            digest.alias("digest"),
        )
        .select(
            "doc",
            "body",
            fim_format.alias("form"),
            _make_split_udf(rules.unit)(body, first_draw, second_draw).alias("cuts"),
        )
        .select("*", "cuts.*")
    )
    prefix = F.concat(prefix_sentinel, F.expr("substr(body, 1, prefix_bytes)"))
    middle = F.concat(
        middle_sentinel, F.expr("substr(body, prefix_bytes + 1, middle_bytes)")
    )
    suffix = F.concat(
        suffix_sentinel, F.expr("substr(body, prefix_bytes + middle_bytes + 1)")
    )
    new_columns = {
        "n_units": F.col("n_units"),
        "form": F.col("form"),
        **{
            name: F.when(F.col("form") != PLAIN, F.col(name))
            for name in ("prefix_chars", "middle_chars")
        },
        "output": _select_by_format(
            "form",
            F.concat(prefix, suffix, middle),
            F.concat(suffix, prefix, middle),
            body,
        ),
    }
    passthrough_columns = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    return splits_df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )


def restore_text(
    rules: InfillConfig = InfillConfig(),
    output_col: str = "output",
    format_col: str = "form",
) -> Column:
    """Reconstruct an example's original text from only its output and format columns."""

    def extract_between(start_sentinel: str, end_sentinel: str | None = None) -> Column:
        remainder = F.substring_index(output_col, start_sentinel, -1)
        return (
            F.substring_index(remainder, end_sentinel, 1) if end_sentinel else remainder
        )

    prefix, suffix, middle = rules.marks
    from_psm = F.concat(
        extract_between(prefix, suffix),
        extract_between(middle),
        extract_between(suffix, middle),
    )
    from_spm = F.concat(
        extract_between(prefix, middle),
        extract_between(middle),
        extract_between(suffix, prefix),
    )
    return _select_by_format(format_col, from_psm, from_spm, F.col(output_col))


def _select_by_format(
    format_col: str, psm: Column, spm: Column, plain: Column
) -> Column:
    return (
        F.when(F.col(format_col) == PSM, psm)
        .when(F.col(format_col) == SPM, spm)
        .otherwise(plain)
        .cast("string")
    )


def _make_split_udf(unit: str):
    def split_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for bodies, *draws in batches:
            for batch_slice in iter_batch_slices(bodies, _BATCH_BYTES):
                columns = _compute_splits(
                    *flatten_bytes(bodies[batch_slice]),
                    np.stack([draw[batch_slice].to_numpy() for draw in draws]),
                    unit,
                )
                yield pa.StructArray.from_arrays(columns, _SPLIT_COLUMNS)

    return F.arrow_udf(
        split_batches, ", ".join(f"{name} long" for name in _SPLIT_COLUMNS)
    )


def _compute_splits(
    data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str
) -> list[np.ndarray]:
    """Compute the ``_SPLIT_COLUMNS`` values for concatenated texts, given two rows of random draws."""
    matrix = WaveletMatrix(_classify_characters(data, offsets), n_bits=2)
    unit_offsets = matrix.rank(_UNIT_START_CLASSES[unit], offsets)
    n_units = np.diff(unit_offsets)
    ranks = unit_offsets[:-1] + np.sort(draws % (n_units + 1), axis=0)
    starts, ends = (
        np.broadcast_to(bounds, ranks.shape) for bounds in (offsets[:-1], offsets[1:])
    )
    positions = np.vstack(
        [offsets[:-1], matrix.select(_UNIT_START_CLASSES[unit], ranks, starts, ends)]
    )
    return [
        n_units,
        *np.diff(positions, axis=0),
        *np.diff(matrix.rank(_UNIT_START_CLASSES["character"], positions), axis=0),
    ]


def _classify_characters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_continuation = data >> 6 == 0b10
    is_continuation[1:] |= is_letter[1:] & is_letter[:-1]
    is_continuation[offsets[offsets < len(data)]] = False
    return is_continuation.view(np.uint8) * np.uint8(2) + is_letter
