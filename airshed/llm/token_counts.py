"""Count tokens per section or field by tokenizing the whole document once.

Tokenizing sections separately would produce different tokens at the boundaries than a model sees. Instead, each token's
character span is matched to the sections it overlaps, and a rule assigns tokens that cross a boundary.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airshed.llm.batches import lengths_to_offsets
from airshed.llm.text import null_to_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for GPT-2-style byte-level BPE. Consuming whitespace 64 characters at a time gives the same
# matches, but prevents a stack overflow in the regex engine on runs of millions of characters.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64})*\s+(?!\S)|\s+"

_SECTION_FIELDS = ("start", "stop", "n_tokens", "n_crossing")
_SECTION_TYPE = pa.struct([(name, pa.int64()) for name in _SECTION_FIELDS])
_COUNTS_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("n_unassigned", pa.int64()),
        ("sections", pa.list_(_SECTION_TYPE)),
    ]
)


class TokenAssignmentRule(Enum):
    """The relative position within a token of the character that determines its section.

    ``LAST`` suits vocabularies whose tokens include a word's leading space. ``MIDDLE`` assigns a token that spans two
    sections to the one containing most of it, with ties going to the earlier section.
    """

    FIRST = 0.0
    MIDDLE = 0.5
    LAST = 1.0


@dataclass(frozen=True)
class TokenCounter:
    """Builds column expressions that return a struct of ``n_tokens``, ``n_unassigned`` and ``sections``.

    Each section has zero-based ``start`` and ``stop`` character offsets, the ``n_tokens`` assigned to it, and the number
    of tokens that only partly overlap it (``n_crossing``). Unless sections overlap, their counts plus ``n_unassigned``
    equal the total. Special tokens are encoded as ordinary text.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    rule: TokenAssignmentRule = TokenAssignmentRule.LAST

    @classmethod
    def from_file(cls, path: str | Path | None = None, **kwargs) -> "TokenCounter":
        """Load a ``.tiktoken`` rank file, by default from ``$TOKENIZER_DIR``. Only the driver needs the file."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            **kwargs
        )

    def by_span(self, text: Column, spans: Column) -> Column:
        """Count tokens per span, given an array of ``start``/``stop`` structs that may overlap or be unsorted.

        Null texts and arrays count as empty. Spans are clipped to the text, and null bounds default to its start or end.
        """

        @F.arrow_udf(from_arrow_type(_COUNTS_TYPE))
        def count(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            encoder = _Encoder(self)
            for texts, starts, stops in batches:
                yield encoder.count_all(
                    texts,
                    _row_offsets(starts),
                    _flatten_to_int64(starts),
                    _flatten_to_int64(stops),
                )

        valid_text = F.make_valid_utf8(null_to_empty(text))
        spans = F.coalesce(spans, F.array())
        starts = F.transform(spans, lambda span: F.coalesce(span.start, F.lit(0)))
        return count(
            valid_text,
            starts,
            F.transform(spans, lambda span: F.coalesce(span.stop, F.lit(2**31 - 1))),
        )

    def by_field(self, fields: Column, separator: str = "") -> Column:
        """Count tokens per field in the document formed by joining an array of strings with ``separator``.

        Null fields and arrays count as empty. Tokens attributed to a separator are unassigned.
        """

        @F.arrow_udf(from_arrow_type(_COUNTS_TYPE))
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(self)
            for field_lists in batches:
                row_offsets = _row_offsets(field_lists)
                lengths = pc.utf8_length(field_lists.flatten()).to_numpy()
                char_offsets = lengths_to_offsets(lengths + len(separator))
                starts = char_offsets[:-1] - np.repeat(
                    char_offsets[row_offsets[:-1]], np.diff(row_offsets)
                )
                texts = pc.binary_join(
                    field_lists, pa.scalar(separator, field_lists.type.value_type)
                )
                yield encoder.count_all(texts, row_offsets, starts, starts + lengths)

        return count(
            F.transform(
                F.coalesce(fields, F.array()),
                lambda field: F.make_valid_utf8(null_to_empty(field)),
            )
        )


class _Encoder:
    """The tokenizer for a ``TokenCounter``, built once per task."""

    def __init__(self, counter: TokenCounter):
        self._rule = counter.rule
        ranks = counter.ranks
        self._encoding = tiktoken.Encoding(
            "counter", pat_str=counter.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def count_all(
        self,
        texts: pa.Array,
        row_offsets: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> pa.Array:
        """Count tokens for a batch, where the sections of text ``i`` are at ``row_offsets[i]:row_offsets[i + 1]``."""
        totals = np.zeros((2, len(texts)), np.int64)
        sections = np.zeros((len(_SECTION_FIELDS), row_offsets[-1]), np.int64)
        for row, (row_start, row_stop) in enumerate(pairwise(row_offsets)):
            row_slice = slice(row_start, row_stop)
            totals[:, row], sections[:, row_slice] = self._count(
                texts[row].as_py(), starts[row_slice], stops[row_slice]
            )
        section_lists = pa.ListArray.from_arrays(
            row_offsets,
            pa.StructArray.from_arrays(list(sections), fields=list(_SECTION_TYPE)),
        )
        return pa.StructArray.from_arrays(
            [*totals, section_lists], fields=list(_COUNTS_TYPE)
        )

    def _count(
        self, text: str, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[tuple, tuple]:
        first_char, last_char = self._character_spans(text)
        starts = np.minimum(np.maximum(starts, 0), len(text))
        stops = np.minimum(np.maximum(stops, starts), len(text))
        bounds = np.stack([starts, stops])
        # Tokens are ordered, so those that start in, end in or are assigned to a section each form a contiguous range.
        starting = first_char.searchsorted(bounds)
        ending = last_char.searchsorted(bounds)
        assigned = (
            first_char + (last_char - first_char) * self._rule.value
        ).searchsorted(bounds)
        n_overlapping = (starting[1] - ending[0]) * (stops > starts)
        n_contained = np.maximum(ending[1] - starting[0], 0)
        low, high = np.sort(assigned)
        n_assigned = (high - np.maximum(low, np.append(0, high)[:-1])).sum()
        return (len(first_char), len(first_char) - n_assigned), (
            starts,
            stops,
            assigned[1] - assigned[0],
            n_overlapping - n_contained,
        )

    def _character_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character index. A multi-byte character may span several tokens."""
        byte_lengths = self._token_bytes[
            self._encoding.encode_to_numpy(text, disallowed_special=())
        ]
        last_byte = byte_lengths.cumsum() - 1
        first_byte = last_byte - byte_lengths + 1
        if text.isascii():
            return first_byte, last_byte
        byte_to_char = (
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        ).cumsum() - 1
        return byte_to_char[first_byte], byte_to_char[last_byte]


def _row_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def _flatten_to_int64(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64)
