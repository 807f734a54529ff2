"""Tests for slicing and tokenizing text batches."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.llm.batches import (
    get_bytes_and_offsets,
    iter_slices,
    make_text_udf,
    to_tokens,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import words_of
from tests.rows import make_df

TEXTS_STRATEGY = st.lists(st.text("aB É🙂\n\x0b\x1c\x85", max_size=12), max_size=8)


@given(TEXTS_STRATEGY, st.integers(1, 20))
@settings(deadline=None)
def test_slices_preserve_tokens_and_stay_near_target_size(texts, slice_bytes):
    batch = pa.array(texts, pa.string())
    actual_tokens = []
    for row_slice in iter_slices(batch, slice_bytes):
        content, offsets = get_bytes_and_offsets(batch[row_slice])
        assert (
            content.tobytes() == "".join(texts[row_slice]).encode()
            and offsets[-2] < slice_bytes
        )
        vocabulary, token_ids, offsets = to_tokens(
            pc.ascii_split_whitespace(pc.ascii_lower(batch[row_slice]))
        )
        actual_tokens += pa.ListArray.from_arrays(
            offsets, vocabulary.take(token_ids)
        ).to_pylist()
    assert actual_tokens == list(map(words_of, texts))


def test_text_udf_replaces_invalid_utf8(spark):
    # The second value is deliberately invalid UTF-8.
    df = make_df(spark, [("é".encode(),), (b"a\xff",), (None,)], "raw binary").coalesce(
        1
    )
    upper_udf = make_text_udf(lambda texts: pc.utf8_upper(texts), pa.string())
    assert_same_rows(
        df.select(upper_udf(F.col("raw").cast("string"))), [("É",), ("A�",), ("",)]
    )
