"""Tests for splitting Arrow arrays into batches by byte size."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dockscout.llm.batches import ROW_OVERHEAD, split_by_size
from tests.llm.corpus import deterministic_settings


@deterministic_settings
@given(st.lists(st.none() | st.text(max_size=200)), st.integers(1, 500))
def test_split_preserves_values_and_only_single_row_batches_exceed_limit(
    texts, max_bytes
):
    batches = [
        batch.to_pylist()
        for batch in split_by_size(pa.array(texts, pa.string()), max_bytes)
    ]
    assert [text for batch in batches for text in batch] == texts
    for batch in batches:
        assert (
            len(batch) == 1
            or 0
            < sum(len((text or "").encode()) + ROW_OVERHEAD for text in batch)
            <= max_bytes
        )


def test_split_balances_batch_sizes():
    texts = pa.array(["x" * (100 - ROW_OVERHEAD)] * 12)
    assert [len(batch) for batch in split_by_size(texts, 1100)] == [6, 6]
