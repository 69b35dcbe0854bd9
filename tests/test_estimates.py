"""Tests that approximate results stay within their stated error bounds."""

from collections import Counter

import pytest

from fundsift.analyses import estimates
from tests.support.tables import make_df


@pytest.fixture(params=["awkward_dir", "stored_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_heavy_hitters(heavy_hitters: list, exact_counts: Counter) -> None:
    total_count = exact_counts.total()
    reported_accounts = {row.from_account for row in heavy_hitters}
    assert reported_accounts >= {
        account
        for account, count in exact_counts.items()
        if count >= 0.005 * total_count
    }
    for row in heavy_hitters:
        assert exact_counts[row.from_account] >= 0.004 * total_count
        assert (
            abs(row.estimated_wires - exact_counts[row.from_account])
            <= 0.001 * total_count
        )
        assert row.all_wires == total_count


def test_finds_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    def get_sender(index: int) -> str:
        offset = index % 1_000
        return "heavy" if offset < 5 else "light" if offset < 8 else str(index)

    senders = [get_sender(index) for index in range(100_000)]
    payments_df = make_df(spark, zip(senders), "from_account string").repartition(2)
    _assert_heavy_hitters(
        estimates.heavy_senders(payments_df).collect(), Counter(senders)
    )
