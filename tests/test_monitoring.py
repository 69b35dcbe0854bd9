"""End-to-end tests for the monitoring pipeline and the CLI commands that read its outputs."""

import pytest

from fundsift import cli
from tests.support.awkward import HEADER, csv_line
from tests.support.tables import make_payment

PAYMENTS = [
    *[make_payment("SPLITTER", amount=9500)] * 3,
    make_payment("UNLABELLED", is_laundering=None),
    make_payment(None, is_laundering=1),
]
EXPECTED_ROWS_WRITTEN = [
    (1, "load", 5),
    (2, "rules", 2),
    (3, "messages", 4),
    (4, "history", 3),
    (5, "report", 10),
    (6, "anomalies", 5),
    (7, "risk", 2),
]
BATCH_HEADER = ("Example Bank", "2024-03-18")


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    delivery_dir = tmp_path_factory.mktemp("delivery")
    lines = [HEADER, *map(csv_line, PAYMENTS), "a line broken on purpose"]
    (delivery_dir / "monday.csv").write_text("\n".join(lines))
    return str(delivery_dir)


def test_cli_exits_with_error_when_no_data_is_loaded(warehouse, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["report", "--warehouse", warehouse.root])
    assert "nothing has been written" in capsys.readouterr().err


def test_cli_rejects_unknown_query_and_lists_valid_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "anywhere"])
    assert "high_velocity" in capsys.readouterr().err
