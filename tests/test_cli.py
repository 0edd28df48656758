"""The command line."""

from __future__ import annotations

from strata.__main__ import main, named_queries
from tests.conftest import sf_dir


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "revenue_by_category" in names and "dq_scorecard" in names
    assert all(not n.startswith("_") for n in names)
    assert set(names) == set(named_queries())


def test_query_prints_result(spark, capsys):
    assert main(["query", "total_orders", "--source", sf_dir("sf0.001")]) == 0
    assert "total_orders" in capsys.readouterr().out
