"""The command-line runner, run in-process against the test session."""

import pytest

from review_insights import __main__ as cli
from review_insights.plans import refresh
from review_insights.sources.tables import TableStore

from .conftest import data_dir


def test_refresh_then_query(spark, scratch_dir, capsys):
    folder = data_dir("sf0.001")
    cli.main(["refresh", "--data", folder, "--warehouse", f"{scratch_dir}/wh", "--schema", "cli_shop"])
    printed = capsys.readouterr().out
    for table in refresh.TABLES:
        assert table in printed
    store = TableStore(spark, f"{scratch_dir}/wh", "cli_shop")
    assert all(store.exists(t) for t in refresh.TABLES)
    assert spark.table("cli_shop.gold_customer_analytics").count() == store.read(refresh.GOLD).count()

    cli.main(["query", "top_spenders", "--data", folder, "--output", f"{scratch_dir}/top"])
    assert spark.read.parquet(f"{scratch_dir}/top").count() == 5


def test_unknown_or_helper_names_are_refused(spark):
    folder = data_dir("sf0.001")
    for name in ("no_such_query", "run_store", "_enriched"):
        with pytest.raises(SystemExit):
            cli.main(["query", name, "--data", folder])


def test_stages_and_erasure_on_stored_tables(spark, scratch_dir, capsys):
    cli.main(["refresh", "--data", data_dir("sf0.001"), "--warehouse", scratch_dir, "--schema", "t_cli_stage", "--format", "orc"])
    cli.main(["stage", "customer_analytics", "--warehouse", scratch_dir, "--schema", "t_cli_stage"])
    capsys.readouterr()
    cli.main(["erase", "cust0042", "--warehouse", scratch_dir, "--schema", "t_cli_stage"])
    out = capsys.readouterr().out
    assert "silver_customer_summary\t" in out and "/bronze_orders/v0000000001.orc" in out
    assert spark.table("t_cli_stage.bronze_orders").where("customer_id = 'CUST0042'").count() == 0
