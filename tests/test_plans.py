"""Physical plans: one JSON parse, no shuffle in bronze or silver, no state in the additive
rewards stream, pruned scans, and no Python in any job."""

import datetime as dt
import re

from ledgerline.operators.invoices import decode_envelope, explode_line_items
from ledgerline.operators.totals import buy_sell_sums, customer_totals_exact
from ledgerline.operators.windows import window_totals
from ledgerline.operators.trades import normalize_trades
from ledgerline.plans import inputs
from ledgerline.schemas import ENVELOPE


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _message_stream(spark, tmp_path):
    rows = [(b"S1", b'{"InvoiceNumber": "I1"}', "invoices", 0, 0, dt.datetime(2024, 1, 1), 0)]
    path = str(tmp_path / "topic")
    spark.createDataFrame(rows, ENVELOPE).write.parquet(path)
    return spark.readStream.schema(ENVELOPE).parquet(path)


def _scan(spark, data_root, table):
    return spark.read.parquet(inputs.table_path(f"{data_root}/sf0.1", table))


def test_bronze_parses_once_and_does_not_shuffle(spark, data_root, capsys):
    plan = _plan(decode_envelope(_scan(spark, data_root, "invoice_messages")), capsys)
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_filtered_reports_parse_once(spark, data_root, capsys):
    from ledgerline.plans import invoice_reports

    for job in (invoice_reports.store_daily_sales, invoice_reports.customer_activity, invoice_reports.message_key_check):
        plan = _plan(job(spark, f"{data_root}/sf0.001"), capsys)
        details = [x for x in plan.split("\n\n") if re.match(r"\(\d+\) ", x) and re.search(r"from_json\(|parseJson|parse_json", x)]
        assert len(details) == 1 and " Generate" in details[0]


def test_silver_does_not_shuffle(spark, data_root, capsys):
    plan = _plan(explode_line_items(decode_envelope(_scan(spark, data_root, "invoice_messages"))), capsys)
    assert "Exchange" not in plan
    assert "Generate" in plan


def test_streaming_bronze_and_silver_have_no_shuffle(spark, tmp_path, capsys):
    stream = _message_stream(spark, tmp_path)
    plan = _plan(explode_line_items(decode_envelope(stream)), capsys)
    assert "Exchange" not in plan and "StateStore" not in plan


def test_additive_rewards_batch_has_no_state(spark, data_root, capsys):
    plan = _plan(customer_totals_exact(inputs.bronze(spark, f"{data_root}/sf0.1")), capsys)
    assert "StateStore" not in plan
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_card_totals_read_only_the_value_column(spark, data_root, capsys):
    plan = _plan(customer_totals_exact(inputs.bronze(spark, f"{data_root}/sf0.1")), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<value:binary>"]


def test_window_totals_aggregate_partially_before_the_shuffle(spark, data_root, capsys):
    t = normalize_trades(inputs.trades(spark, f"{data_root}/sf0.1"))
    plan = _plan(window_totals(t, "created_time", "15 minutes", buy_sell_sums(), slide="5 minutes"), capsys)
    assert "Expand" in plan and "partial_sum" in plan


def _node_ids(plan: str, name: str, containing: str = "") -> list[int]:
    """Ids of the plan's ``name`` nodes whose details mention ``containing``; ids count up from
    the scans, so a node's input has a smaller id than the node."""
    blocks = [b for b in plan.split("\n\n") if re.match(r"\(\d+\) ", b)]
    return [int(re.match(r"\((\d+)\)", b).group(1)) for b in blocks if b.split()[1] == name and containing in b]


def test_sliding_windows_expand_before_the_partial_aggregate(spark, data_root, capsys):
    from ledgerline.plans import trade_reports

    plan = _plan(trade_reports.broker_sliding_totals(spark, f"{data_root}/sf0.001"), capsys)
    (expand,) = _node_ids(plan, "Expand")
    assert any(p > expand for p in _node_ids(plan, "HashAggregate", "partial_sum"))


def test_no_job_runs_python(spark, data_root, capsys):
    from ledgerline.plans import invoice_reports, reward_reports, trade_reports

    data_dir = f"{data_root}/sf0.001"
    jobs = [
        invoice_reports.store_daily_sales, invoice_reports.item_sales, invoice_reports.top_items_by_store,
        invoice_reports.invoice_parse_quarantine, invoice_reports.topic_partition_report,
        invoice_reports.frequent_item_codes, invoice_reports.distinct_cards_per_store_day,
        reward_reports.daily_rewards_ledger, trade_reports.trade_late_rows,
        trade_reports.trade_amount_quantiles,
    ]
    for job in jobs:
        plan = _plan(job(spark, data_dir), capsys)
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
            assert node not in plan, (job.__name__, node)
