"""End-to-end CLI tests. All records are synthetic."""

import shlex
import uuid

import pytest

from cupel.cli import main
from cupel.plans.reports import REPORTS
from cupel.sources.tables import Namespace
from tests.comparing import assert_rows
from tests.helpers import (
    FEED_HEADER,
    ORDER_HEADER,
    run_checks_in_parallel,
    write_lines,
    write_source,
)


def cupel(command):
    return main(shlex.split(command))


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    """Return a function that runs a command, asserts success and returns the full output as a DataFrame."""
    output_dir = tmp_path_factory.mktemp("outputs")

    def run(command):
        output_path = output_dir / uuid.uuid4().hex
        assert cupel(f"{command} --output {output_path}") == 0
        return spark.read.parquet(str(output_path))

    return run


@pytest.fixture(scope="module")
def deployed(spark, tmp_path_factory):
    """Create a directory with a source, a feed and a ``prod`` namespace whose second refresh has failed."""
    root = tmp_path_factory.mktemp("deployed")
    write_lines(
        root / "feed" / "1.csv",
        f"{FEED_HEADER},quantity",
        "O1,C1,5,2025-01-06,1",
        "O2,C1,kr 6,2025-01-06,2",
    )
    refresh_command = f"refresh --source {write_source(root / 'source')} --namespace {root}/prod --mode fail"
    assert cupel(refresh_command) == 0
    write_source(root / "source", orders=[",1,1,Oslo"])
    assert cupel(refresh_command) == 1
    assert (
        cupel(
            f"ingest-feed --source {root}/feed --schema-location {root}/schema --namespace {root}/prod"
        )
        == 0
    )
    return root


REPORT_SIZES = {
    "rejected-rows": 3,
    "rejection-summary": 3,
    "rejections-per-rule": 3,
    "rule-version-impact": 5,
    "order-destinations": 4,
    "row-counts": 9,
    "loaded-files": 2,
    "feed-files": 1,
    "column-profile": 8,
    "hot-customers": 3,
    "orphan-orders": 1,
    "layer-reconciliation": 6,
    "region-rollup": 4,
    "amount-percentiles": 21,
    "segments": 2,
    "change-audit": 1,
    "lifecycle-violations": 2,
    "weekly-customers": 2,
    "identity-clusters": 4,
    "customer-sources": 3,
    "feed-rule-counts": 1,
    "feed-lateness": 1,
    "feed-amount-drift": 1,
    "feed-customers": 1,
    "runs": 2,
    "table-progress": 16,
    "rule-counts": 7,
    "freshness": 9,
    "reliability": 1,
    "outages": 1,
    "row-count-drift": 9,
    "pass-rates": 7,
    "lineage": 9,
    "skip-causes": 1,
    # Suggested rules, plus value lists that are withheld with a reason.
    "suggested-rules": 15 + 6,
}


@pytest.fixture(scope="module")
def report_sizes(request, deployed, result_of):
    return run_checks_in_parallel(
        request,
        lambda name: result_of(f"report {name} --namespace {deployed}/prod").count(),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_stored_tables_return_expected_row_counts(report_sizes, name):
    assert report_sizes[name].result() == REPORT_SIZES.get(name, 0)


def test_sql_queries_batch_and_streaming_tables(deployed, result_of):
    tables = ("orders_rejected", "order_feed_rescued")
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM {table}) AS {table}" for table in tables
    )
    assert_rows(
        result_of(f"sql 'SELECT {count_exprs}' --namespace {deployed}/prod"), [(2, 1)]
    )


def test_watch_reports_failures_from_job_event_log(deployed, result_of):
    alerts_df = result_of(f"watch failures --namespace {deployed}/prod")
    assert_rows(
        alerts_df.drop("update_id", "failed_at"), [("prod", "orders_silver", 1, 1)]
    )


@pytest.mark.parametrize(
    ("report", "rows"),
    [
        ("order-parse-loss", 3),
        ("feed-schema-history", 5),
        ("feed-type-proposals", 1),
        ("feed-audit", 1),
    ],
)
def test_inspect_files_reads_source_files_in_place(deployed, result_of, report, rows):
    assert result_of(f"inspect-files {report} --source {deployed}/feed").count() == rows


def test_check_commands_set_exit_code(deployed, tmp_path, capsys):
    prod_args = f"--namespace {deployed}/prod"
    assert cupel(f"verify-contract {prod_args}") == 0
    assert "negative_total_amount" in capsys.readouterr().out
    assert cupel(f"verify-types {prod_args}") == 1
    assert "wrong_type" in capsys.readouterr().err

    failing_contract_json = (
        '{"table": "orders_silver", "rules": [{"name": "few", "expect": "< 3"}]}'
    )
    contract_path = write_lines(tmp_path / "contract.json", failing_contract_json)
    assert cupel(f"verify-contract {prod_args} --contract {contract_path}") == 1
    assert cupel(f"show orders_archive {prod_args}") == 1

    write_lines(tmp_path / "exports" / "wider.csv", f"{ORDER_HEADER},coupon")
    assert cupel(f"guard-schema orders --source {tmp_path}/exports") == 0
    write_lines(tmp_path / "exports" / "renamed.csv", "order_id,customer_id,total,city")
    assert cupel(f"guard-schema orders --source {tmp_path}/exports") == 1
    assert "renamed.csv" in capsys.readouterr().err


def test_acceptance_checks_run_in_candidate_namespace(
    spark, deployed, tmp_path, result_of
):
    args = f"--source {write_source(tmp_path / 'source', orders=['5,1,-101,Oslo'])} --namespace {tmp_path}/candidate"
    for row_count, exit_code in ((3, 1), (4, 0)):
        counts_path = write_lines(
            tmp_path / "counts.toml",
            f"orders_silver = {row_count}",
            "customers_cdc_bronze = 3",
        )
        assert cupel(f"accept {args} --expected-counts {counts_path}") == exit_code
    assert cupel(f"operate {args}") == 1
    diff_df = result_of(
        f"diff --namespace {deployed}/prod --candidate {tmp_path}/candidate"
    )
    assert_rows(
        diff_df.select("total_amount", "copies", "candidate_copies"),
        [(100, 1, 0), (-1, 0, 1)],
    )


def test_cdc_commands_share_change_log(spark, tmp_path, result_of):
    source = write_source(tmp_path / "source", orders=["1,1,100,Oslo"])
    dev_args = f"--namespace {tmp_path}/dev"
    write_lines(tmp_path / "new_orders" / "1.csv", ORDER_HEADER, "9,4,7,Oslo")
    for command in (
        f"refresh --exports-only --source {source}",
        f"apply-changes --source {source}/cdc",
    ):
        assert cupel(f"{command} {dev_args}") == 0
    for command in ("deduplicate", "summarize-current", "publish-history"):
        assert cupel(f"{command} {dev_args}") == 0

    columns = ["customer_name", "total_amount"]
    assert_rows(
        result_of(f"show customer_order_summary {dev_args}").select(*columns),
        [("Ingrid", 100), ("Kari", 0)],
    )
    for table in ("customers_history", "customers_net_changes"):
        assert result_of(f"show {table} {dev_args}").count() == 2
    assert_rows(
        result_of(f"merge-export {dev_args}").select("merge_action"),
        [("kept",), ("updated",), ("inserted",)],
    )
    for _ in range(2):
        summary_df = result_of(
            f"follow-summary --source {tmp_path}/new_orders {dev_args}"
        )
        assert_rows(summary_df.select(*columns), [("Ingrid", 0), ("Kari", 7)])
        assert_rows(
            result_of(f"follow-cities {dev_args}"),
            [(1, "Bodø", 2, None), (4, "Tromsø", 1, None)],
        )
        assert_rows(result_of(f"compact-changes {dev_args}"), [(3, 0)])


def test_export_and_feed_commands(spark, deployed, tmp_path, result_of):
    write_lines(tmp_path / "exports" / "1.csv", "order_id,customer_id,total", "1,1,5")
    export_args = f"--source {tmp_path}/exports --namespace {tmp_path}/dev"
    feed_args = f"--source {deployed}/feed --namespace {tmp_path}/dev"
    assert cupel(f"migrate orders {export_args} --rename total amount") == 0
    assert_rows(
        Namespace(spark, tmp_path / "dev")
        .read("orders_bronze")
        .select("amount", "migrated"),
        [(5, True)],
    )
    assert_rows(
        result_of(f"gate-files {export_args}").select("status", "published_rows"),
        [("published", 0)],
    )
    assert_rows(
        result_of(f"follow-export orders {export_args}").select("passed_records"),
        [(1,)] * 3,
    )
    assert_rows(
        result_of(f"follow-feed daily-totals {feed_args}").select("total_amount"),
        [(5,)],
    )
    assert cupel(f"ingest-feed {feed_args} --schema-location {tmp_path}/schema") == 0
    assert_rows(result_of(f"repair-feed --namespace {tmp_path}/dev"), [("released", 1)])


def test_commands_on_parquet_inputs(odd_dir, tmp_path, result_of):
    assert result_of(f"query layer_reconciliation --source {odd_dir}").count() == 6
    assert (
        cupel(
            f"refresh --exports-only --source {write_source(tmp_path / 'source')} --namespace {tmp_path}/dev"
        )
        == 0
    )
    outcomes_df = result_of(
        f"replay-quarantine --source {odd_dir}/order_fixes.parquet --namespace {tmp_path}/dev"
    )
    assert_rows(outcomes_df.select("count"), [(1,)])
