"""Tests that run reports do not broadcast data that grows with the event log."""

import re

import pytest

from cupel.plans.run_models import duration_fit, volume_forecast
from cupel.plans.run_trends import drop_spikes, pass_rates, volume_drift
from cupel.queries import raw
from tests.helpers import event_log


@pytest.mark.parametrize(
    "report", [volume_drift, pass_rates, drop_spikes, duration_fit, volume_forecast]
)
def test_per_update_rows_are_not_broadcast_even_for_small_logs(
    spark, odd_dir, tmp_path, report
):
    with event_log(spark, tmp_path / "log") as log_file:
        report(raw.read_event_log(spark, odd_dir)).collect()
    join_strategies = re.findall(
        r"(\w+Join) \[deployment#\d+, update_id#", log_file.read_text()
    )
    assert set(join_strategies) == {"SortMergeJoin"}
