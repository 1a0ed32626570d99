"""Physical plans: filters and projections reach the scan, Python runs only
where text normalization needs it, and no window runs in one task over a
whole table."""

import pytest

from tablekeep.plans import intake, ledger, redaction


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_pushed_to_scan(spark, sf001):
    p = plan(intake.file_id_range_filter(spark, sf001, 11, 20))
    assert "PushedFilters: [IsNotNull(file_id), GreaterThanOrEqual(file_id,11), LessThanOrEqual(file_id,20)]" in p


def test_projection_pruned(spark, sf001):
    p = plan(intake.rows_per_group(spark, sf001))
    assert "ReadSchema: struct<entry:string>" in p


@pytest.mark.parametrize("job", [intake.rows_per_group, intake.intake_rule_funnel, intake.entry_dedup_by_key,
                                 intake.late_load_detection, redaction.address_exposure_audit,
                                 ledger.run_stall_streak])
def test_no_python_outside_normalization(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


@pytest.mark.parametrize("job", [intake.group_batch_numbers, intake.late_load_detection,
                                 ledger.run_stall_streak])
def test_single_partition_only_over_aggregates(spark, sf001, job):
    lines = [l.strip(" :+-") for l in plan(job(spark, sf001)).split("\n")]
    for i, line in enumerate(lines):
        if line.startswith("Exchange SinglePartition"):
            assert lines[i + 1].startswith("HashAggregate"), lines[i + 1]


def test_hot_group_is_combined_map_side(spark, sf001):
    p = plan(intake.rows_per_group(spark, sf001))
    assert "partial_count" in p
