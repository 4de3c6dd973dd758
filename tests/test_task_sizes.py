"""Per-task memory use and sort size stay bounded as sales volume grows, regardless of session config."""

import re

import pytest

from shelfcast.operators import sizing
from shelfcast.plans import preparation, quality
from shelfcast.plans.run import RunContext
from shelfcast.session import configured
from tests.support import assert_matches_sql_definition, get_physical_plan


@pytest.fixture
def task_counts(spark, odd, monkeypatch):
    """Return a function listing a job's requested shuffle partition counts at ``scale`` times the per-task size."""

    def get_task_counts(job, scale):
        size_bytes = sizing.estimate_size_bytes(
            RunContext(spark, odd).as_delivered("daily_sales")
        )
        monkeypatch.setattr(sizing, "GROUPED_BYTES_PER_TASK", size_bytes // scale + 1)
        assert_matches_sql_definition(spark, job, odd)
        return list(
            map(
                int,
                re.findall(
                    r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(job(spark, odd))
                ),
            )
        )

    return get_task_counts


def test_daily_sales_write_enables_concurrent_writers_to_avoid_sort(
    spark, odd, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    write_table = preparation.write_table
    n_writers = []

    def spy_write_table(*args, **kwargs):
        n_writers.append(int(spark.conf.get(conf_key)))
        return write_table(*args, **kwargs)

    monkeypatch.setattr(preparation, "write_table", spy_write_table)
    with configured(spark, {conf_key: "0"}):
        preparation.enriched_daily_sales(spark, odd)
        assert spark.conf.get(conf_key) == "0"
    assert len(n_writers) == 1 and n_writers[0] > len(["accepted", "rejected"])


@pytest.mark.parametrize("times", [3, 11])
def test_quality_report_task_count_scales_with_input_size(task_counts, times):
    assert task_counts(quality.sales_quality_report, times) == [times]
