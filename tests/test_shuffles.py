"""How often the jobs put the events of boxes in order and send them to other tasks."""

import pytest

from tests.fixtures import log_frame, slots_frame
from zapline.operators.ingest import accepted_events
from zapline.operators.timeline import box_sequence
from zapline.operators.viewing import viewing_intervals
from zapline.plans.programmes import audience_flow, viewing_by_box_and_title


@pytest.fixture
def plan_of(spark, capsys):
    """The text of a table's physical plan, with nothing left to decide at run time."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    yield text
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_events_are_shuffled_once_for_box_order(spark, plan_of):
    assert "ReusedExchange" in plan_of(box_sequence(accepted_events(log_frame(spark))))


def test_audience_flow_puts_boxes_in_order_once(spark, plan_of):
    flow = audience_flow(viewing_intervals(accepted_events(log_frame(spark))), slots_frame(spark))
    assert "windowspecdefinition(box_id" not in plan_of(flow)


def test_viewing_by_title_is_shuffled_once_for_both_sums(spark, plan_of):
    viewing = viewing_by_box_and_title(viewing_intervals(accepted_events(log_frame(spark))), slots_frame(spark))
    plan = plan_of(viewing)
    assert "hashpartitioning(box_id" in plan and ", title#" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(box_id" in line and ", type#" in line]
