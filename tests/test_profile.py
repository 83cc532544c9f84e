"""Tests for the batch and incremental calendar-day profile, using a worked example."""

import pytest

from gatehold.plans.profile.calendar_day import calendar_day_profile
from gatehold.plans.profile.incremental import IncrementalProfile
from tests import made_up
from tests.compare import assert_dataframes_equal
from tests.examples import PROFILE_EXAMPLE
from tests.made_up import HUB
from tests.stops import stop_at


def test_profile_averages_daily_means_of_arrived_flights(spark):
    assert sorted(
        calendar_day_profile(made_up.flights(spark, PROFILE_EXAMPLE)).collect()
    ) == [
        (9999, "03-10", 0, 1, 0, 0, 0, 1, 0),
        (HUB, "02-29", 5, 1, 1, 5, 5, 1, 100),
        (HUB, "03-10", 90, 5, 3, pytest.approx(70 / 3), 25, 3, 60),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_dates_are_merged_across_loads_and_replay_is_idempotent(
    spark, tmp_path, committed
):
    first_df = made_up.flights(spark, PROFILE_EXAMPLE[:3])
    second_df = made_up.flights(spark, PROFILE_EXAMPLE[3:])
    state = IncrementalProfile(spark, f"{tmp_path}/state")
    state.add_load(first_df, 1)
    with stop_at("state", committed):
        state.add_load(second_df, 2)

    recovered_state = IncrementalProfile(spark, f"{tmp_path}/state")
    recovered_state.add_load(first_df, 1)
    recovered_state.add_load(second_df, 2)
    assert_dataframes_equal(
        recovered_state.profile(), calendar_day_profile(first_df.union(second_df))
    )
    assert_dataframes_equal(
        recovered_state.profile(after_load=1), calendar_day_profile(first_df)
    )
