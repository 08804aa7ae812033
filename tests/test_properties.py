"""Properties of the filters and aggregates over generated choices."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gapmap.functions.columns import DAY_NAMES, UNMET_STATUSES
from gapmap.operators import aggregates as A
from gapmap.operators.filtering import filter_bookings
from gapmap.plans import jobs


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    return jobs.cleaned(spark, odd_dir).cache()


choices = st.tuples(
    st.sets(st.sampled_from(UNMET_STATUSES)),
    st.sets(st.sampled_from(DAY_NAMES)),
    st.sets(st.integers(min_value=0, max_value=23)),
)


def _shrink(values, drop):
    """A strictly smaller non-empty choice, or the same empty one (which means everything)."""
    values = sorted(values)
    return set(values[: max(1, len(values) - drop)]) if values else set()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(choices, st.integers(min_value=0, max_value=3))
def test_narrower_choice_never_adds_rows(clean, choice, drop):
    statuses, days, hours = choice
    wide = filter_bookings(clean, statuses, days, hours).count()
    narrow = filter_bookings(clean, _shrink(statuses, drop), _shrink(days, drop), _shrink(hours, drop)).count()
    assert narrow <= wide
    yes = filter_bookings(clean, statuses, days, hours, airport="Yes").count()
    no = filter_bookings(clean, statuses, days, hours, airport="No").count()
    assert yes + no <= wide
