"""Ledger invariants of the replay, for any non-negative demand."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from one_sku import replay_one

from stockflow.operators.replay import _least_level, replay_days

demand_lists = st.lists(st.one_of(st.integers(0, 40).map(float), st.floats(0, 40, allow_nan=False)), min_size=1, max_size=80)


@settings(max_examples=300, deadline=None)
@given(
    demand=demand_lists,
    s=st.floats(0, 50, allow_nan=False),
    extra=st.floats(0, 80, allow_nan=False),
    lead=st.integers(1, 12),
    serialised=st.booleans(),
)
def test_replay_invariants(demand, s, extra, lead, serialised):
    up_to = s + extra
    sold, lost, on_hand, transit, ordered, received = replay_one(demand, s, up_to, lead, serialised)
    stock = float(round(up_to)) if serialised else up_to
    open_orders = 0.0
    for i, want in enumerate(demand):
        assert math.isclose(sold[i] + lost[i], want, abs_tol=1e-9)
        assert on_hand[i] >= -1e-9
        assert math.isclose(on_hand[i], stock + received[i] - sold[i], abs_tol=1e-9)
        assert math.isclose(transit[i], open_orders - received[i] + ordered[i], abs_tol=1e-9)
        if ordered[i] > 0:
            assert i + lead >= len(demand) or math.isclose(received[i + lead], ordered[i])
            assert open_orders - received[i] == 0
        if serialised:
            assert float(ordered[i]).is_integer() and float(received[i]).is_integer()
        stock = on_hand[i]
        open_orders = transit[i]


@settings(max_examples=100, deadline=None)
@given(demand=st.lists(st.integers(0, 5), min_size=1, max_size=60), s=st.integers(0, 4), extra=st.integers(0, 6), lead=st.integers(1, 5))
def test_serialised_whole_units(demand, s, extra, lead):
    sold, lost, on_hand, transit, ordered, received = replay_one([float(d) for d in demand], float(s), float(s + extra), lead, True)
    for series in (sold, on_hand, ordered, received):
        assert all(float(v).is_integer() for v in series)


def test_least_level_search_skips_no_level_that_is_enough():
    rng = np.random.default_rng(4)
    for _ in range(150):
        lead, above, serialised = int(rng.integers(1, 12)), int(rng.integers(0, 40)), bool(rng.integers(0, 2))
        demand = (rng.poisson(rng.choice([0.2, 2, 15]), rng.integers(1, 90)) * rng.integers(1, 4)).astype(float)
        levels = np.broadcast_to(np.arange(demand.sum() + 1), (len(demand), int(demand.sum()) + 1))
        wanted, groups = np.broadcast_to(demand[:, None], levels.shape), levels.shape[1]
        sold = replay_days(wanted, levels, levels + above, np.full(groups, lead), np.full(groups, serialised))[0].sum(axis=0)
        assert _least_level(demand, above, lead, serialised, 0.95) == (sold >= 0.95 * demand.sum()).argmax()
