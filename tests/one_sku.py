"""The replay of a single SKU, under fixed levels or one level a day."""

from __future__ import annotations

import numpy as np

from stockflow.operators.replay import replay_days


def replay_one(demand, s, up_to, lead, serialised):
    days = np.array(demand, dtype=float)[:, None]
    levels = [np.broadcast_to(np.asarray(level, dtype=float), days.shape) for level in (s, up_to)]
    out = replay_days(days, *levels, np.array([lead]), np.array([serialised]))
    return out[:, :, 0]
