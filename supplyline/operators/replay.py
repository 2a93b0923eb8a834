"""The in-task step of the removal queue: giving the parts of one bounded
slice to waiting requests.

This module runs inside Python workers (through ``applyInPandas``). It is
registered with cloudpickle to travel by value, so executors need pandas
but not this package installed.
"""

from __future__ import annotations

import itertools
import sys

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GIVEN_SCHEMA = "request_id long, city string, part_id string"


def give_in_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Give each part to the earliest waiting request of the cities that list it.

    Rows with ``pos`` 0 are requests (``city``, time ``ts``, id ``tid``); the
    others say that a ``city`` lists ``part_id``, the part at ``pos`` in the
    order of all parts. Returns the requests that got a part.
    """
    asks = pdf[pdf["pos"] == 0].sort_values(["ts", "tid"], ignore_index=True)
    cities, ids = asks["city"].tolist(), asks["tid"].tolist()
    waiting = {city: rows.tolist()[::-1] for city, rows in asks.groupby("city").indices.items()}
    listed = pdf[pdf["pos"] > 0].sort_values("pos")
    out = []
    for (_, part), rows in itertools.groupby(zip(listed["pos"], listed["part_id"], listed["city"]), lambda r: r[:2]):
        first = min((waiting[city][-1] for _, _, city in rows if waiting.get(city)), default=None)
        if first is not None:
            waiting[cities[first]].pop()
            out.append((ids[first], cities[first], part))
    return pd.DataFrame(out, columns=["request_id", "city", "part_id"])
