"""The library's queries that carry reference SQL, found by naming convention:
a job ``name`` and a constant ``NAME_SQL`` in the same module."""

import importlib

MODULES = ["supplyline.plans.workloads", "supplyline.plans.reports", "supplyline.plans.subqueries",
           "supplyline.plans.audits", "supplyline.plans.changes", "supplyline.plans.ingest",
           "supplyline.plans.sequential", "supplyline.streaming.jobs"]


def with_sql():
    pairs = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    pairs.append((attr[:-4].lower(), fn, getattr(mod, attr)))
    return pairs
