"""Every job by name, for the command line."""

from __future__ import annotations

from tasador.plans import analysis, extraction, market, models, outcomes, quality, refresh
from tasador.streaming import alerts, jobs as streaming

_MODULES = (analysis, extraction, market, models, outcomes, quality, refresh, streaming, alerts)
_NOT_JOBS = {"land_extract", "extracted_listings", "publish_layers", "run_checks", "full_refresh_run", "read_run_status", "pages_to_refetch"}


def _jobs() -> dict:
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith(("_", "start_")):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "tables_dir") and name not in _NOT_JOBS:
                    found[name.removesuffix("_job")] = fn
    return found


JOBS = _jobs()
