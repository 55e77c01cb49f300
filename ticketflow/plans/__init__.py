"""Jobs: each takes a Spark session and a store folder and returns a DataFrame.

The jobs live in :mod:`reads` (listings, lookups, documents),
:mod:`checks` (validation and data-quality checks), :mod:`reports`
(analytics over the store and the command log) and :mod:`changes`
(applying commands and writing new tables).
"""

from __future__ import annotations

import importlib

_MODULES = ("reads", "checks", "reports", "sharing", "streams")


def job(name: str):
    """The job function called ``name``."""
    for module in _MODULES:
        try:
            mod = importlib.import_module(f"{__name__}.{module}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
