"""Every job by name, for command-line use and for the test suite."""

from __future__ import annotations

import inspect

from strata.plans import bronze, crawls, gold, landing, models, published, silver, sketches, streams, views

_MODULES = (gold, bronze, silver, landing, crawls, sketches, views, published, streams, models)

JOBS = {
    name: fn
    for module in _MODULES
    for name, fn in vars(module).items()
    if inspect.isfunction(fn)
    and getattr(fn, "__module__", None) == module.__name__
    and not name.startswith("_")
    and fn.__code__.co_varnames[:2] == ("spark", "root")
}
