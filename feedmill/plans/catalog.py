"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmill.plans.exports import jobs as exports
from feedmill.plans.history import jobs as history
from feedmill.plans.identity import jobs as identity
from feedmill.plans.marketing import jobs as marketing
from feedmill.plans.modelling import jobs as modelling
from feedmill.plans.previews import jobs as previews
from feedmill.plans.privacy import jobs as privacy
from feedmill.plans.publishing import jobs as publishing
from feedmill.plans.quality import jobs as quality
from feedmill.streaming import jobs as streaming

_JOB_MODULES = (
    publishing,
    previews,
    exports,
    quality,
    history,
    marketing,
    identity,
    privacy,
    modelling,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
