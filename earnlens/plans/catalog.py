"""Registry of named queries: public functions whose first parameters are `spark` and `folder`."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earnlens.plans import analysis, loading, modelling, quality, storage, streams
from earnlens.settings import Run
from earnlens.sources.landing import Inputs

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (loading, storage, quality, analysis, modelling, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}


def run_query(spark: SparkSession, name: str, folder: Inputs, run: Run) -> DataFrame:
    """Run the named query as of `run`, filtering per-ticker results to the run's tickers."""
    query = NAMED_QUERIES[name]
    accepts_run_config = "run" in inspect.signature(query).parameters
    result = query(spark, folder, run) if accepts_run_config else query(spark, folder)
    return run.restrict(result) if "ticker" in result.columns else result
