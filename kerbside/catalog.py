"""Every ready-made query by name. A query takes a session and the `Inputs` to read."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.models import queries as models
from kerbside.plans import queries as plans
from kerbside.plans import steps
from kerbside.quality import queries as quality
from kerbside.reports import queries as reports
from kerbside.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, streaming, quality, reports, models, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
