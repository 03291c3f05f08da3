"""Commands for running built-in queries and for model training and scoring."""

import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.catalog import QUERIES, Query
from kerbside.cli import options
from kerbside.cli.options import (
    Arguments,
    key_value_option,
    command,
    path_option,
    option,
)
from kerbside.models.anomalies import AnomalyModel
from kerbside.models.base import StoredModel
from kerbside.models.cancellations import CancellationModel
from kerbside.models.durations import DurationModel
from kerbside.models.segments import SegmentModel
from kerbside.sources.inputs import SCHEMAS, input_location
from kerbside.sources.scratch import checkpoint
from kerbside.sources.tables import open_snapshot_table, open_table

_MODELS = {
    "duration": DurationModel,
    "cancellation": CancellationModel,
    "segment": SegmentModel,
    "anomaly": AnomalyModel,
}
_MODEL_OPTIONS = (
    option("name", "which model", choices=list(_MODELS)),
    path_option("--model", "where the model is stored"),
    options.BRONZE,
)


@command(
    "query",
    option("name", "see `kerbside queries`", choices=list(QUERIES), metavar="NAME"),
    path_option(
        "--data", "a folder with the inputs, each as <table>.parquet", required=False
    ),
    key_value_option("--input", f"the location of one input: {', '.join(SCHEMAS)}"),
    key_value_option("--set", "a parameter of the query, such as zone=Europe/Paris"),
    path_option(
        "--table", "store the result here instead of showing it", required=False
    ),
)
def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a report, data quality check or model query."""
    query = QUERIES[args.name]
    default_inputs = (
        {name: input_location(args.data, name) for name in SCHEMAS} if args.data else {}
    )
    parameters = {name: _parse_parameter(query, name, text) for name, text in args.set}
    result = query(spark, default_inputs | dict(args.input), **parameters)
    if args.table:
        open_snapshot_table(spark, args.table, args.format).overwrite(result)
    else:
        result.show(truncate=False)


@command("train", *_MODEL_OPTIONS)
def train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on a bronze table and save it."""
    model, examples = _build_model_and_examples(spark, args)
    model.fit(examples)


@command("score", *_MODEL_OPTIONS, options.TABLE)
def score(spark: SparkSession, args: Arguments) -> None:
    """Score a bronze table with a saved model."""
    model, examples = _build_model_and_examples(spark, args)
    open_snapshot_table(spark, args.table, args.format).overwrite(
        model.predict(examples)
    )


def _parse_parameter(query: Query, name: str, text: str) -> object:
    """Convert `text` to the annotated type of the named query parameter."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    param_types = {parameter.name: parameter.annotation for parameter in parameters}
    if name not in param_types:
        raise SystemExit(
            f"{query.__name__} has no parameter {name}; it has {list(param_types)}"
        )
    return (
        date.fromisoformat(text)
        if param_types[name] is date
        else param_types[name](text)
    )


def _build_model_and_examples(
    spark: SparkSession, args: Arguments
) -> tuple[StoredModel, DataFrame]:
    model = _MODELS[args.name](spark, args.model)
    bronze = open_table(spark, args.bronze, schema=schemas.BRONZE_SCHEMA).read()
    return model, checkpoint(model.examples(bronze))
