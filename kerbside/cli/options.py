"""Command declaration helpers and shared CLI options."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from kerbside.plans.refresh import TaskResult, RetryPolicy
from kerbside.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from kerbside.streaming.runs import StreamRun

Arguments = argparse.Namespace
Option = tuple[str, dict]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. `run` takes a session and parsed arguments, and may return an exit code."""

    name: str
    options: Sequence[Option]
    run: Callable[..., int | None]


def command(name: str, *options: Option) -> Callable[[Callable], Command]:
    """Declare a function as a command. Its docstring becomes the help text."""
    return lambda handler: Command(name, options, handler)


def option(name: str, text: str, **kwargs) -> Option:
    """Return the name and keyword arguments to pass to `ArgumentParser.add_argument`."""
    return name, {"help": text, **kwargs}


def path_option(name: str, text: str, required: bool = True) -> Option:
    """Define an option that takes a path."""
    return option(name, text, required=required, metavar="PATH")


def key_value_option(name: str, text: str) -> Option:
    """Define a repeatable NAME=VALUE option."""

    # argparse shows this function's name in its "invalid ... value" error message.
    def assignment(raw_value: str) -> tuple[str, str]:
        key, value = raw_value.split("=", 1)
        return key, value

    return option(
        name, text, type=assignment, action="append", default=[], metavar="NAME=VALUE"
    )


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a `timedelta`."""
    return timedelta(seconds=float(text))


BRONZE = path_option("--bronze", "the bronze table")
SILVER = path_option("--silver", "the silver table")
TABLE = path_option("--table", "the table to write")
ROOT = path_option("--root", "the folder that holds bronze/, silver/ and gold/")
EVENTS = path_option(
    "--events", "a handed-in batch of events; a path is taken in only once"
)
RETRY_WAIT = option(
    "--retry-wait", "seconds before a retry", type=seconds, default=RetryPolicy.wait
)
TOPIC_OPTIONS = (
    option(
        "--topic",
        "kafka://SERVERS/NAME, or a folder of Parquet messages",
        required=True,
    ),
    key_value_option("--option", "a setting for the connector or the file reader"),
)
RUN_OPTIONS = (
    path_option("--checkpoint", "where the stream records its progress"),
    option(
        "--until-caught-up", "stop once everything present is read", action="store_true"
    ),
    option(
        "--interval",
        "seconds between micro-batches",
        type=seconds,
        default=timedelta(0),
    ),
)


def topic(args: Arguments, num_partitions: int | None = None) -> Topic:
    """Build a Kafka or folder-backed topic from the parsed `TOPIC_OPTIONS`."""
    if not args.topic.startswith("kafka://"):
        return FolderTopic(args.topic, options=dict(args.option))
    servers, _, name = args.topic.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC, num_partitions, dict(args.option))


def build_stream_run(args: Arguments) -> StreamRun:
    """Build a `StreamRun` from the parsed `RUN_OPTIONS`."""
    return StreamRun(args.checkpoint, args.until_caught_up, args.interval)


def report(results: list[TaskResult]) -> int:
    """Print the status of each refresh task and return the exit code."""
    for result in results:
        status = "refreshed" if result.succeeded else "NOT refreshed"
        print(
            f"{result.table_name}: {status} after {result.attempts} attempt(s)",
            flush=True,
        )
    return 0 if all(result.succeeded for result in results) else 1
