"""CLI for running streaming jobs, queries, dashboard requests and table compaction."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.catalog import JOBS, QUERIES, TABLES
from tillstream.plans.dashboard.live import REQUESTS, Dashboard
from tillstream.session import build_session
from tillstream.streaming.runtime import Job


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid parameters print an error message and exit with status 2."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="A real-time retail warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(command=handler)
        if choices:
            subparser.add_argument(
                "name",
                choices=choices,
                metavar="NAME",
                help="one of those that 'list' shows",
            )
        return subparser

    add_command("list", _cmd_list)
    run = add_command("run", _cmd_run, list(JOBS))
    query = add_command("query", _cmd_query, list(QUERIES))
    ask = add_command("ask", _cmd_ask, REQUESTS)
    compact = add_command("compact", _cmd_compact, list(TABLES))

    run.add_argument(
        "--input", required=True, help="a folder of feeds, or kafka://host:port"
    )
    run.add_argument(
        "--output", required=True, help="the folder for tables and published topics"
    )
    run.add_argument(
        "--state",
        required=True,
        help="the folder for checkpoints; use it again to resume",
    )
    run.add_argument(
        "--follow",
        action="store_true",
        help="keep polling instead of stopping when caught up",
    )
    run.add_argument(
        "--final",
        action="store_true",
        help="declare that the input has ended, so that nothing waits",
    )
    run.add_argument(
        "--batch-limit",
        type=int,
        help="the most files, or Kafka records, per feed and micro-batch",
    )
    query.add_argument("--input", required=True, help="a folder of feeds")
    for subparser in (ask, compact):
        subparser.add_argument(
            "--tables", required=True, help="the output folder of the streaming jobs"
        )
    for subparser in (run, query, ask):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="PARAMETER=VALUE",
            dest="parameters",
        )
    for subparser in (query, ask):
        subparser.add_argument(
            "--to", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            help="without --to, print only this many rows instead of all",
        )
    return parser


def _cmd_list(options: argparse.Namespace) -> None:
    """Show the names of all jobs, tables, dashboard requests and queries."""
    print("Jobs:", *JOBS, sep="\n  ")
    print("Tables:", *TABLES, sep="\n  ")
    requests = {name: getattr(Dashboard, name) for name in REQUESTS}
    for heading, functions in (
        ("Dashboard requests:", requests),
        ("Queries:", QUERIES),
    ):
        print(
            heading,
            *[
                f"{name}: {_docstring_summary(function)}"
                for name, function in functions.items()
            ],
            sep="\n  ",
        )


def _cmd_run(options: argparse.Namespace) -> None:
    """Run a streaming job, or resume it from its checkpoint."""
    stages = JOBS[options.name]
    if len(stages) == 1 and callable(stages[0]):
        stages = (_bind_parameters(stages[0], options.parameters, supplied=1),)
    elif options.parameters:
        raise ValueError(f"{options.name} takes no parameters")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    spark = build_session(options.name)
    locations = options.input, options.output, options.state
    Job(spark, *locations, options.follow, options.batch_limit, options.final).run(
        *stages
    )


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a query over all data in the input feeds."""
    query = _bind_parameters(QUERIES[options.name], options.parameters, supplied=2)
    _output_result(query(build_session(options.name), options.input), options)


def _cmd_ask(options: argparse.Namespace) -> None:
    """Run a dashboard request against the streaming jobs' output tables."""
    request = _bind_parameters(
        getattr(Dashboard, options.name), options.parameters, supplied=1
    )
    _output_result(
        request(Dashboard(build_session("dashboard"), options.tables)), options
    )


def _cmd_compact(options: argparse.Namespace) -> None:
    """Compact a table once its job has caught up and stopped, and print the superseded folders."""
    table = TABLES[options.name].at(build_session("compact"), options.tables)
    for folder in table.compact().superseded():
        print(folder)


def _bind_parameters(
    function: Callable, assignments: Sequence[str], supplied: int
) -> Callable:
    """Bind ``name=value`` assignments to a function, parsing values of non-string parameters as JSON.

    The first ``supplied`` parameters are left unbound for the caller to pass.
    """
    bindable_params = dict(
        list(inspect.signature(function).parameters.items())[supplied:]
    )
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in bindable_params:
            raise ValueError(
                f"unknown parameter {name!r}; known are: {', '.join(bindable_params) or 'none'}"
            )
        kwargs[name] = (
            raw_value
            if bindable_params[name].annotation in (str, str | None)
            else json.loads(raw_value)
        )
    required = [
        name
        for name, parameter in bindable_params.items()
        if parameter.default is parameter.empty
    ]
    if missing := [name for name in required if name not in kwargs]:
        raise ValueError(f"missing parameters: {', '.join(missing)}")
    return partial(function, **kwargs)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.to:
        result_df.write.parquet(options.to)
        return
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    output_df = result_df if options.rows is None else result_df.limit(options.rows + 1)
    for row_index, (line,) in enumerate(output_df.select(row_json).toLocalIterator()):
        if row_index == options.rows:
            print(
                f"There are more than the {options.rows} rows shown.", file=sys.stderr
            )
        else:
            print(line)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
