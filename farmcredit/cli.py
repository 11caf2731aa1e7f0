"""Command-line interface: ``python -m farmcredit <job> [options]``. Options are derived from job parameters."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from farmcredit.catalog import get_jobs
from farmcredit.session import build_session
from farmcredit.sources.tables import Table

_OPTION_HELP = {
    "data_dir": "folder of the raw tables",
    "output_dir": "folder for the job's tables; if it may be left out, a new one under spark.checkpoint.dir is used",
    "gold_dir": "folder in which gold was published; without it, scores are worked out from the raw reports",
    "landing_dir": "folder in which files arrive",
    "model_path": "a node table, a saved model, or a mark such as best_default_model",
    "nodes_path": "where to publish the node table",
    "model_name": "name under which scoring jobs will look for the model",
}


def _is_json_config_class(option_type: type) -> bool:
    """Return whether a type is a dataclass loadable from JSON. Callable fields, such as text generators, prevent it."""
    if not dataclasses.is_dataclass(option_type):
        return False
    return all(
        get_origin(field.type) is not Callable
        for field in dataclasses.fields(option_type)
    )


def _get_option_parser(annotation: type) -> Callable[[str], object] | None:
    """Return the parser for an option type, or None if unsupported. Sequences, mappings and configs use JSON."""
    option_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if option_type in (str, int, float):
        return option_type
    if get_origin(option_type) in (Sequence, Mapping):
        return json.loads
    if _is_json_config_class(option_type):
        return lambda text: option_type(**json.loads(text))
    return None


def _add_options(
    subparser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    for name, parameter in signature.parameters.items():
        if parse_option := _get_option_parser(parameter.annotation):
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=parse_option,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=_OPTION_HELP.get(name)
                or f"default: {json.dumps(parameter.default, default=dataclasses.asdict)}",
            )
    if signature.return_annotation is not StreamingQuery:
        subparser.add_argument(
            "--save-as",
            help="publish the result as a table at this path instead of showing it",
        )


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, defaulting to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="farmcredit", description="Farm credit scoring and loan assessment."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job_fn in (offered or get_jobs()).items():
        description = inspect.getdoc(job_fn).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description),
            inspect.signature(job_fn),
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job, then await its streaming query, or save or show its batch result."""
    options = vars(build_parser(offered).parse_args(argv))
    job_fn = (offered or get_jobs())[options.pop("job")]
    table_path = options.pop("save_as", None)
    spark = build_session()
    result = job_fn(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif table_path:
        Table(spark, table_path).replace(result)
    else:
        result.show()
