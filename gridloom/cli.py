"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from gridloom.jobs import documents, factors, graphs, text, write_log
from gridloom.session import build_session
from gridloom.streaming import cells as cell_streams
from gridloom.streaming import graphs as graph_streams
from gridloom.streaming import tiles as tile_streams

JOBS = (
    text.multiply_by_vector,
    text.multiply_dense,
    text.multiply_sparse_text,
    text.check_shallow_file,
    text.square_row_file,
    text.profile_tiles,
    text.ingest_cells,
    documents.multiply_sparse,
    documents.generate_random,
    documents.load_store,
    documents.compare_store,
    documents.restore_store,
    graphs.check_shallow,
    graphs.square_row,
    graphs.build_adjacency,
    graphs.partition_graph,
    factors.factor_symmetric,
    factors.solve_with_factor,
    write_log.compact_log,
    write_log.export_text,
    write_log.export_documents,
    write_log.store_product,
    write_log.refresh_product,
    cell_streams.follow_cells,
    cell_streams.follow_matvec,
    cell_streams.follow_write_stats,
    tile_streams.follow_tile_fullness,
    graph_streams.follow_adjacency,
    graph_streams.follow_shallow_verdicts,
    graph_streams.follow_two_hop_walks,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="gridloom", description="Matrix and graph jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        # Skip keyword-only parameters: they take objects that can only be passed programmatically.
        for parameter in (
            param for param in parameters if param.kind != param.KEYWORD_ONLY
        ):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    n_rows = arguments.pop("show")
    try:
        result = job(build_session(f"gridloom {job.__name__}"), **arguments)
    except (FileExistsError, ValueError) as error:
        raise SystemExit(f"gridloom: {error}") from error
    if n_rows > 0:
        result.show(n_rows, truncate=False)


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif parameter.annotation is datetime:
        kwargs = {"type": datetime.fromisoformat}
    else:
        kwargs = {"type": parameter.annotation}
    if parameter.default is inspect.Parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}
