"""Command-line interface: ``python -m tastemesh <job> ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tastemesh.models.factors import FactorBased
from tastemesh.operators.diversity import DiverseRecommender
from tastemesh.operators.holdout import Holdout
from tastemesh.operators.lists import (
    ItemBasedRecommender,
    PopularityRecommender,
    UserBasedRecommender,
)
from tastemesh.operators.user_cf import N_NEIGHBORS
from tastemesh.plans.evaluate import evaluate_files
from tastemesh.plans.graph import graph_files, read_graph
from tastemesh.plans.ingest import load_files, validate_files
from tastemesh.plans.profiles import export_profiles
from tastemesh.plans.recommend import recommend_files
from tastemesh.queries import get_all_queries
from tastemesh.session import create_session
from tastemesh.sources.deliveries import (
    LAYOUTS,
    Delivery,
    HiddenFile,
    resolve_input_path,
)

SHOWN_ROWS = 20
RECOMMENDERS = {
    "users": lambda args: UserBasedRecommender(args.neighbors),
    "diverse": lambda args: DiverseRecommender(args.neighbors),
    "items": lambda args: ItemBasedRecommender(),
    "popular": lambda args: PopularityRecommender(),
    "factors": lambda args: FactorBased(),
}


def _resolve_inputs(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    """Resolve each input path from its command-line option, falling back to the input directory."""
    paths = {}
    for layout in LAYOUTS:
        with suppress(FileNotFoundError):
            paths[layout.name] = getattr(args, layout.name) or resolve_input_path(
                spark, args.input_dir, layout
            )
    return paths


def _recommend(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the top five recommendations for each target user."""
    recommender = RECOMMENDERS[args.by](args)
    recommend_files(
        spark,
        _resolve_inputs(spark, args),
        args.output_dir,
        recommender,
        args.fill,
        args.single_file,
    )
    print(f"The lists are in {args.output_dir}/lists")
    return 0


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Score a recommender on held-out ratings."""
    recommender = RECOMMENDERS[args.by](args)
    holdout = Holdout(seed=args.seed)
    report = evaluate_files(
        spark,
        _resolve_inputs(spark, args),
        args.output_dir,
        recommender,
        holdout,
        args.fill,
    )
    metrics = report.select("map_at_5").first()
    print(
        f"MAP@5 = {metrics.map_at_5:.6f}"
        if metrics
        else "No user has enough liked items to be tested"
    )
    return 0


def _profiles(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the user, item and feature profiles."""
    export_profiles(spark, _resolve_inputs(spark, args), args.output_dir)
    print(f"The profiles are in {args.output_dir}")
    return 0


def _graph(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and save the full graph of users who share an item."""
    graph_files(spark, _resolve_inputs(spark, args), args.output_dir)
    print(f"The graph is in {args.output_dir}")
    return 0


def _links(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the given users' edges in a saved graph, by descending similarity."""
    users = spark.createDataFrame([(user,) for user in args.users], "user_id BIGINT")
    edges = read_graph(spark, args.graph_dir).links_of(users)
    return _output_result(
        edges.orderBy("user_id", edges.similarity.desc(), "neighbor_id"), args
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one kind of CSV file into a typed table."""
    layout = next(layout for layout in LAYOUTS if layout.name == args.kind)
    result = load_files(spark, args.source, args.output_dir, layout, args.strict)
    print(
        f"Loaded {result.rows.count()} rows and quarantined {result.quarantined.count()} lines"
    )
    return 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report hidden files and files with malformed lines or a missing header; exit with 1 if any are found."""
    try:
        invalid_files = validate_files(spark, _resolve_inputs(spark, args)).filter(
            "NOT loadable OR header_missing"
        )
    except HiddenFile as error:
        print(error)
        return 1
    if invalid_files.isEmpty():
        print("All files are sound")
        return 0
    invalid_files.orderBy("source", "file_name").show(SHOWN_ROWS, truncate=False)
    return 1


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a built-in query on a directory of Parquet tables."""
    return _output_result(get_all_queries()[args.name](spark, args.data_dir), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(SHOWN_ROWS)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemesh", description="Rating analytics and recommendation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(job, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if "input_dir" in path_args:
            for layout in LAYOUTS:
                subparser.add_argument(
                    f"--{layout.name}",
                    help=f"a file or folder of {layout.name}, if not in input_dir",
                )
        return subparser

    recommend = add_command(_recommend, "input_dir", "output_dir")
    recommend.add_argument(
        "--single-file",
        action="store_true",
        help="write the lists as one part; for small runs",
    )
    evaluate = add_command(_evaluate, "input_dir", "output_dir")
    evaluate.add_argument(
        "--seed",
        type=int,
        default=Holdout().seed,
        help="decides which users are tested",
    )
    for command in (recommend, evaluate):
        command.add_argument("--by", choices=RECOMMENDERS, default="users")
        command.add_argument(
            "--neighbors", type=int, default=N_NEIGHBORS, help="similar users who vote"
        )
        command.add_argument(
            "--no-fill",
            dest="fill",
            action="store_false",
            help="add no popular items to short lists",
        )
    add_command(_profiles, "input_dir", "output_dir")
    add_command(_graph, "input_dir", "output_dir")
    links = add_command(_links, "graph_dir")
    links.add_argument("users", type=int, nargs="+")
    load = add_command(_load, "source", "output_dir")
    load.add_argument(
        "--kind", choices=[layout.name for layout in LAYOUTS], default="ratings"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )
    add_command(_validate, "input_dir")
    query = add_command(_query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data_dir")
    for command in (links, query):
        command.add_argument(
            "--output",
            help="write the result to this new folder as Parquet instead of showing it",
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    return args.job(create_session(), args)
