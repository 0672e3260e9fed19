"""Train, maintain and query the movie recommender."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.plans.catalogue import all_queries
from reelkin.recommender import jobs, neighbours
from reelkin.recommender.inspection import validate_model
from reelkin.recommender.matrix import write_matrix
from reelkin.recommender.portable import publish_portable_model
from reelkin.recommender.publishing import publish_recommendations
from reelkin.recommender.scoring import (
    DEFAULT_TOP_K,
    rank_basket_movies,
    recommend_one_user,
)
from reelkin.recommender.store import load_model
from reelkin.recommender.updates import merge_watches, replace_baskets
from reelkin.session import build_session
from reelkin.settings import Settings
from reelkin.sources.parquet import read_parquet, store_parquet
from reelkin.sources.tables import SCHEMAS

_OPTIONS = {
    "log": {"dest": "log_path", "help": "text log: a file, a folder or a glob pattern"},
    "model": {"dest": "model_folder", "help": "folder of the stored model"},
    "feature-count": {"type": int, "help": "number of hash buckets"},
    "partitions": {"type": int, "help": "number of partitions to parse the log in"},
    "strict": {"action": argparse.BooleanOptionalAction, "help": "fail on a bad line"},
    "input": {"required": True, "help": "Parquet table to read"},
    "output": {"help": "Parquet table to write; without it the first rows are printed"},
    "folder": {"required": True, "help": "folder for the job's tables"},
    "matrix": {
        "required": True,
        "help": "Parquet table of matrix entries (i, j, value)",
    },
    "vectors": {"required": True, "help": "Parquet table of (user_id, features)"},
    "of": {"choices": ["movies", "users"], "default": "movies", "help": "what to rank"},
    "batch": {
        "required": True,
        "help": "name under which these watches are merged just once",
    },
    "count": {"type": int, "default": DEFAULT_TOP_K, "help": "movies per list"},
    "user": {"type": int, "help": "stored user; without it one is drawn at random"},
    "seed": {"type": int, "default": 42, "help": "seed for drawing a user"},
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "data": {"required": True, "help": "folder of the input tables"},
}
_OVERRIDES = ("log_path", "model_folder", "feature_count", "partitions", "strict")


class Commands:
    """Subcommand handlers. Method docstrings supply the help text and ``OPTIONS`` the options."""

    OPTIONS = {
        "ingest": "log folder strict partitions",
        "train": "log model feature-count strict partitions",
        "check": "model output",
        "user": "model user seed count output",
        "run": "log model feature-count strict partitions seed count output",
        "requests": "model input output",
        "baskets": "model input count output",
        "ranking": "model input of output",
        "imported": "matrix vectors input count output",
        "similarities": "model folder",
        "lookup": "folder input count output",
        "export": "model folder",
        "publish": "model folder count",
        "merge": "model input batch",
        "change": "model input",
        "query": "name data output",
    }

    def __init__(self, spark: SparkSession, settings: Settings, args: Namespace):
        self.spark = spark
        self.settings = settings
        self.args = args

    def ingest(self) -> None:
        """Parse the text log into typed user-movie pairs and quarantine malformed lines."""
        jobs.ingest(
            self.spark,
            self.settings.required("log_path"),
            self.args.folder,
            strict=self.settings.strict,
            partitions=self.settings.partitions,
        )

    def train(self) -> None:
        """Train on the text log and store the model."""
        jobs.train(self.spark, settings=self.settings)

    def check(self) -> DataFrame:
        """Verify and summarise the stored model."""
        return validate_model(load_model(self.spark, self._model_folder))

    def user(self) -> DataFrame:
        """Recommend for one stored user."""
        args = self.args
        if args.user is None:
            return jobs.score_random_user(
                self.spark, self._model_folder, args.count, args.seed
            )
        return recommend_one_user(
            load_model(self.spark, self._model_folder), args.user, args.count
        )

    def run(self) -> DataFrame:
        """Train, store, reload and recommend for a random user."""
        return jobs.train_and_score(
            self.spark, self.settings, self.args.count, self.args.seed
        )

    def requests(self) -> DataFrame:
        """Score a table of recommendation requests for stored users."""
        return jobs.score_requests(self._model_folder, self._input("rec_requests"))

    def baskets(self) -> DataFrame:
        """Recommend for a table of new baskets."""
        return jobs.score_baskets(
            self._model_folder, self._input("new_baskets"), self.args.count
        )

    def ranking(self) -> DataFrame:
        """Rank all movies, or all stored users, for a table of new baskets."""
        rank_fn = (
            rank_basket_movies
            if self.args.of == "movies"
            else neighbours.rank_basket_users
        )
        return rank_fn(
            load_model(self.spark, self._model_folder), self._input("new_baskets")
        )

    def imported(self) -> DataFrame:
        """Score a table of requests using a matrix and vectors imported from another job."""
        args = self.args
        requests = self._input("rec_requests")
        return jobs.score_imported(args.matrix, args.vectors, requests, args.count)

    def similarities(self) -> None:
        """Write all pairwise user cosine similarities and the user-movie matrix."""
        model = load_model(self.spark, self._model_folder)
        neighbours.store_all_pairs(model.user_vectors, f"{self.args.folder}/pairs")
        write_matrix(model.matrix.cells, f"{self.args.folder}/matrix")

    def lookup(self) -> DataFrame:
        """Score a table of requests using precomputed similarities."""
        pairs_path, matrix_path = (
            f"{self.args.folder}/{table}" for table in ("pairs", "matrix")
        )
        return jobs.score_from_pairs(
            pairs_path, matrix_path, self._input("rec_requests"), self.args.count
        )

    def export(self) -> None:
        """Export the stored model in Spark ML formats for use without this library."""
        model = load_model(self.spark, self._model_folder)
        publish_portable_model(
            model.matrix.cells, self.args.folder, model.feature_count
        )

    def publish(self) -> None:
        """Publish recommendations for all users, resuming any incomplete run."""
        model = load_model(self.spark, self._model_folder)
        publish_recommendations(model, self.args.folder, self.args.count)

    def merge(self) -> None:
        """Add new watches to the stored model."""
        merge_watches(self._model_folder, self._input("watches"), self.args.batch)

    def change(self) -> None:
        """Apply user upserts and deletes from a change feed to the stored model."""
        replace_baskets(self._model_folder, self._input("basket_changes"))

    def query(self) -> DataFrame:
        """Run a built-in query over a folder of input tables."""
        return all_queries()[self.args.name](self.spark, self.args.data)

    @property
    def _model_folder(self) -> str:
        return self.settings.required("model_folder")

    def _input(self, table: str) -> DataFrame:
        return read_parquet(self.spark, self.args.input, SCHEMAS[table])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelkin", description=__doc__)
    parser.add_argument(
        "--config", help="TOML file of settings, which options override"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, options in Commands.OPTIONS.items():
        help_text = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    base_settings = Settings.from_file(args.config) if args.config else Settings()
    settings = base_settings.overridden(
        **{name: getattr(args, name, None) for name in _OVERRIDES}
    )

    spark = build_session(settings.spark_options)
    result = getattr(Commands(spark, settings, args), args.command)()
    if result is None:
        return
    if args.output:
        store_parquet(result, args.output)
    else:
        result.show(truncate=80)
