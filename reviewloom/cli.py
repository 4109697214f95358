"""Clean product reviews, report on them and recommend products."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators.lists import LIST_LENGTH
from reviewloom.plans import (
    collaborative,
    ingest,
    modelling,
    preparation,
    ready_answers,
    reporting,
    review_store,
    serving,
    similarity,
    updates,
)
from reviewloom.session import session_builder
from reviewloom.sources.store import MissingTableError, Store
from reviewloom.sources.tables import read_table, stream_table
from reviewloom.streaming import answering, monitoring, reviews
from reviewloom.streaming.runner import await_all

JOB_MODULES = (
    ingest,
    preparation,
    reporting,
    serving,
    ready_answers,
    similarity,
    collaborative,
    modelling,
    updates,
    reviews,
    monitoring,
    answering,
)

_INTERVAL = {
    "help": 'look for input this often, e.g. "1 minute"; without it, stop once it is read'
}
_LENGTH = {"type": int, "default": LIST_LENGTH, "help": "length of the list"}


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs that take a session and a folder of input tables, by name."""
    signatures = (["spark", "data_dir"], ["spark", "data_dir", "output"])
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and not name.startswith("_")
        and _parameters(job) in signatures
    }


def export(spark: SparkSession, csv_path: str, output_path: str) -> None:
    """Clean review CSV files and write them, with integer ids, as three CSV folders."""
    ingest.export_reviews(spark, csv_path, output_path)


def load(
    spark: SparkSession,
    csv_path: str,
    store: str,
    parts: list[str],
    stop_words: str | None,
    multi_line: bool,
) -> None:
    """Load review CSV files into a store, with the catalogue, the title index and the model."""
    words = spark.read.text(stop_words).toDF("word").distinct() if stop_words else None
    ingest.load_store(
        Store(spark, store), csv_path, parts, multi_line, stop_words=words
    )


def update(
    spark: SparkSession, store: str, data_dir: str, retrain_iterations: int
) -> None:
    """Add the new reviews of a folder's review_feed table to a store and all of its parts."""
    feed = read_table(spark, data_dir, "review_feed")
    review_store.apply_feed(Store(spark, store), feed, retrain_iterations)


def recommend(spark: SparkSession, store: str, user_id: str, length: int) -> None:
    """Show a user's recommendations from a store."""
    answer = review_store.open_recommender(Store(spark, store)).for_user(
        user_id, length
    )
    answer.drop("request_id", "user_id").show(length, truncate=60)


def similar(spark: SparkSession, store: str, product_id: str, length: int) -> None:
    """Show the products of a store whose titles are closest to a given product's."""
    answer = review_store.open_recommender(Store(spark, store)).similar_to(
        product_id, length
    )
    answer.drop("request_id", "query_product_id").show(length, truncate=60)


def publish(spark: SparkSession, store: str, answers: str, length: int) -> None:
    """Write the lists of all users and products of a store to another store, for lookups."""
    recommender = review_store.open_recommender(Store(spark, store))
    ready_answers.publish_answers(Store(spark, answers), recommender, length)


def lookup(spark: SparkSession, answers: str, key: str, product: bool) -> None:
    """Show the published list of one user or product, without any search."""
    look_up = ready_answers.similar_to if product else ready_answers.for_user
    answer = look_up(Store(spark, answers), key).drop("kind", "request_key")
    print(answer.toPandas().to_string(index=False, max_colwidth=60))


def report(spark: SparkSession, store: str, output: str) -> None:
    """Write the statistics of a store's reviews to another store, and show their first rows."""
    published = Store(spark, output)
    reporting.write_report(
        published, review_store.open_recommender(Store(spark, store))
    )
    for name in reporting.REPORT_KEY_COLUMNS:
        print(name)
        published.read(name).show(10, truncate=60)


def watch(
    spark: SparkSession, csv_path: str, output_path: str, interval: str | None
) -> None:
    """Clean review CSV files as they land in a folder."""
    await_all([reviews.clean_files(spark, csv_path, output_path, interval)])


def serve(
    spark: SparkSession, store: str, data_dir: str, output: str, interval: str | None
) -> None:
    """Answer a folder's user and product requests as they land, while its feed retrains a store."""
    feed, users, products = (
        stream_table(spark, data_dir, name)
        for name in ("review_feed", "user_requests", "product_requests")
    )
    streams = answering.retrain_and_serve(
        feed, users, store, f"{output}/users", interval
    )
    await_all(
        [
            *streams,
            answering.serve_products(products, store, f"{output}/products", interval),
        ]
    )


def run(
    spark: SparkSession, job: str, data_dir: str, store: str | None, result: str | None
) -> None:
    """Run one job over a folder of input tables, and show or write what it returns."""
    function = table_jobs()[job]
    if store and "output" not in _parameters(function):
        raise SystemExit(f"{job} stores nothing; use --result to keep what it returns.")
    rows = function(spark, data_dir, store) if store else function(spark, data_dir)
    if result:
        rows.write.parquet(result)
    else:
        rows.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. A command's parameters are positional unless given as options."""
    parser = argparse.ArgumentParser(prog="reviewloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, **options: dict) -> argparse.ArgumentParser:
        purpose = command.__doc__
        own = commands.add_parser(command.__name__, help=purpose, description=purpose)
        own.set_defaults(command=command)
        for name in _parameters(command)[1:]:
            if name in options:
                own.add_argument(f"--{name.replace('_', '-')}", **options[name])
            elif name == "job":
                own.add_argument(name, metavar=name, choices=table_jobs())
            else:
                own.add_argument(name)
        return own

    add(export)
    add(
        load,
        parts={
            "nargs": "*",
            "choices": review_store.PARTS,
            "default": review_store.SERVING_PARTS,
        },
        stop_words={
            "help": "text file with one word per line; Spark's English list without it"
        },
        multi_line={
            "action": "store_true",
            "help": "quoted fields may hold line breaks",
        },
    )
    add(
        update,
        retrain_iterations={
            "type": int,
            "default": 0,
            "help": "0 refits only the users",
        },
    )
    add(recommend, length=_LENGTH)
    add(similar, length=_LENGTH)
    add(publish, length=_LENGTH)
    add(
        lookup,
        product={
            "action": "store_true",
            "help": "the key is a product's, not a user's",
        },
    )
    add(report)
    add(watch, interval=_INTERVAL)
    add(serve, interval=_INTERVAL)
    runner = add(
        run,
        store={"help": "where a job that stores tables keeps them"},
        result={"help": "new Parquet folder for the job's result"},
    )
    runner.formatter_class = argparse.RawDescriptionHelpFormatter
    runner.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in table_jobs().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command in the active session, or else in a new one."""
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reviewloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        options.pop("command")(spark, **options)
    except MissingTableError as error:
        raise SystemExit(str(error)) from error


def _parameters(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
