"""The command line: run the article job, search its index, or run any ready-made query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from corpusflow.jobs.dumps import DumpJob, index_dumps
from corpusflow.operators.profiles import STAGES
from corpusflow.plans import articles, companies, feeds, lookups, stocks, vectors, web
from corpusflow.session import session_builder
from corpusflow.sources.catalog import Warehouse

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the predefined queries in ``corpusflow.plans``, keyed by name."""
    return public_functions(articles, feeds, vectors, web, companies, stocks, lookups)


def public_functions(*modules: ModuleType) -> dict[str, Query]:
    """Return the modules' public functions, keyed by name, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command on the cluster configured by ``spark-submit`` or the Spark defaults."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("corpusflow").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.run(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="corpusflow", description=__doc__)
    parser.add_argument("--quiet", action="store_true", help="do not log progress")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--location", required=True, help="folder that holds the job's tables"
    )
    warehouse_parser.add_argument(
        "--schema", default="wiki", help="catalog schema that names the tables"
    )

    index_parser = commands.add_parser(
        "index-dumps", parents=[warehouse_parser], help="index new XML dumps"
    )
    index_parser.add_argument(
        "--dumps", required=True, help="folder of dump_date=YYYY-MM-DD folders"
    )
    index_parser.set_defaults(run=_index_dumps)

    search_parser = commands.add_parser(
        "search", parents=[warehouse_parser], help="search the indexed dumps"
    )
    search_parser.add_argument("queries", nargs="+", metavar="QUERY")
    search_parser.add_argument("--results", type=int, default=5, help="hits per query")
    search_parser.set_defaults(run=_search)

    query_parser = commands.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_parser.add_argument("name", choices=available_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, print 20 rows"
    )
    query_parser.set_defaults(run=_query)

    commands.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _index_dumps(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(), options.schema, options.location)
    index_dumps(options.dumps, warehouse)
    pivoted_counts = (
        warehouse.read("stage_counts").groupBy("dump_date").pivot("stage", list(STAGES))
    )
    pivoted_counts.sum("row_count").orderBy("dump_date", ascending=False).show()


def _search(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    schema = "request_id long, search_query string"
    requests_df = spark.createDataFrame(enumerate(options.queries), schema)
    job = DumpJob(Warehouse(spark, options.schema, options.location))
    hits_df = job.search(requests_df, options.results).orderBy("request_id", "rank")
    display_df = hits_df.select("request_id", "rank", "score", "title", "chunk_text")
    display_df.show(len(options.queries) * options.results, truncate=80)


def _query(options: argparse.Namespace) -> None:
    result_df = available_queries()[options.name](_get_spark_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, query in available_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()
