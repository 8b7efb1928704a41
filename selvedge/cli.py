"""Run Selvedge's jobs and reports from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from selvedge.models import demand, pricing, segments
from selvedge.models.registry import ModelRegistry
from selvedge.operators.inference import load_placeholder_writer
from selvedge.operators.supply import forecast_position
from selvedge.plans import advice, artifacts, audit, entities, gold, indexing, merge
from selvedge.plans.refresh import LAYERS, refresh
from selvedge.queries import get_query_catalogue
from selvedge.search.encoding import load_hashing_encoder
from selvedge.search.retrieval import retrieve_index_hits
from selvedge.session import build_session
from selvedge.sources.files import FEED_FORMATS, read_table, table_path
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.scratch import materialize, scratch_scope
from selvedge.sources.synthetic import generate_feeds
from selvedge.streaming.reviews import ApprovalStages, RequestChecks
from selvedge.streaming.social import DailySentiment, SocialIngest
from selvedge.streaming.supply import CurrentStock, SupplyPosition
from selvedge.streaming.tasks import TaskAnswers
from selvedge.streaming.trends import TrendCounts

STREAM_JOBS = {
    job.name: job
    for job in (
        SocialIngest,
        DailySentiment,
        TrendCounts,
        CurrentStock,
        SupplyPosition,
        RequestChecks,
        ApprovalStages,
        TaskAnswers,
    )
}
_MAX_DISPLAY_ROWS = 25


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        report = args.run(spark, args)
        if report is not None:
            report.show(_MAX_DISPLAY_ROWS, truncate=60)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write five invented feeds to a new folder."""
    for name, feed in generate_feeds(
        spark, date.today(), args.scale, args.seed
    ).items():
        feed.write.parquet(table_path(args.data, name))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build bronze, silver and gold from the feeds, or finish the run that was stopped."""
    lakehouse = _lakehouse(spark, args)
    refresh(lakehouse, args.data, args.format, args.until)
    return audit.count_table_rows(lakehouse, LAYERS[: LAYERS.index(args.until) + 1])


def _apply(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Log a delivery of decisions, merge one of trend signals or archive changes, or hand out new chat files."""
    lakehouse = _lakehouse(spark, args)
    jobs = {
        "decisions_raw": partial(gold.record_decisions, lakehouse),
        "trend_signals_raw": partial(merge.merge_trend_signals, lakehouse),
        "document_changes": indexing.archive_index(
            lakehouse, args.encoder
        ).apply_changes,
        "session_artifacts": partial(artifacts.deliver_new_artifacts, lakehouse),
    }
    return jobs[args.table](read_table(spark, args.data, args.table))


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the gold collections, materials and garments, given the folder with the requests and their SKUs."""
    requests, links = (
        read_table(spark, args.data, name)
        for name in ("collection_requests", "collection_skus")
    )
    entities.refresh(_lakehouse(spark, args), requests, links)


def _review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Consult the specialists about the requests, and store their answers and any model errors in gold."""
    lakehouse = _lakehouse(spark, args)
    read = partial(read_table, spark, args.data)
    requests = read("collection_requests")
    if args.about == "sustainability":
        return advice.assess_sustainability(
            lakehouse, requests, read("document_changes"), args.model
        )
    if args.about == "forecast":
        positions = lakehouse.table("gold", "forecast_risk").read()
        return advice.generate_forecast_commentary(
            lakehouse, requests, read("collection_skus"), positions, args.model
        )
    if args.about == "modifications":
        return advice.generate_requested_revisions(
            lakehouse, requests, read("decisions_raw"), args.model
        )
    return advice.review_collections(lakehouse, requests, args.model).select(
        "collection_id", "reply"
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search the stored trend index for the brief of every request, and store the hits in gold."""
    lakehouse = _lakehouse(spark, args)
    index = indexing.trend_index(lakehouse, args.encoder)
    hits = retrieve_index_hits(
        read_table(spark, args.data, "collection_requests"), index
    )
    return lakehouse.table("gold", "trend_hits").overwrite(hits).read()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job = STREAM_JOBS[args.job](_lakehouse(spark, args))
    job.follow(args.data, args.every, args.files_per_batch).awaitTermination()


def _index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create or update the vector index of the gold trend documents."""
    return (
        indexing.sync_trend_index(_lakehouse(spark, args), args.encoder)
        .groupBy("change_type")
        .count()
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and register a model: on the stored sales, or for prices on the priced sales in the folder --data."""
    lakehouse = _lakehouse(spark, args)
    registry = ModelRegistry(lakehouse)
    sales = lakehouse.table("silver", "sales_history")
    if args.model == "demand":
        demand.train(sales.read(), _load_season_strength(lakehouse), registry)
    elif args.model == "segments":
        segments.train(materialize(segments.seasonal_profiles(sales.read())), registry)
    elif args.data:
        pricing.train(
            pricing.filter_valid_orders(
                read_table(spark, args.data, "priced_sales_raw")
            ),
            registry,
        )
    else:
        raise SystemExit(
            "The price model needs --data, the folder that holds priced_sales_raw."
        )
    return registry.runs().orderBy("registered_at", ascending=False)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the newest demand model's forecast, and the supply risk that follows from it, in gold."""
    lakehouse = _lakehouse(spark, args)
    model = demand.load_latest(ModelRegistry(lakehouse))
    if model is None:
        raise SystemExit("No demand model is registered. Run 'train demand' first.")
    sales, inventory = (
        lakehouse.table("silver", name).read()
        for name in ("sales_history", "inventory")
    )
    forecast = lakehouse.table("gold", "demand_forecast")
    forecast.overwrite(demand.forecast(sales, _load_season_strength(lakehouse), model))
    return (
        lakehouse.table("gold", "forecast_risk")
        .overwrite(forecast_position(forecast.read(), inventory))
        .read()
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query over a folder of tables; show its first rows or write all of them."""
    result = get_query_catalogue()[args.query](spark, args.data)
    return result.write.parquet(args.output) if args.output else result


def _lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, args.root, args.name)


def _load_season_strength(lakehouse: Lakehouse) -> DataFrame:
    return demand.season_strength(lakehouse.table("gold", "trends").read())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="selvedge", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    data, storage, encoding = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    data.add_argument("--data", required=True, help="folder of input files")
    storage.add_argument(
        "--root", required=True, help="storage location of the lakehouse"
    )
    storage.add_argument("--name", help="prefix of its catalog namespaces")
    encoding.add_argument(
        "--encoder",
        type=resolve_name,
        default=load_hashing_encoder,
        help="module:loader",
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    generate = command(_generate, data)
    generate.add_argument("--scale", type=int, default=1)
    generate.add_argument("--seed", type=int, default=0)
    batch = command(_refresh, data, storage)
    batch.add_argument("--format", choices=FEED_FORMATS, default="parquet")
    batch.add_argument("--until", choices=LAYERS, default="gold")
    command(_apply, data, storage, encoding).add_argument(
        "table",
        choices=(
            "decisions_raw",
            "trend_signals_raw",
            "document_changes",
            "session_artifacts",
        ),
    )
    command(_curate, data, storage)
    review = command(_review, data, storage)
    review.add_argument(
        "--about",
        choices=("collections", "sustainability", "forecast", "modifications"),
    )
    review.add_argument(
        "--model",
        type=resolve_name,
        default=load_placeholder_writer,
        help="module:loader",
    )
    command(_search, data, storage, encoding)
    stream = command(_stream, data, storage)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    command(_index, storage, encoding)
    train = command(_train, storage)
    train.add_argument("model", choices=("demand", "segments", "price"))
    train.add_argument("--data", help="folder of input files")
    command(_forecast, storage)
    query = command(_query, data)
    query.add_argument(
        "query",
        choices=get_query_catalogue(),
        metavar="query",
        help="one of: %(choices)s",
    )
    query.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
