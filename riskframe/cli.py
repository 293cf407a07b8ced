"""Run a job under a storage root, or a query over a folder of tables."""

import argparse
import importlib
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import (
    deliveries,
    etl,
    evaluation,
    monitoring,
    retraining,
    serving,
    vocabulary,
)
from riskframe.jobs.training import TrainingRun
from riskframe.operators.scoring import StoredModel
from riskframe.operators.training import Boosting
from riskframe.policy import BOOSTING_ROUNDS, CAPTURE_SUFFIX, TRAINING_PARTITIONS
from riskframe.runtime import build_session, collect_small
from riskframe.schemas import TABLES
from riskframe.sources import files
from riskframe.sources.baseline import feature_names, read_baseline, read_constraints
from riskframe.sources.lake import Lake
from riskframe.sources.layers import compact_layer, has_layer
from riskframe.sources.raw import number_lines, read_lines
from riskframe.sources.registry import Registry
from riskframe.streaming.archive import start_capture_archive
from riskframe.streaming.common import line_stream, table_stream
from riskframe.streaming.layers import start_applications_to_gold, start_history_rollup
from riskframe.streaming.monitoring import start_file_verdicts, start_hourly_drift
from riskframe.streaming.routes import start_pairing
from riskframe.streaming.scoring import start_scoring

# Input table for each stream; None for streams that read lines from capture files.
_STREAM_INPUTS = {
    "scoring": "scoring_requests",
    "pairing": "ab_calls",
    "history": "bureau_credits",
    "applications": "applications",
    "hourly-drift": None,
    "file-verdicts": None,
    "archive": None,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and print its summary, if any, as JSON."""
    options = vars(_parser().parse_args(argv))
    result = options.pop("command")(
        SparkSession.getActiveSession() or build_session(), **options
    )
    if isinstance(result, dict):
        print(json.dumps(result, ensure_ascii=False))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_job(name: str, command: Callable, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument("--root", required=True, help="the storage root")
        return subparser

    def add_boosting_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--trees", type=int, default=BOOSTING_ROUNDS, dest="rounds"
        )
        subparser.add_argument(
            "--parts",
            type=int,
            default=TRAINING_PARTITIONS,
            help="the least number of tasks of a fit",
        )

    add_job(
        "bronze-to-silver",
        etl.bronze_to_silver,
        "clean the raw applications and roll up the raw credit history",
    )
    add_job("silver-to-gold", etl.silver_to_gold, "join the Silver tables into Gold")
    etl_cmd = add_job("raw-to-gold", etl.raw_to_gold, "run both of the above")
    etl_cmd.add_argument(
        "--run-id", required=True, help="repeat it to resume a stopped run"
    )
    merge_cmd = add_job(
        "merge-feed",
        _merge_feed,
        "carry bureau deliveries into the history, Silver, Gold and the scores",
    )
    merge_cmd.add_argument(
        "--feed", required=True, help="a folder of delivered CSV files"
    )

    add_job(
        "compact",
        _compact,
        "fold the updates of all keyed tables into whole copies, which are faster to read",
    )
    rare_cmd = add_job(
        "group-rare",
        vocabulary.group_rare_categories,
        "encode all but the frequent categories as Other",
    )
    rare_cmd.add_argument("columns", nargs="+", help="text columns of Gold")

    train_cmd = add_job(
        "train", _train, "train on Gold, evaluate, and register the model if it passes"
    )
    train_cmd.add_argument(
        "--run-id",
        required=True,
        help="names the model; repeat it to resume a stopped run",
    )
    add_boosting_args(train_cmd)
    register_cmd = add_job(
        "register-stored",
        _register_stored_models,
        "evaluate models trained elsewhere; register those that pass",
    )
    register_cmd.add_argument(
        "--trees", required=True, help="a Parquet table of their trees"
    )
    register_cmd.add_argument(
        "--matrix", required=True, help="headerless CSV files of test rows, label first"
    )
    decide_cmd = add_job(
        "decide", _set_approval_status, "approve or reject a registered model"
    )
    decide_cmd.add_argument("--version", type=int, required=True)
    decide_cmd.add_argument("decision", choices=["approve", "reject"])

    add_job(
        "baseline",
        monitoring.generate_baseline,
        "profile Gold for monitoring; the first run fixes the request format",
    )
    serve_cmd = add_job(
        "serve", _serve, "answer requests of both routes with the approved model"
    )
    serve_cmd.add_argument(
        "--requests", required=True, help="a Parquet table of requests"
    )
    serve_cmd.add_argument(
        "--run-id",
        help="names the captures; repeating it replaces them instead of logging them twice",
    )
    serve_cmd.add_argument("--capture-percent", type=float, default=100)
    add_job(
        "score-portfolio",
        _score_portfolio,
        "score all raw applications with the approved model",
    )

    drift_cmd = add_job("check-drift", _check_drift, "judge the newest capture file")
    drift_cmd.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="an ISO time, by default in UTC",
    )
    drift_cmd.add_argument(
        "--retrain", action="store_true", help="run the training flow if there is drift"
    )
    add_boosting_args(drift_cmd)
    retrain_cmd = add_job(
        "settle-requests",
        _process_pending_requests,
        "retrain for the fresh requests of the file-verdicts stream",
    )
    retrain_cmd.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="an ISO time, by default in UTC",
    )
    add_boosting_args(retrain_cmd)
    monitor_cmd = add_job(
        "monitor-constraints",
        _monitor_constraints,
        "write a violation report for each hour of captures",
    )
    monitor_cmd.add_argument(
        "--hours",
        type=float,
        help="how far to look back; by default over the whole log",
    )

    stream_cmd = add_job(
        "stream", _stream, "work off the files that have arrived for a streaming job"
    )
    stream_cmd.add_argument("name", choices=_STREAM_INPUTS)
    stream_cmd.add_argument(
        "--source",
        help="the folder in which files arrive; for captures, by default the root's log",
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query_cmd = subparsers.add_parser(
        "query", help="run one of the queries in riskframe.plans"
    )
    query_cmd.set_defaults(command=_query)
    query_cmd.add_argument(
        "query",
        type=_find_query,
        help="module and function, such as drift.drift_episodes",
    )
    query_cmd.add_argument(
        "--data-dir", required=True, help="the folder of input tables"
    )
    query_cmd.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def _merge_feed(spark: SparkSession, root: str, feed: str) -> dict:
    if not has_layer(spark, Lake(root).credits):
        deliveries.store_credits(etl.read_bronze(spark, root)[1], root)
    lines = number_lines(read_lines(spark, feed, ".csv")).withColumnRenamed(
        "modified_at", "delivered_at"
    )
    accepted, quarantined = deliveries.ingest_feed(lines, root)
    with deliveries.merge_credits(accepted, root) as merge:
        merge.refresh_layers()
        if has_layer(spark, Lake(root).scores):
            merge.rescore(
                etl.read_bronze(spark, root)[0], _load_portfolio_model(spark, root)
            )
    return {
        "accepted": accepted.count(),
        "quarantined": quarantined.count(),
        "applicants": merge.touched.count(),
    }


def _compact(spark: SparkSession, root: str) -> None:
    for path in Lake(root).updated_tables:
        compact_layer(spark, path)


def _train(spark: SparkSession, root: str, run_id: str, **boosting: int) -> dict:
    return asdict(TrainingRun(spark, root, run_id).run(Boosting(**boosting)))


def _register_stored_models(
    spark: SparkSession, root: str, trees: str, matrix: str
) -> dict:
    passing_reports = evaluation.register_passing(
        read_lines(spark, matrix), spark.read.parquet(trees), root
    )
    return {
        report.model_name: report.auc
        for report in collect_small(passing_reports, "stored models")
    }


def _set_approval_status(
    spark: SparkSession, root: str, version: int, decision: str
) -> None:
    Registry(spark, Lake(root).registry).decide(version, decision == "approve")


def _serve(
    spark: SparkSession,
    root: str,
    requests: str,
    run_id: str | None,
    capture_percent: float,
) -> None:
    requests_df = spark.read.parquet(requests)
    model = _with_baseline_feature_order(
        spark, root, Registry(spark, Lake(root).registry).load()
    )
    serving.serve_api(requests_df, model, root)
    serving.serve_endpoint(requests_df, model, root, capture_percent, delivery=run_id)


def _score_portfolio(spark: SparkSession, root: str) -> None:
    serving.score_portfolio(
        *etl.read_bronze(spark, root), _load_portfolio_model(spark, root), root
    )


def _check_drift(
    spark: SparkSession, root: str, as_of: datetime, retrain: bool, **boosting: int
) -> dict:
    inputs = (
        _read_capture_lines(spark, root),
        read_baseline(spark, Lake(root).statistics),
        as_of,
        root,
    )
    if not retrain:
        return monitoring.check_drift(*inputs).to_document()
    drift_result, run = monitoring.retrain_on_drift(*inputs, Boosting(**boosting))
    return drift_result.to_document() | (
        {"run_id": drift_result.run_id, **asdict(run)} if run else {}
    )


def _process_pending_requests(
    spark: SparkSession, root: str, as_of: datetime, **boosting: int
) -> dict:
    outcomes = retraining.settle_requests(spark, root, as_of, Boosting(**boosting))
    return dict(collect_small(outcomes.groupBy("outcome").count(), "outcomes"))


def _stream(
    spark: SparkSession, root: str, name: str, source: str | None, every: str | None
) -> None:
    lake, table = Lake(root), _STREAM_INPUTS[name]
    if table is None:
        files.make_dir(spark, lake.captures)
        df = line_stream(spark, source or lake.captures, CAPTURE_SUFFIX)
    elif source:
        df = table_stream(spark, source, TABLES[table])
    else:
        raise SystemExit(
            f"the {name} stream needs --source, a folder of Parquet files of {table}"
        )

    load_model = Registry(spark, lake.registry).load
    launchers = {
        "scoring": lambda: start_scoring(
            df,
            _with_baseline_feature_order(spark, root, load_model()),
            root,
            every=every,
        ),
        "pairing": lambda: start_pairing(df, df, root, every=every),
        "history": lambda: start_history_rollup(df, root, every),
        "applications": lambda: start_applications_to_gold(
            df, load_model().required_fills(), root, every
        ),
        "hourly-drift": lambda: start_hourly_drift(
            df, read_baseline(spark, lake.statistics), root, every=every
        ),
        "file-verdicts": lambda: start_file_verdicts(
            df, read_baseline(spark, lake.statistics), root, every
        ),
        "archive": lambda: start_capture_archive(df, root, every),
    }
    launchers[name]().awaitTermination()


def _monitor_constraints(spark: SparkSession, root: str, hours: float | None) -> dict:
    since = None if hours is None else datetime.now(UTC) - timedelta(hours=hours)
    constraints = read_constraints(spark, Lake(root).constraints)
    violations = monitoring.monitor_constraints(
        _read_capture_lines(spark, root), constraints, root, since
    )
    return {"violations": violations.count()}


def _query(
    spark: SparkSession, query: Callable, data_dir: str, output: str | None
) -> None:
    result = query(spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _load_portfolio_model(spark: SparkSession, root: str) -> StoredModel:
    model = Registry(spark, Lake(root).registry).load()
    return (
        _with_baseline_feature_order(spark, root, model)
        if model.features is None
        else model
    )


def _with_baseline_feature_order(
    spark: SparkSession, root: str, model: StoredModel
) -> StoredModel:
    return model.reading(feature_names(read_baseline(spark, Lake(root).statistics)))


def _read_capture_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the capture log, creating its directory if needed so that a missing log reads as empty."""
    files.make_dir(spark, Lake(root).captures)
    return read_lines(spark, Lake(root).captures, CAPTURE_SUFFIX)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _find_query(name: str) -> Callable:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"riskframe.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from error
