"""Command-line interface with one subcommand per job. Paths can use any file system that Spark is configured for."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators.autoencoder.training import DEFAULT_TRAINING, TrainingSettings
from shopstrata.operators.density.model import DEFAULT_CLUSTERING, DensityClustering
from shopstrata.operators.eligibility import DEFAULT_RULE, EligibilityRule
from shopstrata.operators.sales import STANDARD_COLUMNS, SalesColumns
from shopstrata.plans.clustering import train_segments
from shopstrata.plans.features import prepare_features, prepare_features_from_exports
from shopstrata.plans.folders import ModelFolder
from shopstrata.plans.representation import train_autoencoder, warm_start_autoencoder
from shopstrata.plans.sales import ingest_export
from shopstrata.plans.scoring import score_shops
from shopstrata.plans.segmentation import RunSettings, SegmentationRun
from shopstrata.queries import clusters, embeddings, features, neighbors, reports, sales
from shopstrata.runtime import build_session
from shopstrata.schema import sales_schema
from shopstrata.sources.exports import Export
from shopstrata.sources.tables import read_table, write_csv, write_parquet
from shopstrata.streaming.features import EligibilityLog, FeatureRefresh
from shopstrata.streaming.jobs import StreamJob
from shopstrata.streaming.sales import ExportIngest, LatestFigures, MonthlySales
from shopstrata.streaming.segments import LiveScoring, LiveSegmentSizes

Options = argparse.Namespace
Parser = argparse.ArgumentParser

_PATH_HELP = {
    "sales": "sales as Parquet or clean headed CSV",
    "exports": "folder of raw headed CSV exports",
    "quarantine": "table of the lines that cannot be loaded",
    "features": "feature table",
    "model": "model folder",
    "earlier_model": "model folder to start from",
    "output": "where the results go",
    "landing": "folder in which new files arrive",
    "folder": "the job's own folder; starting on it again resumes the job",
    "data": "folder with one <name>.parquet per table",
}


def _add_id_type(parser: Parser) -> None:
    parser.add_argument(
        "--id-type",
        choices=("bigint", "string"),
        default="bigint",
        help="of shops and products",
    )


def _add_rule(parser: Parser) -> None:
    add = parser.add_argument_group("eligibility").add_argument
    add(
        "--min-tenure-years",
        type=float,
        default=DEFAULT_RULE.min_tenure_years,
        help="active months, in twelves",
    )
    add(
        "--min-avg-active-months",
        type=float,
        default=DEFAULT_RULE.min_avg_active_months,
        help="per observed year",
    )


def _build_eligibility_rule(options: Options) -> EligibilityRule:
    return EligibilityRule(options.min_tenure_years, options.min_avg_active_months)


def _add_columns(parser: Parser) -> None:
    add = parser.add_argument_group(
        "sales columns", "A date column replaces those for year and month."
    ).add_argument
    for field, default in vars(STANDARD_COLUMNS).items():
        add(
            f"--{field}-column",
            default=default,
            metavar="NAME",
            help=f"holds the {field}",
        )


def _columns(options: Options) -> SalesColumns:
    return SalesColumns(
        **{
            field: getattr(options, f"{field}_column")
            for field in vars(STANDARD_COLUMNS)
        }
    )


def _add_training(parser: Parser) -> None:
    add = parser.add_argument_group(
        "autoencoder", TrainingSettings.__doc__.replace("``", "")
    ).add_argument
    for name, default in vars(DEFAULT_TRAINING).items():
        add(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help=name.replace("_", " "),
        )


def _build_training_settings(options: Options) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(options, name) for name in vars(DEFAULT_TRAINING)}
    )


def _add_clustering(parser: Parser) -> None:
    add = parser.add_argument_group("clustering").add_argument
    add(
        "--min-cluster-size",
        type=int,
        default=DEFAULT_CLUSTERING.min_cluster_size,
        help="fewest shops in a segment",
    )
    add(
        "--min-samples",
        type=int,
        help="rank of the neighbour that measures density, if not the cluster size",
    )
    add(
        "--slack",
        type=float,
        default=0.0,
        help="relative error allowed in core distances, to save search",
    )


def _build_clustering(options: Options) -> DensityClustering:
    return DensityClustering(
        options.min_cluster_size, options.min_samples, options.slack
    )


def _add_interval(parser: Parser) -> None:
    parser.add_argument(
        "--every",
        help='keep running at an interval such as "5 minutes" instead of catching up once',
    )


def _discover_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (sales, features, embeddings, neighbors, clusters, reports)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _add_analysis(parser: Parser) -> None:
    parser.add_argument(
        "analysis",
        choices=sorted(_discover_analyses()),
        metavar="analysis",
        help="one of %(choices)s",
    )


def _run(spark: SparkSession, options: Options) -> None:
    """Run the four jobs in order, from sales to published segments."""
    settings = RunSettings(
        _build_eligibility_rule(options),
        _columns(options),
        _build_training_settings(options),
        _build_clustering(options),
        options.id_type,
    )
    SegmentationRun(spark, options.sales, options.folder, settings).run()


def _prepare(spark: SparkSession, options: Options) -> None:
    """First job: describe each established shop by 29 features."""
    prepare_features(
        spark,
        options.sales,
        options.features,
        _build_eligibility_rule(options),
        _columns(options),
        options.id_type,
    )


def _train(spark: SparkSession, options: Options) -> None:
    """Second job: fit the scaler and the autoencoder."""
    train_autoencoder(
        spark,
        options.features,
        options.model,
        _build_training_settings(options),
        options.id_type,
    )


def _cluster(spark: SparkSession, options: Options) -> None:
    """Third job: add the latent and the baseline cluster model to a model folder."""
    train_segments(
        spark,
        options.features,
        options.model,
        _build_clustering(options),
        id_type=options.id_type,
    )


def _score(spark: SparkSession, options: Options) -> None:
    """Fourth job: place shops in the saved segments and write predictions and insights."""
    score_shops(spark, options.features, options.model, options.output, options.id_type)


def _warm_start(spark: SparkSession, options: Options) -> None:
    """Adapt a saved autoencoder to new features and save it as a new version."""
    base_model = ModelFolder(options.earlier_model).load_representation(spark)
    warm_start_autoencoder(
        spark,
        options.features,
        base_model,
        options.model,
        _build_training_settings(options),
        options.id_type,
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """Load raw CSV exports into a typed sales table with text ids."""
    ingest_export(
        Export.read(spark, options.exports), options.sales, options.quarantine
    )


def _prepare_from_exports(spark: SparkSession, options: Options) -> None:
    """First job straight from raw CSV exports with text ids."""
    prepare_features_from_exports(
        spark,
        options.exports,
        options.features,
        options.quarantine,
        _build_eligibility_rule(options),
    )


def _analyse(spark: SparkSession, options: Options) -> None:
    """Run a ready-made analysis. The result is CSV if the output's name ends so, else Parquet."""
    write = write_csv if options.output.rstrip("/").endswith(".csv") else write_parquet
    write(_discover_analyses()[options.analysis](spark, options.data), options.output)


def _run_streaming_job(job: StreamJob, options: Options) -> None:
    job.follow(job.source(options.landing), options.every)


def _stream_exports(spark: SparkSession, options: Options) -> None:
    """Load each raw CSV export once as it lands."""
    _run_streaming_job(ExportIngest(spark, options.folder), options)


def _stream_figures(spark: SparkSession, options: Options) -> None:
    """Keep the latest figure of every shop, product and month from sales updates."""
    _run_streaming_job(LatestFigures(spark, options.folder, options.id_type), options)


def _stream_monthly(spark: SparkSession, options: Options) -> None:
    """Keep every shop's monthly quantity and assortment from sales rows."""
    _run_streaming_job(MonthlySales(spark, options.folder, options.id_type), options)


def _stream_eligibility(spark: SparkSession, options: Options) -> None:
    """Log when sales updates make shops gain or lose eligibility."""
    job = EligibilityLog(
        spark, options.folder, _build_eligibility_rule(options), options.id_type
    )
    job.begin_with(read_table(spark, options.sales, sales_schema(options.id_type)))
    _run_streaming_job(job, options)


def _stream_features(spark: SparkSession, options: Options) -> None:
    """Keep the sales and the feature table current from sales updates."""
    job = FeatureRefresh(
        spark, options.folder, _build_eligibility_rule(options), options.id_type
    )
    job.begin_with(read_table(spark, options.sales, sales_schema(options.id_type)))
    _run_streaming_job(job, options)


def _stream_scores(spark: SparkSession, options: Options) -> None:
    """Assign arriving feature rows to the saved latent segments."""
    _run_streaming_job(
        LiveScoring(spark, options.folder, options.model, options.id_type), options
    )


def _stream_sizes(spark: SparkSession, options: Options) -> None:
    """Keep head counts per latent segment from arriving assignments."""
    _run_streaming_job(
        LiveSegmentSizes(spark, options.folder, options.id_type), options
    )


def build_parser() -> Parser:
    parser = Parser(
        prog="shopstrata",
        description="Behavioural segmentation of shops on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        job: Callable[[SparkSession, Options], None],
        path_args: str,
        *arg_builders: Callable,
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for add_arguments in arg_builders:
            add_arguments(subparser)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        subparser.set_defaults(job=job)

    streaming_args = (_add_interval, _add_id_type)
    add_command(
        "run",
        _run,
        "sales folder",
        _add_id_type,
        _add_columns,
        _add_rule,
        _add_training,
        _add_clustering,
    )
    add_command(
        "prepare", _prepare, "sales features", _add_id_type, _add_columns, _add_rule
    )
    add_command("train", _train, "features model", _add_id_type, _add_training)
    add_command("cluster", _cluster, "features model", _add_id_type, _add_clustering)
    add_command("score", _score, "features model output", _add_id_type)
    add_command(
        "warm-start",
        _warm_start,
        "features earlier_model model",
        _add_id_type,
        _add_training,
    )
    add_command("ingest", _ingest, "exports sales quarantine")
    add_command(
        "prepare-from-exports",
        _prepare_from_exports,
        "exports features quarantine",
        _add_rule,
    )
    add_command("analyse", _analyse, "data output", _add_analysis)
    add_command("stream-exports", _stream_exports, "landing folder", _add_interval)
    add_command("stream-figures", _stream_figures, "landing folder", *streaming_args)
    add_command("stream-monthly", _stream_monthly, "landing folder", *streaming_args)
    add_command(
        "stream-eligibility",
        _stream_eligibility,
        "sales landing folder",
        *streaming_args,
        _add_rule,
    )
    add_command(
        "stream-features",
        _stream_features,
        "sales landing folder",
        *streaming_args,
        _add_rule,
    )
    add_command(
        "stream-scores", _stream_scores, "model landing folder", *streaming_args
    )
    add_command("stream-sizes", _stream_sizes, "landing folder", *streaming_args)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shopstrata").setLevel(logging.INFO)
    options.job(build_session(f"shopstrata {options.command}"), options)
