"""CLI subcommands. Each one maps its parsed options to the arguments of a library job."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from meteolake.cli import options, reports
from meteolake.cli.options import (
    BOXES,
    DAILY_TABLE,
    DATABASE,
    JDBC_LOGIN,
    LAKE,
    LIVE_TABLE,
    OUTPUT,
    PREVIEW,
    QUERY,
    RESULT,
    RULES,
    QUARANTINE,
    SITES,
    STREAM,
    SUBSCRIPTION,
    TOPIC,
    VIEW,
    Option,
    optional_option,
    required_option,
)
from meteolake.plans import (
    batch_layer,
    dashboard,
    lake_imports,
    lake_upkeep,
    messages,
    previews,
    repairs,
    revisions,
    serving_layer,
    view_upkeep,
)
from meteolake.plans.all_layers import Stores, run_all_layers
from meteolake.schemas import (
    ARCHIVED_READING_SCHEMA,
    DAILY_SCHEMA,
    INSPECTION_SCHEMA,
    LISTED_SITE_SCHEMA,
)
from meteolake.sources import files
from meteolake.sources.lake import Lake
from meteolake.sources.serving import DailyTable, LiveTable
from meteolake.streaming import alerts, episodes, live_views, speed_layer
from meteolake.streaming.runs import BatchTable

Job = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Job, tuple[Option, ...]]] = {}


def command(*command_options: Option) -> Callable[[Job], Job]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = (job, command_options)
        return job

    return register


@command(
    STREAM,
    optional_option(
        "--lake",
        "folder of the Parquet lake; without it, no lake is written",
        type=Lake,
    ),
    optional_option(
        "--jdbc-url", "URL of the serving database; without it, no table is written"
    ),
    JDBC_LOGIN,
    LIVE_TABLE,
    optional_option(
        "--boxes", "Parquet list of city boxes; without it, the built-in ones"
    ),
    optional_option("--run-log", "folder for each micro-batch's counts and preview"),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Speed layer: append labelled readings to the lake, the live table or both."""
    sinks = []
    if args.lake:
        sinks.append(speed_layer.lake_sink(spark, args.lake))
    if args.jdbc_url:
        table = LiveTable(options.build_database(args), args.live_table)
        sinks.append(speed_layer.table_sink(spark, table))
    if not sinks:
        raise ValueError("give --lake, --jdbc-url or both")
    if args.run_log:
        sinks.append(
            speed_layer.run_log_sink(BatchTable(args.run_log, speed_layer.RUN_LOG))
        )
    boxes = options.boxes(spark, args) if args.boxes else None
    speed_layer.start_speed_layer(
        spark, *options.stream(args), sinks, boxes
    ).awaitTermination()


@command(STREAM, OUTPUT)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Speed layer, files only: append unlabelled measurements, by default once a minute."""
    speed_layer.start_file_archive(
        spark, *options.stream(args), args.output
    ).awaitTermination()


@command(
    LAKE,
    VIEW,
    optional_option("--zone", "time zone in which days begin", default="UTC"),
    PREVIEW,
)
def batch(spark: SparkSession, args: Namespace) -> None:
    """Batch layer: recompute the daily view from the whole lake."""
    if args.preview:
        previews.log_input(
            args.lake.path, args.lake.read(spark), previews.BATCH_PREVIEW_ROWS
        )
    view = batch_layer.daily_view(args.view)
    batch_layer.recompute_view(spark, args.lake, view, args.zone)
    if args.preview:
        view.read(spark).show(args.preview, truncate=False)


@command(VIEW, DATABASE, DAILY_TABLE, QUARANTINE, PREVIEW)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Serving layer: overwrite the daily table from the daily view, and verify the load."""
    if args.preview:
        daily_df = files.read_tree(spark, DAILY_SCHEMA, args.view)
        previews.log_input(args.view, daily_df, previews.SERVING_PREVIEW_ROWS)
    table = DailyTable(options.build_database(args), args.daily_table)
    serving_layer.refresh_daily_table(spark, args.view, table, args.set_aside)
    if args.preview:
        dashboard.spot_check(table.read(spark), args.preview).show(
            args.preview, truncate=False
        )


@command(SUBSCRIPTION, LAKE, VIEW, DATABASE, LIVE_TABLE, DAILY_TABLE, QUARANTINE)
def all_layers(spark: SparkSession, args: Namespace) -> None:
    """Drain the topic, recompute the view and reload the daily table; stop on the first failure."""
    database = options.build_database(args)
    stores = Stores(
        checkpoint=args.checkpoint,
        lake=args.lake,
        view=batch_layer.daily_view(args.view),
        live=LiveTable(database, args.live_table),
        daily=DailyTable(database, args.daily_table),
        set_aside=args.set_aside,
    )
    run_all_layers(spark, options.build_subscription(args), stores)


@command(LAKE, DATABASE, LIVE_TABLE, QUARANTINE)
def rebuild_live(spark: SparkSession, args: Namespace) -> None:
    """Reload the live table from the whole lake, and verify the load."""
    table = LiveTable(options.build_database(args), args.live_table)
    serving_layer.rebuild_live_table(spark, args.lake, table, args.set_aside)


@command(required_option("--source", "folder of a daily view in any layout"), VIEW)
def copy_view(spark: SparkSession, args: Namespace) -> None:
    """Copy another job's daily view into the layout that backfill and upsert need."""
    view_upkeep.copy_view(spark, args.source, batch_layer.daily_view(args.view))


@command(
    LAKE,
    VIEW,
    required_option("--first", "first UTC date to replace", type=date.fromisoformat),
    required_option("--last", "last UTC date to replace", type=date.fromisoformat),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute a date range in the daily view, leaving other dates unchanged."""
    view = batch_layer.daily_view(args.view)
    view_upkeep.backfill_view(spark, args.lake, view, args.first, args.last)


@command(LAKE, VIEW)
def correct(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily view with corrections applied and retries deduplicated."""
    revisions.recompute_corrected_view(
        spark, args.lake, batch_layer.daily_view(args.view)
    )


@command(
    LAKE,
    VIEW,
    SITES,
    required_option("--inspections", "Parquet list of the crews' verdicts"),
    OUTPUT,
    required_option("--quarantine", "folder for the withdrawn rows"),
)
def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Copy the lake, quarantining each sensor's readings on faulty days, and correct the view."""
    faulty_days_df = revisions.find_faulty_days(
        files.read_tree(spark, LISTED_SITE_SCHEMA, args.sites),
        files.read_tree(spark, INSPECTION_SCHEMA, args.inspections),
    )
    view = batch_layer.daily_view(args.view)
    revisions.quarantine_faulty_readings(
        args.lake, faulty_days_df, view, args.output, args.quarantine
    )


@command(LAKE, VIEW)
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the lake's statistics into the daily view, keeping dates no longer in the lake."""
    view_upkeep.upsert_view(args.lake.read(spark), batch_layer.daily_view(args.view))


@command(TOPIC, LAKE, VIEW, BOXES)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a daily view from a topic; the first run bootstraps it from the lake."""
    view = view_upkeep.totals_view(args.view)
    view_upkeep.bootstrap_totals_view(spark, args.lake, view)
    view_upkeep.apply_messages(
        options.build_topic(args).read(spark), options.boxes(spark, args), view
    )


@command(
    LAKE,
    OUTPUT,
    optional_option(
        "--file-bytes",
        "target file size",
        type=int,
        default=lake_upkeep.TARGET_FILE_BYTES,
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake into large files, partitioned by date."""
    lake_upkeep.compact(spark, args.lake, args.output, args.file_bytes)


@command(
    LAKE,
    OUTPUT,
    required_option("--summaries", "folder of the hourly summaries"),
    required_option(
        "--cutoff", "readings before this instant expire", type=options.instant
    ),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up expired readings into hourly summaries and write the rest to a new lake."""
    lake_upkeep.apply_retention(
        spark, args.lake, args.cutoff, args.summaries, args.output
    )


@command(LAKE, BOXES, OUTPUT)
def relabel(spark: SparkSession, args: Namespace) -> None:
    """Copy the lake, recomputing city labels from updated bounding boxes."""
    lake_upkeep.relabel(spark, args.lake, options.boxes(spark, args), args.output)


@command(LAKE, OUTPUT)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Copy the lake, dropping duplicates caused by replays and retries."""
    lake_upkeep.deduplicate(spark, args.lake, args.output)


@command(
    LAKE,
    OUTPUT,
    required_option("--quarantine", "new folder for the rows that break a rule"),
)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Split the lake into valid and quarantined readings."""
    lake_upkeep.validate(spark, args.lake, args.output, args.quarantine)


@command(LAKE, SITES, BOXES, OUTPUT)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Copy the lake, fixing swapped coordinates, Kelvin temperatures and sentinel values."""
    sites_df = files.read_tree(spark, LISTED_SITE_SCHEMA, args.sites)
    repairs.repair_lake(args.lake, sites_df, options.boxes(spark, args), args.output)


@command(required_option("--archive", "folder of unlabelled measurements"), LAKE, BOXES)
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Append archived readings that are missing from the lake."""
    archived_df = spark.read.schema(ARCHIVED_READING_SCHEMA).parquet(args.archive)
    lake_imports.migrate_archive(archived_df, args.lake, options.boxes(spark, args))


@command(TOPIC, LAKE, BOXES)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """After a lost checkpoint, reread the topic and append readings missing from the lake."""
    lake_imports.append_missing_readings(
        options.build_topic(args).read(spark), args.lake, options.boxes(spark, args)
    )


@command(LAKE, TOPIC)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the lake's readings to a topic."""
    messages.replay_readings(args.lake.read(spark), options.build_topic(args))


@command(TOPIC, OUTPUT)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine messages that yield no reading, along with their rejection reasons."""
    messages.quarantine_rejects(options.build_topic(args).read(spark), args.output)


@command(STREAM, BOXES, OUTPUT)
def live_daily(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily statistics directly from the stream."""
    topic, run_config = options.stream(args)
    boxes = options.boxes(spark, args)
    live_views.start_daily_stats(
        spark, topic, run_config, args.output, boxes
    ).awaitTermination()


@command(STREAM, OUTPUT)
def live_panel(spark: SparkSession, args: Namespace) -> None:
    """Track each city's temperature over a one-hour window that slides every 15 minutes."""
    live_views.start_sliding_panel(
        spark, *options.stream(args), args.output
    ).awaitTermination()


@command(STREAM, OUTPUT)
def live_distinct(spark: SparkSession, args: Namespace) -> None:
    """Append streamed readings, dropping duplicates caused by retries and resends."""
    live_views.start_deduplication(
        spark, *options.stream(args), args.output
    ).awaitTermination()


@command(STREAM, OUTPUT)
def live_sites(spark: SparkSession, args: Namespace) -> None:
    """Track each site's latest temperature and whether it has stopped reporting."""
    live_views.start_site_status(
        spark, *options.stream(args), args.output
    ).awaitTermination()


@command(STREAM, OUTPUT)
def live_health(spark: SparkSession, args: Namespace) -> None:
    """Maintain counts of messages, bytes, drops and late readings per partition and hour."""
    live_views.start_topic_health(
        spark, *options.stream(args), args.output
    ).awaitTermination()


@command(STREAM, RULES, OUTPUT)
def live_alerts(spark: SparkSession, args: Namespace) -> None:
    """Record every breach of an alert rule."""
    topic, run_config = options.stream(args)
    rules = options.rules(spark, args)
    alerts.start_threshold_alerts(
        spark, topic, run_config, args.output, rules
    ).awaitTermination()


@command(STREAM, RULES, OUTPUT)
def live_episodes(spark: SparkSession, args: Namespace) -> None:
    """Track alert episodes, which open at a rule's threshold and close at its clear threshold."""
    topic, run_config = options.stream(args)
    rules = options.rules(spark, args)
    episodes.start_alert_episodes(
        spark, topic, run_config, args.output, rules
    ).awaitTermination()


@command(STREAM, LAKE, OUTPUT)
def live_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Record temperature anomalies relative to the lake's history for the same site and hour."""
    topic, run_config = options.stream(args)
    history_df = args.lake.read(spark)
    alerts.start_history_anomalies(
        spark, topic, run_config, args.output, history_df
    ).awaitTermination()


@command(QUERY, LAKE, VIEW, RESULT)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a dashboard's SQL over the lake and the daily view."""
    daily_df = files.read_tree(spark, DAILY_SCHEMA, args.view)
    options.output_result(
        dashboard.answer(args.query, args.lake.read(spark), daily_df), args
    )


@command(QUERY, DATABASE, LIVE_TABLE, DAILY_TABLE, RESULT)
def database_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a dashboard's SQL over the serving tables that dashboards actually query."""
    database = options.build_database(args)
    live_table = LiveTable(database, args.live_table)
    daily_table = DailyTable(database, args.daily_table)
    options.output_result(
        serving_layer.ask_database(spark, args.query, live_table, daily_table), args
    )


@command(
    optional_option(
        "name", "one of the reports below", choices=reports.REPORTS, metavar="NAME"
    ),
    required_option("--data", "folder that holds the standard tables"),
    optional_option(
        "--now", "the moment to report on, by default the present", type=options.instant
    ),
    optional_option(
        "--zone", "time zone in which days begin, for daily_stats_local_zone"
    ),
    RESULT,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or a model over a data directory."""
    options.output_result(
        reports.run(spark, args.name, args.data, args.now, args.zone), args
    )
