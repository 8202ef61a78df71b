"""Run the review jobs and queries from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide import schemas
from reviewtide.defaults import ISSUE_TERMS
from reviewtide.functions.issues import IssueMonitor
from reviewtide.log import log_metrics, log_row_count
from reviewtide.operators.keywords import (
    KeywordExtractor,
    with_dictionary_nouns,
    with_tokens,
)
from reviewtide.operators.morphology import learn_vocabulary, with_nouns
from reviewtide.operators.review_lookup import look_up_reviews
from reviewtide.operators.word_lists import WordList
from reviewtide.plans import collect, enrich, feeds, publish, refresh
from reviewtide.plans.backfill import backfill
from reviewtide.plans.rules import Rules
from reviewtide.queries.index import all_queries
from reviewtide.session import build_session
from reviewtide.sources.files import scan
from reviewtide.sources.landing import read_lines, stream_lines, unreadable_lines
from reviewtide.sources.layouts import PERIOD_PREFIX_LENGTHS
from reviewtide.sources.scratch import scratch_scope
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store
from reviewtide.streaming.ingest import IngestJob

_OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of the names that `list` prints",
    },
    "--data": {"required": True, "help": "a snapshot or store folder"},
    "--store": {"required": True, "help": "the store folder"},
    "--landing": {"required": True, "help": "the folder of landed search responses"},
    "--load": {"help": "a snapshot folder whose rows fill the new tables"},
    "--buckets": {
        "type": int,
        "help": "the number of buckets (default: as it is, or the shuffle partitions)",
    },
    "--period": {
        "choices": list(PERIOD_PREFIX_LENGTHS),
        "help": "what a partition of reviews spans (default: as it is, or a month)",
    },
    "--database": {
        "help": "the catalog database in which each export is a view named like its folder"
    },
    "--ids": {"nargs": "+", "default": [], "metavar": "ID", "help": "review ids"},
    "--id-table": {"help": "Parquet rows with a review_id"},
    "--rules": {
        "help": "a folder with the tables search_targets and lexicon (default: the built-in ones)"
    },
    "--keywords": {
        "choices": ["tokens", "nouns", "dictionary"],
        "default": "tokens",
        "help": "runs of syllables (default), nouns as taught by `learn-nouns`, or the noun_dictionary of --rules",
    },
    "--issue-terms": {
        "nargs": "+",
        "default": ISSUE_TERMS,
        "metavar": "TERM",
        "help": "the terms to watch for spikes",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "an ISO date or time, by default in UTC (default: now)",
    },
    "--output": {"help": "the folder to publish to"},
    "--products": {"help": "Parquet catalog records"},
    "--reviews": {"help": "Parquet review records"},
    "--upsert": {
        "action": "store_true",
        "help": "apply edits to stored reviews instead of keeping the first copy",
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '1 minute'"
    },
    "--batch-gb": {
        "type": int,
        "default": 64,
        "help": "the most landed gigabytes in one batch (default: 64)",
    },
}


def _run_setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the store's missing tables."""
    store = Store.setup(spark, args.store, args.buckets, args.period)
    if args.load:
        store.load(Snapshot(spark, args.load))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect, relabel and tokenise all reviews, then publish spikes, summary and exports."""
    rules = _build_rules(spark, args)
    refresh.full_refresh(
        spark,
        args.landing,
        args.store,
        _resolve_run_time(args),
        rules,
        args.output,
        args.database,
    )


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect one batch of responses and enrich only the pending reviews."""
    refresh.incremental_refresh(
        spark,
        args.landing,
        args.store,
        _resolve_run_time(args),
        _build_rules(spark, args),
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream responses that have landed since the last run into the store."""
    store = Store.setup(spark, args.store)
    rules = _build_rules(spark, args)
    collect.add_placeholder_products(
        store, rules.targets, refresh.utc_day(_resolve_run_time(args))
    )
    landing_stream = stream_lines(
        spark, args.landing, maxBytesPerTrigger=args.batch_gb << 30
    )
    IngestJob(store, rules).start(landing_stream, every=args.every).awaitTermination()


def _run_collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store new posts as pending, quarantine malformed lines, and reconcile line and item counts by day."""
    store = Store.setup(spark, args.store)
    targets = _build_rules(spark, args).targets
    run_day = refresh.utc_day(_resolve_run_time(args))
    output_dir = args.output or f"{args.store}/reports"
    log_metrics(
        "ledger",
        collect.collect_with_ledger(
            store, args.landing, targets, run_day, output_dir
        ).orderBy("fetch_day"),
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill and enrich reviews from a response archive, and store a notification for each week it covers."""
    store = Store.setup(spark, args.store)
    run_day = refresh.utc_day(_resolve_run_time(args))
    log_metrics(
        "weekly run", backfill(store, args.landing, _build_rules(spark, args), run_day)
    )


def _run_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Partition landed responses into accepted and quarantined, and write malformed lines separately."""
    lines = read_lines(spark, args.landing).filter(F.col("line").rlike(r"\S"))
    responses = lines.filter("reason IS NULL")
    targets = _build_rules(spark, args).targets
    validated_responses = collect.partition_responses_by_verdict(
        responses, targets, f"{args.store}/responses"
    )
    log_metrics("responses", validated_responses.groupBy("status").count())
    malformed_lines = publish.publish_report(
        unreadable_lines(lines), args.store, "unreadable_lines"
    )
    log_row_count("unreadable lines", malformed_lines)


def _run_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest catalog and review records. Reviews without an id are written to the store's `rejected_reviews`."""
    store = Store.setup(spark, args.store)
    if args.products:
        feeds.append_products(
            store, scan(spark, schemas.INCOMING_PRODUCTS, [args.products])
        )
    if args.reviews:
        incoming_reviews = scan(spark, schemas.INCOMING_REVIEWS, [args.reviews])
        feeds.validate_deliveries(incoming_reviews, f"{args.store}/rejected_reviews")
        (feeds.upsert_reviews if args.upsert else feeds.append_reviews)(
            store, incoming_reviews
        )


def _run_enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute and store sentiment labels and keywords for the pending reviews."""
    rules = _build_rules(spark, args)
    enrich.enrich_pending(
        Store.open(spark, args.store), rules.lexicon, rules.extract_keywords
    )


def _run_learn_nouns(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn the vocabulary for `--keywords nouns` from the stored reviews and save it to the store."""
    store = Store.open(spark, args.store)
    log_row_count(
        "stems learned",
        store.noun_vocabulary.replace(learn_vocabulary(store.reviews.read())),
    )


def _run_relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute all stored sentiment labels."""
    relabelled = enrich.relabel_all(
        Store.open(spark, args.store), _build_rules(spark, args).lexicon
    )
    log_row_count("reviews relabelled", relabelled)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the store: merge updates, deduplicate by review and keyword, and apply a new layout if given."""
    store = Store.open(spark, args.store).with_layout(args.buckets, args.period)
    store.products.compact()
    store.reviews.compact()
    log_row_count("keyword rows kept", enrich.compact_keywords(store))


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the five reports and both CSV exports, by default under the store's `reports`."""
    publish.report_bundle(
        spark,
        args.store,
        args.output or f"{args.store}/reports",
        _build_issue_monitor(args),
        args.database,
    )


def _run_republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-export the reviews and publish the rows that changed since the previous export."""
    products, reviews, _ = Store.open(spark, args.store).read()
    changes = publish.republish_reviews(
        reviews, products, args.output or f"{args.store}/reports", args.database
    )
    log_metrics("export changes", changes.groupBy("change_type").count())


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch stored reviews by id, with their product and keywords."""
    requested_ids = schemas.literal_table(
        spark, "review_id string", [(review_id,) for review_id in args.ids]
    )
    if args.id_table:
        requested_ids = requested_ids.union(
            scan(spark, requested_ids.schema, [args.id_table])
        )
    _publish_or_show(
        look_up_reviews(requested_ids, *Store.open(spark, args.store).read()),
        "review_lookup",
        args.output,
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query, and publish its result as Parquet or show its first rows."""
    query = all_queries()[args.name]
    accepts_run_day = "run_day" in query.__annotations__
    result = query(
        spark,
        args.data,
        **(
            {"run_day": refresh.utc_day(_resolve_run_time(args))}
            if accepts_run_day
            else {}
        ),
    )
    _publish_or_show(result, args.name, args.output)


def _publish_or_show(df: DataFrame, name: str, output_dir: str | None) -> None:
    if output_dir:
        log_row_count(name, publish.publish_report(df, output_dir, name))
    else:
        df.show(truncate=60)


_COMMANDS = {
    "setup": (_run_setup, "--store --load --buckets --period"),
    "refresh": (
        _run_refresh,
        "--landing --store --rules --keywords --issue-terms --run-time --output --database",
    ),
    "update": (_run_update, "--landing --store --rules --keywords --run-time"),
    "ingest": (
        _run_ingest,
        "--landing --store --rules --keywords --run-time --every --batch-gb",
    ),
    "collect": (_run_collect, "--landing --store --rules --run-time --output"),
    "backfill": (_run_backfill, "--landing --store --rules --keywords --run-time"),
    "screen": (_run_screen, "--landing --store --rules"),
    "feed": (_run_feed, "--store --products --reviews --upsert"),
    "enrich": (_run_enrich, "--store --rules --keywords"),
    "learn-nouns": (_run_learn_nouns, "--store"),
    "relabel": (_run_relabel, "--store --rules"),
    "compact": (_run_compact, "--store --buckets --period"),
    "reports": (_run_reports, "--store --issue-terms --output --database"),
    "republish": (_run_republish, "--store --output --database"),
    "lookup": (_run_lookup, "--store --ids --id-table --output"),
    "query": (_run_query, "name --data --run-time --output"),
}


def _build_rules(spark: SparkSession, args: argparse.Namespace) -> Rules:
    rules = (
        Rules.from_snapshot(Snapshot(spark, args.rules))
        if args.rules
        else Rules.default(spark)
    )
    return replace(
        rules,
        extract_keywords=_build_keyword_extractor(spark, args),
        watch=_build_issue_monitor(args),
    )


def _build_keyword_extractor(
    spark: SparkSession, args: argparse.Namespace
) -> KeywordExtractor:
    if args.keywords == "dictionary":
        return partial(
            with_dictionary_nouns,
            nouns=WordList(Snapshot(spark, args.rules).read("noun_dictionary")),
        )
    if args.keywords == "nouns":
        return partial(
            with_nouns, vocabulary=Store(spark, args.store).noun_vocabulary.read()
        )
    return with_tokens


def _build_issue_monitor(args: argparse.Namespace) -> IssueMonitor:
    return IssueMonitor(tuple(args.issue_terms))


def _resolve_run_time(args: argparse.Namespace) -> datetime:
    return args.run_time or datetime.now(UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewtide", description=__doc__)
    parser.set_defaults(keywords="tokens", issue_terms=ISSUE_TERMS)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Print the queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.keywords == "dictionary" and not args.rules:
        parser.error("--keywords dictionary needs --rules")
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    with scratch_scope():
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"reviewtide {args.command}"),
            args,
        )
