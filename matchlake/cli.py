"""Command-line interface. See `python -m matchlake --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from matchlake.catalog import jobs
from matchlake.functions.matches import ELIGIBLE_CODES
from matchlake.functions.times import DAY
from matchlake.plans.quality.compaction import compact_matches_by_day
from matchlake.plans.quality.responses import ranges_to_refetch
from matchlake.plans.quality.store_audit import audit_store
from matchlake.plans.reports.adhoc import (
    query_tables,
    register_bridge_views,
    register_store_views,
)
from matchlake.plans.sync.corrections import merge_corrections
from matchlake.plans.sync.from_export import import_tables
from matchlake.plans.sync.from_feed import incremental_sync
from matchlake.plans.sync.from_pages import full_sync
from matchlake.plans.sync.from_service import (
    look_back,
    refetch_ranges,
    sync_from_service,
)
from matchlake.plans.sync.retention import MAX_AGE, archive_old_matches
from matchlake.plans.sync.routine import publish_reports
from matchlake.plans.sync.upkeep import maintain_store
from matchlake.scratch import scratch_scope
from matchlake.session import build_session
from matchlake.sources.archive import endpoint_at
from matchlake.sources.service import Service
from matchlake.sources.tables import read_matches_and_heroes, read_table
from matchlake.store.expiry import (
    RETENTION_SECONDS,
    expire_versions,
    find_expired_files,
)
from matchlake.store.match_store import MatchStore
from matchlake.streaming.ingest import follow_service

RECENT_LOADS = 10

# Maps each published report to the column it is sorted by, in descending order.
REPORT_SORT_COLUMNS = {
    "hero_match_count": "Count",
    "hero_win_rate": "Win_Rate",
    "pair_synergy": "synergy",
}

POSITIONAL_ARG_HELP = {
    "service": "the service's HTTP address, or a folder with a Parquet copy of its tables",
    "source": "a folder of input tables",
    "store": "the folder of the store",
    "data": "a store, or a folder of input tables",
    "query": "Spark SQL text",
    "job": "a name that `jobs` lists",
}


def _build_service(args: argparse.Namespace) -> Service:
    return Service(
        endpoint_at(args.service),
        args.page_size,
        args.connections,
        pages_per_commit=args.pages_per_commit,
    )


def _get_eligible_codes(args: argparse.Namespace) -> dict[str, int]:
    return {column: getattr(args, column) for column in ELIGIBLE_CODES}


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _sync(args: argparse.Namespace) -> None:
    """Refresh the heroes and load new matches from the service."""
    store = MatchStore.ensure(build_session(), args.store)
    service = _build_service(args)
    codes = _get_eligible_codes(args)
    if args.lookback:
        print(look_back(store, service, args.lookback, codes))
    print(sync_from_service(store, service, codes))

    def after_load(updated_store: MatchStore) -> None:
        if args.archive_days is not None:
            archive_old_matches(updated_store, args.archive_days * DAY)
        if args.publish:
            publish_reports(updated_store)
        if args.keep_days is not None:
            expire_versions(updated_store, args.keep_days * DAY)

    after_load(store)
    if args.every:
        follow_service(store, service, codes, args.every, after_load)


def _sync_pages(args: argparse.Namespace) -> None:
    """Refresh the heroes and load new matches from saved responses."""
    report = full_sync(build_session(), args.source, args.store)
    print(report.load)
    report.refused_match_pages.groupBy("reason").count().orderBy("reason").show()


def _sync_feed(args: argparse.Namespace) -> None:
    """Load new matches from the feed."""
    store = MatchStore.ensure(build_session(), args.store)
    feed = read_table(store.spark, args.source, "match_feed")
    print(
        f"Merged {merge_corrections(store, feed)} matches"
        if args.corrections
        else incremental_sync(store, feed)
    )


def _import(args: argparse.Namespace) -> None:
    """Copy Parquet exports of both tables into the store."""
    print(import_tables(MatchStore.ensure(build_session(), args.store), args.source))


def _refetch(args: argparse.Namespace) -> None:
    """Refetch the match id ranges whose saved responses failed."""
    store = MatchStore(build_session(), args.store)
    ranges = ranges_to_refetch(
        read_table(store.spark, args.source, "match_pages"), _get_eligible_codes(args)
    )
    print(
        refetch_ranges(
            store,
            _build_service(args),
            ranges.select("after_match_id", "through_match_id"),
            _get_eligible_codes(args),
        )
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact the stored matches into one partition per day."""
    _save_or_show(
        compact_matches_by_day(MatchStore(build_session(), args.store)).orderBy(
            "match_day"
        ),
        args,
    )


def _archive(args: argparse.Namespace) -> None:
    """Move old matches to the store's archive. The published reports still count them."""
    print(
        f"Archived {archive_old_matches(MatchStore(build_session(), args.store), args.days * DAY)} matches"
    )


def _publish(args: argparse.Namespace) -> None:
    """Write the three standard reports into the store."""
    for name, report_df in publish_reports(
        MatchStore(build_session(), args.store), args.min_total
    ).items():
        print(f"{name}: {report_df.count()} rows")


def _report(args: argparse.Namespace) -> None:
    """Show one of the published reports."""
    df = MatchStore(build_session(), args.store).reports().members()[args.report]
    _save_or_show(
        df.orderBy(df[REPORT_SORT_COLUMNS[args.report]].desc(), *df.columns), args
    )


def _maintain(args: argparse.Namespace) -> None:
    """Merge the feed, archive old matches, publish the reports and expire old versions."""
    store = MatchStore.ensure(build_session(), args.store)
    maintain_store(
        store,
        read_table(store.spark, args.source, "match_feed"),
        args.days * DAY,
        args.keep_days * DAY,
    )
    _status(args)


def _expire(args: argparse.Namespace) -> None:
    """Expire old versions and list the files that can now be deleted."""
    store = MatchStore(build_session(), args.store)
    expire_versions(store, args.keep_days * DAY)
    _save_or_show(find_expired_files(store, args.keep_days * DAY).orderBy("path"), args)


def _audit(args: argparse.Namespace) -> None:
    """Reconcile the stored counts and published reports against a full recount. Fail on any mismatch."""
    findings = audit_store(MatchStore(build_session(), args.store)).collect()
    for row in findings:
        print(f"{row.subject}: {row.faults} faults in {row.expected} rows")
    if any(row.faults for row in findings):
        raise SystemExit("The store has faults")


def _status(args: argparse.Namespace) -> None:
    """Show the store's row counts, cursor and recent loads."""
    store = MatchStore(build_session(), args.store)
    live_count = store.matches.read().count()
    archived_count = store.history.archived_count
    print(
        f"{live_count + archived_count} matches, {store.heroes.read().count()} heroes, cursor {store.cursor()}"
    )
    print(f"{live_count} matches are live and {archived_count} archived")
    for load in store.loads()[-RECENT_LOADS:]:
        print(load)


def _sql(args: argparse.Namespace) -> None:
    """Query public_matches, heroes, hero_appearances and pair_appearances, and a store's reports."""
    store = MatchStore(build_session(), args.data)
    if store.matches.exists:
        register_store_views(store)
    tables = (
        store.as_published()
        if args.as_published
        else read_matches_and_heroes(store.spark, args.data)
    )
    register_bridge_views(*tables)
    _save_or_show(query_tables(*tables, args.query), args)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`, with their options."""
    for name, job in jobs().items():
        print(
            f"{name:31}{inspect.getdoc(job)}",
            *(f"[{option}]" for option in _get_job_options(job)),
        )


def _run(args: argparse.Namespace) -> None:
    """Run one job."""
    job = jobs().get(args.job)
    options = dict(args.options)
    if job is None:
        raise SystemExit(f"There is no job {args.job}; `jobs` lists them")
    if unknown_options := sorted(set(options) - set(_get_job_options(job))):
        raise SystemExit(
            f"{args.job} has no option {', '.join(unknown_options)}; `jobs` lists its options"
        )
    _save_or_show(job(build_session(), args.data, **options), args)


def _get_job_options(job: Callable) -> list[str]:
    """Return a job's parameter names, excluding the session and data directory."""
    return list(inspect.signature(job).parameters)[2:]


def _parse_option(text: str) -> tuple[str, str | int]:
    name, _, value = text.partition("=")
    return name, int(value) if value.isdecimal() and name != "out_dir" else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchlake", description="Load and analyse two-team matches with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional, help=POSITIONAL_ARG_HELP[positional])
        return subparser

    sync = add_command("sync", _sync, "service", "store")
    sync.add_argument(
        "--pages-per-commit",
        type=int,
        help="publish a long load after every so many pages",
    )
    sync.add_argument(
        "--lookback",
        type=int,
        help="first ask again for this many ids up to the cursor",
    )
    sync.add_argument(
        "--publish",
        action="store_true",
        help="update the standard reports after each load",
    )
    sync.add_argument(
        "--archive-days",
        type=int,
        help="after each load, archive matches older than so many days",
    )
    sync.add_argument(
        "--keep-days",
        type=float,
        help="after each load, expire data replaced so many days ago",
    )
    sync.add_argument(
        "--every", help='keep polling at this interval, such as "5 minutes"'
    )
    add_command("sync-pages", _sync_pages, "source", "store")
    sync_feed = add_command("sync-feed", _sync_feed, "source", "store")
    sync_feed.add_argument(
        "--corrections", action="store_true", help="take late and corrected matches too"
    )
    add_command("import", _import, "source", "store")
    refetch = add_command("refetch", _refetch, "service", "source", "store")
    for subparser in (sync, refetch):
        subparser.set_defaults(pages_per_commit=Service.pages_per_commit)
        subparser.add_argument(
            "--page-size",
            type=int,
            default=Service.page_size,
            help="matches per request",
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=Service.connections,
            help="requests at a time",
        )
        for column, code in ELIGIBLE_CODES.items():
            subparser.add_argument(
                f"--{column.replace('_', '-')}",
                type=int,
                default=code,
                help=f"default {code}",
            )

    compact = add_command("compact", _compact, "store")
    archive = add_command("archive", _archive, "store")
    maintain = add_command("maintain", _maintain, "source", "store")
    expire = add_command("expire", _expire, "store")
    for subparser in (archive, maintain):
        subparser.add_argument(
            "--days",
            type=int,
            default=MAX_AGE // DAY,
            help="keep the matches of so many days live",
        )
    for subparser in (maintain, expire):
        subparser.add_argument(
            "--keep-days",
            type=float,
            default=RETENTION_SECONDS / DAY,
            help="keep replaced data so long",
        )
    publish = add_command("publish", _publish, "store")
    publish.add_argument(
        "--min-total", type=int, help="a pair needs more matches than this"
    )
    report = add_command("report", _report, "store")
    report.add_argument("report", choices=REPORT_SORT_COLUMNS)
    add_command("audit", _audit, "store")
    add_command("status", _status, "store")
    sql = add_command("sql", _sql, "data", "query")
    sql.add_argument(
        "--as-published",
        action="store_true",
        help="query the state that the published reports describe",
    )
    add_command("jobs", _list_jobs)
    run = add_command("run", _run, "job", "data")
    run.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="option=value",
        help="an option of the job",
    )
    for subparser in (compact, expire, report, sql, run):
        subparser.add_argument("--rows", type=int, default=200, help="rows to print")
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder instead"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate results afterwards."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    with scratch_scope():
        args.action(args)
