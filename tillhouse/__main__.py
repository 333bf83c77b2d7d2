"""Command-line interface: ``python -m tillhouse`` with ``list``, ``run``, ``compact`` and ``purge`` subcommands."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from tillhouse.jobs import Job, discover_jobs
from tillhouse.plans.upkeep.compaction import TARGET_BYTES, compact_small_files
from tillhouse.plans.upkeep.purge import purge_dormant
from tillhouse.session import build_session
from tillhouse.sinks.exports import Export
from tillhouse.sinks.warehouse import Warehouse


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="The warehouse jobs of an online shop."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show every job with its options")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs, metavar="JOB")
    run.add_argument(
        "source", metavar="SOURCE", help="the folder of tables, or the landing folder"
    )
    run.add_argument(
        "--target",
        help="the warehouse or output folder; without it, nothing outlasts the run",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="an option of the job",
    )
    run.add_argument(
        "--export",
        metavar="PATH",
        help="write the result in the format of PATH's extension",
    )
    compact = commands.add_parser(
        "compact",
        help="merge a table's small files and list the folders it has outgrown",
    )
    compact.add_argument("warehouse", metavar="WAREHOUSE")
    compact.add_argument("table", metavar="TABLE")
    compact.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_BYTES,
        help="the file size for a partitioned table",
    )
    purge = commands.add_parser(
        "purge",
        help="erase dormant accounts and list the old folders that still hold them",
    )
    purge.add_argument("warehouse", metavar="WAREHOUSE")
    purge.add_argument(
        "cutoff",
        metavar="DATE",
        help="accounts without an order or a login since then are dormant",
    )
    return parser


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_options(job: Job, settings: Sequence[str]) -> dict:
    """Parse ``OPTION=VALUE`` settings, keeping string options as is and decoding all others as JSON."""
    job_params, options = _get_job_options(job), {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in job_params:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(job_params) or 'none'}"
            )
        options[name] = (
            raw_value
            if job_params[name].annotation in (str, str | None)
            else json.loads(raw_value)
        )
    return options


def _run_job(job: Job, source: str, options: dict, export_path: str | None) -> None:
    spark = build_session()
    export = Export(spark, export_path) if export_path else None
    result_df = job(spark, source, **options)
    if export:
        print(export.write(result_df).folder())
    else:
        result_df.show(truncate=40)


def _compact(warehouse_path: str, table_name: str, target_file_bytes: int) -> None:
    table = Warehouse(build_session(), warehouse_path).table(table_name)
    version = table.current()
    if version and not version.key and len(version.partition_by) == 1:
        compact_small_files(table, target_file_bytes)
    else:
        table.compact()
    print(*table.superseded(), sep="\n")


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in jobs.items():
            print(
                f"{name}({', '.join(_get_job_options(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
            )
    elif args.command == "compact":
        _compact(args.warehouse, args.table, args.file_bytes)
    elif args.command == "purge":
        print(
            *purge_dormant(Warehouse(build_session(), args.warehouse), args.cutoff),
            sep="\n",
        )
    else:
        settings = args.set + ([f"target={args.target}"] if args.target else [])
        try:
            options = _parse_options(jobs[args.job], settings)
        except ValueError as error:
            parser.error(str(error))
        _run_job(jobs[args.job], args.source, options, args.export)


if __name__ == "__main__":
    main()
