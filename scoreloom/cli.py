"""The command line: run, resume, export, archive and backfill flows."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from scoreloom.plans.backfill import backfill
from scoreloom.plans.environment import Environment
from scoreloom.plans.flow import Flow, InvalidFlow
from scoreloom.plans.resuming import SourceReloadRequiredError, resume_job
from scoreloom.plans.runner import run_job
from scoreloom.plugins import Plugins
from scoreloom.session import get_session
from scoreloom.sources.databases import open_connections
from scoreloom.store.archive import archive_flow
from scoreloom.store.export import export_step
from scoreloom.store.reader import NotInStoreError
from scoreloom.store.record_store import RecordStore


@dataclass(frozen=True)
class Settings:
    """Settings from the config file: the store location and the resources that flows reference by name."""

    store_path: str
    root_file_path: str = "."
    single_files: bool = False
    external_data_connections: Mapping[str, Mapping[str, Any]] = field(
        default_factory=dict
    )
    plugin_files: Sequence[str] = ()
    flow_plugin_files: Mapping[str, Sequence[str]] = field(default_factory=dict)
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def environment(self, spark: SparkSession) -> Environment:
        """Build the execution environment by opening connections and loading plugins."""
        flow_plugins = {
            flow: Plugins.from_files([*self.plugin_files, *paths])
            for flow, paths in self.flow_plugin_files.items()
        }
        connections = open_connections(spark, self.external_data_connections)
        shared_plugins = Plugins.from_files(self.plugin_files)
        return Environment(
            spark,
            self.root_file_path,
            connections,
            shared_plugins,
            flow_plugins,
            single_files=self.single_files,
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings(**json.loads(Path(args.config).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use {args.config}: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    spark = spark or get_session(settings=settings.spark_settings)
    try:
        for line in _run_command(args, settings, spark):
            print(line)
    except (
        FileNotFoundError,
        InvalidFlow,
        SourceReloadRequiredError,
        NotInStoreError,
    ) as error:
        parser.exit(1, f"{error}\n")


def _run_command(
    args: argparse.Namespace, settings: Settings, spark: SparkSession
) -> list[str]:
    open_store = partial(RecordStore, spark, settings.store_path)
    match args.command:
        case "run":
            flows = [
                Flow.from_json(path.stem, path.read_text(encoding="utf-8"))
                for path in args.files
            ]
            store = open_store([flow.name for flow in flows])
            environment = settings.environment(spark)
            return [
                f"Finished job {run_job(store, flows, environment, args.name, args.side_by_side)}"
            ]
        case "jobs":
            runs = sorted(open_store(args.flows or None).flow_runs.items())
            return [f"{run.job_id}\t{run.flow_name}\t{run.status}" for _, run in runs]
        case "resume":
            store = open_store(job_id=args.job)
            environment = settings.environment(spark)
            runs = resume_job(
                store, args.job, environment, reload_sources=args.reload_sources
            )
            return [f"Finished job {args.job} with {len(runs)} more steps"]
        case "export":
            step_filter = {"step_number": args.step, "job_id": args.job}
            format_options = {
                "json_lines": args.json_lines,
                "single_file": settings.single_files,
            }
            return [
                export_step(
                    open_store([args.flow]),
                    args.flow,
                    args.folder,
                    **step_filter,
                    **format_options,
                )
            ]
        case "archive":
            runs = archive_flow(open_store([args.flow]), args.flow, args.keep)
            return [f"Took {len(runs)} step runs out of the live table"]
        case "backfill":
            store = open_store([args.flow])
            overrides = {int(step): params for step, params in args.change.items()}
            flow = Flow.from_store(store, args.flow)
            result = backfill(
                store,
                flow,
                args.steps,
                overrides,
                settings.environment(spark),
                args.folder,
            )
            return [
                f"Skipped job {job_id}: {reason}"
                for job_id, reason in sorted(result.skipped.collect())
            ]
        case "obsolete":
            return open_store().obsolete_folders()
    raise ValueError(f"Unknown command {args.command!r}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scoreloom", description=__doc__)
    parser.add_argument(
        "--config",
        default="config.json",
        help="the configuration file (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for arg in positional_args:
            subparser.add_argument(arg)
        return subparser

    add_command(
        "jobs", "list the jobs of some flows, or of all, with their statuses"
    ).add_argument("flows", nargs="*")
    add_command("obsolete", "list the store's folders that no longer count")

    run_parser = add_command("run", "run flows as one job")
    run_parser.add_argument(
        "files", nargs="+", type=Path, help="JSON files; a flow is named like its file"
    )
    run_parser.add_argument("--name", help="a name for the job")
    run_parser.add_argument(
        "--side-by-side",
        action="store_true",
        help="run the flows at the same time, not in turn",
    )

    resume_parser = add_command("resume", "finish a job that stopped")
    resume_parser.add_argument("job", type=int)
    resume_parser.add_argument(
        "--reload-sources", action="store_true", help="allow loading sources again"
    )

    export_parser = add_command(
        "export", "export a saved step as JSON", "flow", "folder"
    )
    export_parser.add_argument(
        "--step", type=int, help="default: the last one with records"
    )
    export_parser.add_argument(
        "--job", type=int, help="default: the newest one with records"
    )
    export_parser.add_argument(
        "--json-lines",
        action="store_true",
        help="one document per line instead of indented arrays",
    )

    archive_parser = add_command(
        "archive", "move a flow's finished steps to the archive", "flow"
    )
    archive_parser.add_argument(
        "--keep",
        type=int,
        nargs="+",
        metavar="STEP",
        help="archive only these and purge the others",
    )

    backfill_parser = add_command(
        "backfill",
        "replay steps for all earlier jobs of a flow, from saved records",
        "flow",
        "folder",
    )
    backfill_parser.add_argument("steps", type=int, nargs="+", metavar="STEP")
    backfill_parser.add_argument(
        "--change",
        type=json.loads,
        default={},
        help='new parameters, as {"STEP": {"name": value}}',
    )
    return parser
