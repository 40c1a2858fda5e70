"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from pulseward.plans import (
    alerts,
    archive,
    backfill,
    batches,
    dataset,
    imports,
    messages,
    readings,
    scoring,
    study,
)
from pulseward.plans.compaction import run_compaction
from pulseward.session import build_session
from pulseward.sources.sinks import overwrite_table
from pulseward.streaming import (
    analyzer,
    batching,
    dashboards,
    exports,
    inference,
    monitoring,
    validation,
)
from pulseward.streaming import readings as reading_streams
from pulseward.streaming.runner import TriggerPolicy

_BATCH_MODULES = (
    alerts,
    archive,
    backfill,
    batches,
    dataset,
    imports,
    messages,
    readings,
    scoring,
    study,
)
_STREAM_MODULES = (
    analyzer,
    batching,
    dashboards,
    exports,
    inference,
    monitoring,
    reading_streams,
    validation,
)

# Any public function with the signature (spark, data_dir) is registered as a report.
REPORTS = {
    name: function
    for module in (*_BATCH_MODULES, *_STREAM_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def run_report(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a report on a data directory and write it to <output>/<name>, or show its first rows."""
    report_df = REPORTS[name](spark, data_dir)
    if output:
        overwrite_table(report_df, f"{output}/{name}")
    else:
        report_df.show(truncate=60)


COMMANDS = {
    "monitor": monitoring.run_monitoring,
    "validate": validation.run_validation,
    "batch": batching.run_message_batching,
    "score": inference.run_inference,
    "analyze": analyzer.run_message_analyzer,
    "batch-readings": batching.run_batching,
    "analyze-results": analyzer.run_analyzer,
    "filter-resends": reading_streams.run_resend_filter,
    "summarise-windows": reading_streams.run_window_summaries,
    "score-with-roster": reading_streams.run_roster_scoring,
    "ingest-health": dashboards.run_ingest_health,
    "latest-vitals": dashboards.run_latest_vitals,
    "active-patients": dashboards.run_active_patients,
    "hourly-alerts": dashboards.run_hourly_alerts,
    "watch-exports": exports.run_export_watch,
    "load-exports": dataset.run_export_load,
    "import-readings": imports.run_readings_import,
    "replay-export": dataset.run_export_replay,
    "publish-readings": readings.run_publish,
    "quarantine": messages.run_quarantine,
    "backfill": backfill.run_backfill,
    "rescore": archive.run_rescore,
    "merge-archive": archive.run_archive_merge,
    "compact-archive": run_compaction,
    "training-table": study.run_training_table,
    "study": study.run_study,
    "fine-tune": study.run_fine_tuning,
    "train-scorer": scoring.run_scorer_training,
    "report": run_report,
}

# Help text by parameter name, shared across all jobs.
OPTION_HELP = {
    "source": "the table, folder or topic to read",
    "output": "the folder or topic to write",
    "table": "the table to keep up to date",
    "archive": "the table of all scored batches",
    "alerts": "the table or Kafka topic of alerts",
    "storage_topic": "a topic that also gets every scored batch, as JSON",
    "quarantine": "the table of records that are set aside",
    "late": "the table of late readings",
    "roster": "the table of monitored patients",
    "checkpoint": "the folder where the stream keeps its progress",
    "model_store": "the table of saved models",
    "model_name": "the model's name in its store",
    "threshold": "the score from which an anomaly is critical",
    "window_seconds": "how long a batch or window lasts",
    "lateness_seconds": "how long after its window's end a reading may arrive",
    "memory_seconds": "how long a message id is remembered",
    "every_seconds": "keep running, with a micro-batch this often",
    "until_idle": "stop running once nothing is left to read or to wait for",
    "batch_limit": "the most files or Kafka records in one micro-batch, where order does not matter",
    "span_rows": "about how many records to take in one step, where the order of arrival matters",
    "finish": "the input is complete, so close what is still open",
    "disorder_seconds": "how long after its arrival time a record may become readable",
    "compact_every": "after how many micro-batches the changes are folded together",
    "target_bytes": "the size to aim for in a file",
    "partitions": "how many partitions the topic has",
    "replay_no": "the number under which the topic takes this replay",
    "first_date": "the first UTC date to work on",
    "last_date": "the last UTC date to work on",
    "increments": "in how many spans of arrival time to load",
    "regressor": "linear or boosted",
    "test_share": "the share of rows to hold out",
    "seed": "the seed of all random choices",
    "epochs": "how often to go through the rows",
    "name": "the report to run",
    "data_dir": "the folder of tables",
}

_OPTION_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each scalar parameter. Rules and enrichers can only be passed from Python."""
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if param_type is TriggerPolicy:
            _add_options(parser, TriggerPolicy)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true", help=OPTION_HELP[name])
        elif param_type in _OPTION_PARSERS and default is parameter.empty:
            choices = sorted(REPORTS) if name == "name" else None
            parser.add_argument(
                flag,
                type=_OPTION_PARSERS[param_type],
                required=True,
                choices=choices,
                help=OPTION_HELP[name],
            )
        elif param_type in _OPTION_PARSERS:
            help_text = (
                OPTION_HELP[name]
                if default is None
                else f"{OPTION_HELP[name]} (default: {default})"
            )
            parser.add_argument(
                flag, type=_OPTION_PARSERS[param_type], default=default, help=help_text
            )


def parse(argv: Sequence[str] | None = None) -> tuple[str, dict]:
    """Parse the command line into a command name and the keyword arguments for its job."""
    parser = argparse.ArgumentParser(
        prog="pulseward", description="Patient vital-sign monitoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if "pace" in inspect.signature(COMMANDS[command]).parameters:
        try:
            options["pace"] = TriggerPolicy(
                **{
                    name: options.pop(name)
                    for name in inspect.signature(TriggerPolicy).parameters
                }
            )
        except ValueError as error:
            parser.error(str(error))
    return command, options


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    command, options = parse(argv)
    COMMANDS[command](build_session(f"pulseward {command}"), **options)
