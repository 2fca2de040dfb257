"""Nightly batch load: validate extracts, stage the accepted ones, reconcile and close the batch.

A run writes its validation results (`admissions`) first and its `manifest` last. All intermediate
output goes to a part named after the run, so an interrupted run can be replayed idempotently from
its saved validation results, without losing or duplicating rows.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.names import base_name
from loadbay.functions.reports import is_failure_message, format_status_message
from loadbay.functions.times import timestamp_literal
from loadbay.operators.frames import create_local_df, create_empty_df, union_all
from loadbay.operators.scratch import output_folder, run_concurrently, scratch_scope
from loadbay.plans.loading.admission import (
    explain_rejections,
    resolve_source_ids,
    is_accepted,
    validate_files,
)
from loadbay.settings import DEFAULT_BATCH_ID
from loadbay.sinks.database import Connection, Database
from loadbay.sinks.registry import Registry
from loadbay.sinks.staging import FILE_COLUMNS, Staging
from loadbay.sinks.stored import StoredTable
from loadbay.sources.config import LoadConfig
from loadbay.sources.folders import read_config, read_landing, read_numbered_lines
from loadbay.sources.landing import Landing
from loadbay.sources.tables import StagingArea

_FILE = (
    "batch_id string, run_no int, file_id bigint, file_path string, table_name string"
)
_SCHEMAS = {
    "open_batch": "batch_id string",
    "admissions": f"""{_FILE}, records bigint, data_date date, extract_time timestamp_ntz,
        width int, first_bad_pos bigint, first_bad_fields int, content_md5 string, fault string,
        rejection string""",
    "rejects": f"{_FILE}, reason string, detail string",
    "status_log": f"{_FILE}, records bigint, processed bigint, inserted bigint, line string",
    "manifest": f"{_FILE}, outcome string, records bigint, inserted bigint, stage string",
}

NIGHTLY_START_TIMES = tuple(
    datetime(2024, month, day, 0, 45) for month, day in [(2, 27), (3, 1), (3, 8)]
)

_log = logging.getLogger(__name__)


class LoadStopped(RuntimeError):
    """Raised when a run is asked to stop. The next run resumes it."""


def batch_id_at(start_time: datetime) -> str:
    """Return the id of a batch opened at `start_time`."""
    return start_time.strftime("%Y%m%d%H%M%S")


def get_or_create_batch_id(state: StoredTable, new_batch_id: str | None) -> str:
    """Return the batch id in `state`, initializing it from `new_batch_id` or the current time."""
    if current_batch := state.read().first():
        return current_batch.batch_id
    batch_id = new_batch_id or batch_id_at(datetime.now())
    state.write(create_local_df(state.spark, [(batch_id,)], state.schema))
    return batch_id


def get_run_parts(table: StoredTable, batch_id: str) -> dict[int, str]:
    """Return the names of a batch's parts in `table`, keyed and sorted by run number."""
    parsed_names = [part.rpartition("-") for part in table.parts()]
    run_nos = sorted(
        int(run_no)
        for part_batch_id, _, run_no in parsed_names
        if part_batch_id == batch_id
    )
    return {run_no: f"{batch_id}-{run_no}" for run_no in run_nos}


class BatchLoad:
    """Manage the staging tables and load metadata of one warehouse folder.

    With a `connection`, every run also appends its rows to that database. Each file's inserted
    count and status message, and the batch status, are then based on the database's row counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: LoadConfig,
        connection: Connection | None = None,
    ):
        def get_table(name: str) -> StoredTable:
            return StoredTable(spark, f"{folder}/{name}", _SCHEMAS[name])

        self.spark, self.config = spark, config
        self.staging = Staging(spark, folder, config)
        self.database = Database(spark, connection) if connection else None
        self.registry = Registry(spark, folder)
        self.open_batch = get_table("open_batch")
        self.admissions = get_table("admissions")
        self.rejects = get_table("rejects")
        self.status_log = get_table("status_log")
        self.manifest = get_table("manifest")

    def run(
        self,
        landing: Landing,
        new_batch_id: str | None = None,
        should_stop: Callable[[], bool] = lambda: False,
    ) -> DataFrame:
        """Load the landing files and return this run's manifest with a `batch_closed` column.

        An open batch continues under its existing id. `should_stop` is called after the rows are
        staged, e.g. to enforce a load window; if it returns true, the run raises `LoadStopped`.
        """
        batch_id = get_or_create_batch_id(self.open_batch, new_batch_id)
        previous_runs = get_run_parts(self.admissions, batch_id)
        for run_no in previous_runs:
            self.complete_run(landing, batch_id, run_no)
        run_id = self.complete_run(
            landing, batch_id, max(previous_runs, default=0) + 1, should_stop
        )
        if is_clean := self._is_clean(batch_id):
            self.close()
        _log.info("batch %s %s", batch_id, "is closed" if is_clean else "stays open")
        return self.manifest.read([run_id]).withColumn("batch_closed", F.lit(is_clean))

    def close(self) -> None:
        """Close the open batch, so that the next run opens a new one."""
        self.open_batch.write(create_empty_df(self.spark, self.open_batch.schema))

    def complete_run(
        self,
        landing: Landing,
        batch_id: str,
        run_no: int,
        should_stop: Callable[[], bool] = lambda: False,
    ) -> str:
        """Start or resume a run and return its part name. A completed run is skipped."""
        run_id = f"{batch_id}-{run_no}"
        if self.manifest.has(run_id):
            return run_id
        run_columns = {"batch_id": F.lit(batch_id), "run_no": F.lit(run_no)}

        def write_rejects(validated_files: DataFrame) -> None:
            rejects = explain_rejections(landing, self.config, validated_files)
            self.rejects.write(rejects.withColumns(run_columns), run_id)

        with scratch_scope(self.spark):
            if is_resumed := self.admissions.has(run_id):
                _log.info("resuming the stopped run %s", run_id)
            else:
                _log.info("checking the files of run %s", run_id)
                validation_results = validate_files(
                    landing, self.config, self.registry.digests_outside(run_id)
                )
                self.admissions.write(
                    validation_results.withColumns(run_columns), run_id
                )
            validated_files = self.admissions.read([run_id])
            accepted_files = validated_files.filter(is_accepted())
            if is_resumed:
                files = resolve_source_ids(landing, accepted_files)
            else:
                files = accepted_files.withColumn("source_id", F.col("file_id"))
            stage_files = partial(self._stage, landing, files, batch_id, run_id)
            run_concurrently(
                self.spark, [stage_files, partial(write_rejects, validated_files)]
            )
            if should_stop():
                raise LoadStopped(f"run {run_no} of batch {batch_id} was stopped")
            self._record(validated_files, batch_id, run_id)
        return run_id

    def _stage(
        self, landing: Landing, files: DataFrame, batch_id: str, run_id: str
    ) -> None:
        """Read each file's lines by source_id and stage them under its accepted file_id."""
        id_columns = {"file_id": F.col("source_id"), "accepted_id": F.col("file_id")}
        source_files = files.join(self.config.loadable, "table_name").withColumns(
            id_columns
        )
        lines = landing.lines_of(source_files, "accepted_id", *FILE_COLUMNS).drop(
            "file_id"
        )
        staged_lines = self.staging.write(
            lines.withColumnRenamed("accepted_id", "file_id"), batch_id, run_id
        )
        if self.database:
            rows_by_layout = {
                layout: self.staging.table(layout).read([run_id])
                for layout in staged_lines.insertable
            }
            self.database.load(
                dict.fromkeys(self.config.layouts) | rows_by_layout, batch_id
            )

    def _counts(self, batch_id: str, run_id: str) -> DataFrame:
        staging_counts = self.staging.counts(run_id)
        if not self.database:
            return staging_counts
        database_counts = self.database.file_counts(self.config.layouts, batch_id)
        return staging_counts.drop("inserted").join(database_counts, "file_id", "full")

    def _record(self, validated_files: DataFrame, batch_id: str, run_id: str) -> None:
        accepted_files = validated_files.filter(is_accepted())
        count_columns = map(F.col, ("records", "processed", "inserted"))
        message = format_status_message(
            F.col("table_name"), base_name(F.col("file_path")), *count_columns
        )
        statuses = (
            accepted_files.join(self._counts(batch_id, run_id), "file_id", "left")
            .fillna(0, ["processed", "inserted"])
            .withColumn("line", message)
        )
        self.status_log.write(statuses, run_id)
        log_entries = self.status_log.read([run_id]).select(
            "file_id", "processed", "inserted", "line"
        )
        files = validated_files.join(log_entries, "file_id", "left")
        # A file removed while its run was stopped wasn't loaded. Leave it unregistered so that a
        # resend isn't rejected as a duplicate.
        self.registry.add(files.filter("processed > 0 OR inserted > 0"), run_id)
        load_outcome = F.when(is_failure_message(F.col("line")), "problem").otherwise(
            "loaded"
        )
        manifest = files.withColumns(
            {
                "outcome": F.coalesce("rejection", load_outcome),
                "inserted": F.zeroifnull("inserted"),
                "stage": F.when(is_accepted(), "archive").otherwise("input"),
            }
        )
        self.manifest.write(manifest, run_id)

    def _is_clean(self, batch_id: str) -> bool:
        """Return whether the batch has loaded at least one file and logged no failures."""
        statuses = self.status_log.read(
            list(get_run_parts(self.status_log, batch_id).values())
        )
        (is_clean,) = statuses.agg(F.every(~is_failure_message(F.col("line")))).first()
        return bool(is_clean)


def load_folder(
    spark: SparkSession,
    control_list: str,
    landing_folder: str,
    config_folder: str,
    warehouse: str,
    batch_id: str | None = None,
    registry_file: str | None = None,
    connection: Connection | None = None,
    field_separator: str | None = None,
) -> DataFrame:
    """Run the nightly load on a folder of extract files and return its manifest.

    Continues the open batch, if any; otherwise opens one named by `batch_id` or the current time.
    `registry_file` contains `digest path` lines for files loaded before the warehouse's first run.
    With a `connection`, the rows are also appended to that database and reconciled against it.
    `field_separator` defaults to a tab unless it is set here or in the config folder's options.
    """
    config = read_config(spark, control_list, config_folder, field_separator)
    loader = BatchLoad(spark, warehouse, config, connection)
    if registry_file:
        loader.registry.start_from(
            read_numbered_lines(spark, registry_file, "entry_id")
        )
    return loader.run(read_landing(spark, landing_folder), batch_id)


def close_open_batch(spark: SparkSession, warehouse: str) -> DataFrame:
    """Close a batch left open by load failures, once they are resolved, and return those failures.

    A batch with an interrupted run can't be closed: rerun the load to complete that run first.
    """
    loader = BatchLoad(spark, warehouse, LoadConfig.empty(spark))
    if not (current_batch := loader.open_batch.read().first()):
        raise ValueError(f"no batch is open in {warehouse}")
    completed_runs = get_run_parts(loader.manifest, current_batch.batch_id)
    if get_run_parts(loader.admissions, current_batch.batch_id) != completed_runs:
        raise ValueError(
            f"batch {current_batch.batch_id} has a stopped run; load again to complete it"
        )
    loader.close()
    return loader.status_log.read(list(completed_runs.values())).filter(
        is_failure_message(F.col("line"))
    )


def load_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Run the nightly load and return each extract's load outcome or rejection reason.

    Whole files are rejected as unknown_table, duplicate_file, field_count, bad_file_name or
    bad_config, in that order of precedence. The rest are staged and registered; their `outcome` is
    `loaded`, or `problem` if any line was rejected. The batch closes if it has accepted files and
    no `problem` outcome. A rerun finds every accepted file in the registry and inserts nothing.
    """
    area = StagingArea(spark, data_dir)
    loader = BatchLoad(spark, output_folder(spark, output_dir), area.config)
    loader.registry.start_from(area.read("checksum_registry"))
    return loader.run(area.landing, batch_id).drop("batch_id", "run_no", "stage")


def _filter_arrived_before(landing: Landing, cutoff: datetime) -> Landing:
    return Landing(
        landing.files.filter(F.col("arrived_at") < timestamp_literal(cutoff)),
        landing.lines,
    )


def run_nightly_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starts: Sequence[datetime] = NIGHTLY_START_TIMES,
    connection: Connection | None = None,
) -> DataFrame:
    """Run successive nightly loads on a cumulative landing folder and return the accepted files.

    Each run reads the files that arrived before its start time, except the last, which reads all
    files. Runs share only persisted state. Each continues the open batch, or opens one named after
    its start time, and closes it if every file's `verdict` is `ok`. With a `connection`, `inserted`
    is the row count in that database. `load_folder` performs one such run on plain files.
    """
    area = StagingArea(spark, data_dir)
    folder = output_folder(spark, output_dir)

    def run_load(run_no: int, start_time: datetime) -> DataFrame:
        loader = BatchLoad(spark, folder, area.config, connection)
        loader.registry.start_from(area.read("checksum_registry"))
        landing = (
            area.landing
            if run_no == len(starts)
            else _filter_arrived_before(area.landing, start_time)
        )
        return loader.run(landing, batch_id_at(start_time)).withColumn(
            "run_no", F.lit(run_no)
        )

    manifests = union_all([run_load(*run_args) for run_args in enumerate(starts, 1)])
    load_status = (
        F.when(F.col("outcome") == "loaded", "ok").otherwise("problem").alias("verdict")
    )
    return manifests.filter(F.col("stage") == "archive").select(
        "file_id",
        "table_name",
        "run_no",
        "batch_id",
        "records",
        "inserted",
        load_status,
        "batch_closed",
    )


def load_batch_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: datetime = datetime(2024, 3, 1),
    second_run_at: datetime = datetime(2024, 3, 5),
) -> DataFrame:
    """Simulate failure recovery: stop a load after its staging writes, rerun it and count the rows.

    The first run reads the files that arrived before it started. The two runs share only the
    warehouse folder. Every insertable line of each accepted file must be `staged` exactly once,
    under the first run's batch id.
    """
    area = StagingArea(spark, data_dir)
    folder = output_folder(spark, output_dir)
    initial_landing = _filter_arrived_before(area.landing, first_run_at)
    first_loader = BatchLoad(spark, folder, area.config)
    first_loader.registry.start_from(area.read("checksum_registry"))
    with suppress(LoadStopped):
        first_loader.run(
            initial_landing, batch_id_at(first_run_at), should_stop=lambda: True
        )

    second_loader = BatchLoad(spark, folder, area.config)
    second_loader.run(area.landing, batch_id_at(second_run_at))
    distinct_keys = F.count_distinct("etl_unique_key")
    staged_counts = (
        second_loader.staging.lineage()
        .groupBy(F.col("etl_file_id").alias("file_id"))
        .agg(F.count("*").alias("staged"), distinct_keys.alias("distinct_keys"))
    )
    return (
        second_loader.manifest.read()
        .filter(F.col("stage") == "archive")
        .select("file_id", "table_name", "run_no", "batch_id")
        .join(staged_counts, "file_id", "left")
        .fillna(0)
    )
