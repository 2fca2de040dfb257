"""A staging area stored as one Parquet table per record type."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadbay.filesystem import literal_glob
from loadbay.operators.joins import broadcast_config
from loadbay.sources.config import LoadConfig, control_entries
from loadbay.sources.landing import Landing

SCHEMAS = {
    "landing_files": """file_id bigint, site_id bigint, file_path string, is_regular boolean,
        final_newline boolean, arrived_at timestamp_ntz""",
    "extract_lines": "file_id bigint, line_pos bigint, line string",
    "control_lines": "line_no bigint, line string",
    "column_maps": "file_name string, xml_text string",
    "table_columns": """table_name string, column_name string, column_no int, data_type string,
        max_length int, is_nullable boolean""",
    "checksum_registry": "entry_id bigint, line string",
    "prior_digests": "site_id bigint, table_name string, line string",
    "load_runs": """run_id bigint, batch_id string, site_id bigint, table_name string,
        file_name string, rec_count bigint, job_id string, started_at timestamp_ntz,
        finished_at timestamp_ntz, exit_code int, report string""",
    "status_lines": "entry_id bigint, batch_id string, line string",
    "staged_rows": """etl_unique_key binary, table_name string, cells array<string>,
        etl_prcs_cd string, etl_insrt_user_id string, etl_src_sys_cd string, etl_batch_id string,
        etl_insrt_dttm timestamp_ntz, fork_extract_dttm timestamp_ntz,
        fork_data_date timestamp_ntz""",
    "job_history": """history_path string, job_id string, job_name string, written_at timestamp_ntz,
        tasks array<struct<task_id: string, task_type: string, attempts: array<struct<
            attempt_id: string, status: string, host: string, started_at: timestamp_ntz,
            finished_at: timestamp_ntz, log_url: string>>>>""",
    "log_pages": """fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int,
        html string""",
}
SCHEMAS |= {
    f"corrected_{name}": SCHEMAS[name] for name in ("column_maps", "table_columns")
}


class StagingArea:
    """Reader for the tables in `SCHEMAS`, stored at `<data_dir>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        path = literal_glob(f"{self.data_dir}/{table}.parquet")
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    @cached_property
    def landing(self) -> Landing:
        """The landed files and their lines."""
        return Landing(self.read("landing_files"), self.read("extract_lines"))

    @cached_property
    def control(self) -> DataFrame:
        """The control entries, for jobs that need field counts but not column maps."""
        return broadcast_config(control_entries(self.read("control_lines")))

    @cached_property
    def config(self) -> LoadConfig:
        """The control entries and the layouts of the loadable tables."""
        return LoadConfig.resolve(
            self.read("control_lines"),
            self.read("column_maps"),
            self.read("table_columns"),
        )

    @cached_property
    def corrected_config(self) -> LoadConfig:
        """The load configuration resolved from the corrected column maps and catalog."""
        tables = ("control_lines", "corrected_column_maps", "corrected_table_columns")
        return LoadConfig.resolve(*map(self.read, tables))
