"""Helpers for building small staging areas and comparing job output with reference SQL."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.crosscheck import load_statements
from loadbay.sinks.stored import read_stored_table
from loadbay.sources.tables import SCHEMAS


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def column_map(fields: str, columns: str | None = None, dates: str = "") -> str:
    config = {
        "fieldNames": fields,
        "columnNames": columns or fields,
        "dateFields": dates,
    }
    properties = "".join(
        f"<property><name>loader.{name}</name><value>{value}</value></property>"
        for name, value in config.items()
    )
    return f"<configuration>{properties}</configuration>"


class StagingAreaBuilder:
    """Builds a staging area of Parquet tables. Tables with no rows are written empty."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows = {table: [] for table in SCHEMAS}

    def add(self, table: str, **values) -> None:
        self.rows[table].append(values)

    def clear(self, *tables: str) -> None:
        for table in tables:
            self.rows[table].clear()

    def _next_id(self, table: str) -> int:
        return len(self.rows[table]) + 1

    def control(self, *lines: str) -> None:
        for line in lines:
            self.add("control_lines", line_no=self._next_id("control_lines"), line=line)

    def catalog(self, table: str, column_defs: str) -> None:
        """Add catalog columns from comma-separated `NAME TYPE [length] [REQUIRED]` definitions."""
        for column_no, column_def in enumerate(column_defs.split(","), 1):
            name, data_type, *modifiers = column_def.split()
            self.add(
                "table_columns",
                table_name=table,
                column_name=name,
                column_no=column_no,
                data_type=data_type,
                max_length=next(
                    (int(token) for token in modifiers if token.isdigit()), None
                ),
                is_nullable="REQUIRED" not in modifiers,
            )

    def loadable(self, table: str, column_defs: str) -> None:
        """Add a table to the control list and catalog, with an identity column mapping."""
        types = dict(column_def.split()[:2] for column_def in column_defs.split(","))
        dates = ",".join(
            name for name, data_type in types.items() if data_type == "DATE"
        )
        self.control(f"{table},{len(types)}")
        self.catalog(f"NWTAP_{table}", column_defs)
        xml_text = column_map(",".join(types), dates=dates)
        self.add("column_maps", file_name=f"map_{table}.xml", xml_text=xml_text)

    def file(self, name: str, lines: Sequence[str] = (), **values) -> int:
        """Add a landing file and return its ID. Line positions have gaps to mimic byte offsets."""
        file_id = self._next_id("landing_files")
        defaults = {
            "site_id": 1,
            "file_path": f"/landing/{file_id:05}/{name}",
            "is_regular": True,
            "final_newline": True,
            "arrived_at": datetime(2024, 2, 28),
        }
        self.add("landing_files", file_id=file_id, **defaults | values)
        for i, line in enumerate(lines):
            self.add("extract_lines", file_id=file_id, line_pos=100_003 * i, line=line)
        return file_id

    def extract(
        self, table: str, data_date: str, lines: Sequence[str], **values
    ) -> int:
        """Add an extract with a valid file name for `data_date` (MMdd) and return its ID."""
        return self.file(
            f"{table}_2024{data_date}_2024{data_date}_230000.EXT", lines, **values
        )

    def run(self, file_name: str, inserted: int | None, **values) -> None:
        """Add a load run of five records. Its report is null if `inserted` is None."""
        defaults = {
            "batch_id": "1",
            "site_id": 1,
            "table_name": "T",
            "file_name": file_name,
            "rec_count": 5,
            "started_at": datetime(2024, 2, 24),
            "exit_code": 0,
            "report": None if inserted is None else f"Total - 1 9 5 {inserted} 0 0 0\n",
        }
        self.add("load_runs", run_id=self._next_id("load_runs"), **defaults | values)

    def job(self, history_path: str, log_urls: Sequence[str]) -> None:
        """Add a job history record with a single task and one attempt per log URL."""
        attempts = [
            {"attempt_id": f"a{i}", "log_url": url} for i, url in enumerate(log_urls)
        ]
        self.add(
            "job_history",
            history_path=history_path,
            job_id=f"job_{self._next_id('job_history')}",
            job_name="load",
            written_at=datetime(2024, 2, 24),
            tasks=[{"task_id": "t0", "task_type": "MAP", "attempts": attempts}],
        )

    def page(self, url: str, html: str, **values) -> None:
        defaults = {
            "url": url,
            "html": html,
            "fetched_at": datetime(2024, 2, 24),
            "http_status": 200,
        }
        self.add("log_pages", fetch_id=self._next_id("log_pages"), **defaults | values)

    def write(self) -> str:
        self.folder.mkdir(exist_ok=True)
        for table, rows in self.rows.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), self.folder / f"{table}.parquet"
            )
        return str(self.folder)


class SiteFixture:
    """Raw file inputs for a load: a control list, a config directory and a landing directory.

    VISIT is loadable, with fields ID, NAME and SEEN. PLAN is listed but has no column map.
    """

    def __init__(self, base_dir: Path):
        self.control_list, self.config, self.landing = (
            str(base_dir / name) for name in ("tables.txt", "config", "landing")
        )
        Path(self.config).mkdir()
        Path(self.landing).mkdir()
        Path(self.control_list).write_text("VISIT,3\nPLAN,2\n")
        Path(self.config, "map_VISIT.xml").write_text(
            column_map("ID,NAME,SEEN", dates="SEEN")
        )
        Path(self.config, "catalog.csv").write_text(
            "table_name,column_name,column_no,data_type,max_length,is_nullable\n"
            "NWTAP_VISIT,ID,1,INTEGER,,false\n"
            "NWTAP_VISIT,SEEN,2,DATE,,true\n"
            "NWTAP_VISIT,NAME,3,TEXT,5,true\n"
        )

    @property
    def folders(self) -> tuple[str, str, str]:
        """The control list, landing and config paths, in the order file-based jobs take them."""
        return self.control_list, self.landing, self.config

    def deliver(self, name: str, content: str) -> str:
        path = Path(self.landing, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        return str(path)

    def deliver_visits(self, data_date: str, content: str) -> str:
        """Write a VISIT extract with a valid file name for `data_date` (MMdd)."""
        return self.deliver(
            f"VISIT_2024{data_date}_2024{data_date}_230000.EXT", content
        )


def stored(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the current rows of a table in a job's output directory."""
    return read_stored_table(spark, f"{output_dir}/{table}")


def run_reference_sql(name: str, data_dir: str, **table_overrides: str) -> pa.Table:
    """Run the named reference query in DuckDB, optionally overriding its source tables."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            source = table_overrides.get(table, table)
            conn.read_parquet(f"{data_dir}/{source}.parquet").create_view(table)
        return conn.sql(load_statements()[name]).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def _row_counts(table: pa.Table) -> Counter:
    return Counter(
        tuple(map(_normalize_value, row)) for row in zip(*table.to_pydict().values())
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    extra = _row_counts(actual) - _row_counts(expected)
    missing = _row_counts(expected) - _row_counts(actual)
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {list(extra)[:3]};"
        f" {missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as sorted tuples, or as scalars if only one is given."""
    rows: Iterable = map(tuple, (df.select(*columns) if columns else df).collect())
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
