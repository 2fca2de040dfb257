"""Generate a small staging area in which nearly every row is an edge case.

All data is synthetic, including the malformed dates, reports and pages. Values are sampled from
short lists so that ties, duplicates and collisions are common.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import StagingAreaBuilder, column_map, md5

GOOD_VALUES = {
    "INTEGER": [*map(str, range(1, 13)), "007", "-3"],
    "DECIMAL": ["1", "2.5", "-0.75", "9999999999.99", ""],
    "TEXT": ["Ada", "ada", " ", "é😀", '"a\\', ""],
    "DATE": [
        "01/02/2014",
        "1/2/2014 0:0",
        "03/10/2024 02:30:00",
        "02/29/2024 10",
        "02/29/2023",
        "13/45/2014 25:61:61",
        " 6/ 30/25 PM",
        "10/10/1582",
        "12/31/9999 23:59:59",
        "",
    ],
}
BAD_VALUES = [
    "",
    " 1",
    "1.234",
    "١٢",
    "1" * 19,
    "12/32/9999",
    "0/0/1",
    "1/1/0",
    "n/a",
    "too long",
]

LAYOUTS = {
    "MEMBER": "MEMBER_ID INTEGER REQUIRED, LAST_NAME TEXT 5, BIRTH_DATE DATE",
    "CLAIM": """CLAIM_ID INTEGER, MEMBER_ID INTEGER, PROVIDER_ID INTEGER, PRIOR_CLAIM_ID INTEGER,
        SERVICE_DATE DATE, STATUS_CD TEXT 4, BILLED_AMT DECIMAL, REMARK TEXT, UPDATE_DATE DATE""",
    "PROVIDER": "PROVIDER_ID INTEGER, JOIN_DATE DATE, PROVIDER_NAME TEXT 3",
    "COVERAGE": "COVERAGE_ID TEXT",
}

PAGE_PIECES = [
    "2024-02-24 02:09:59,999 INFO a.Reader: opened x_1.EXT\n",
    "2024-02-24 02:10:00,000 ERROR a.Writer: row 7 refused: &lt;null&gt; &amp;lt;\r\n",
    "2024-03-10 02:30:00,000 WARN <b>a.Writer</b>: <BR>",
    "2024-02-30 00:00:00,000 INFO a.Clock: no such day\n",
    "java.io.IOException: disk full\n\tat a.Writer.run\n",
    "Caused by: a.B$OutOf<i>Memory</i>Error<br/>",
    "NotAnException at all\n",
    "<!-- a.HiddenError\n -->",
    "<script type='x'>a.ScriptError\n</SCRIPT>",
    "<pre>&nbsp;</pre> \t<p>1 < 2 &copy;<h3>",
    "<BODY class=x>",
]


def _random_time(rng: Random, base_date: str = "2024-02-24") -> datetime:
    minutes = rng.choice([0, 30, 60, 61, 90, 1440, 1470, 2880])
    micros = rng.choice([0, 0, 1, 1500])
    return datetime.fromisoformat(base_date) + timedelta(
        minutes=minutes, microseconds=micros
    )


def _random_cells(rng: Random, schema: str) -> list[str]:
    data_types = [column.split()[1] for column in schema.split(",")]
    return [
        rng.choice(BAD_VALUES if rng.random() < 0.06 else GOOD_VALUES[data_type])
        for data_type in data_types
    ]


def _corrupt_lines(rng: Random, lines: list[str]) -> list[str]:
    return rng.choice(
        [
            rng.sample(lines, len(lines)),
            [line + "\r" for line in lines],
            [*lines, lines[0]],
            [*lines, "", "\r"],
            [*lines[:2], lines[-1] + "\t"],
            "\n".join(lines).replace("a", "a\n").replace("/", "\n\n", 1).split("\n"),
            ["\r"],
            [""],
            [],
        ]
    )


def _add_config(builder: StagingAreaBuilder) -> None:
    builder.control("# tables", "", "MEMBER,0", "CLAIM,x", ",3")
    for table, schema in LAYOUTS.items():
        builder.loadable(table, schema)
    builder.control("MEMBER,4", " \tCUT,weekly,3 ", "NO_MAP,2", "PARTLY,3", "SILENT,1")
    builder.catalog("NWTAP_PARTLY", "UNMAPPED TEXT REQUIRED, B DATE, A INTEGER")
    column_maps = {
        "map_PARTLY.xml": column_map("A,,A,B", "B,A,A", "B,B, A"),
        "map_CUT.xml": column_map("A,B,C")[:-5],
        "map_SILENT.xml": column_map("A,B", "C"),
        "map_MEMBER.xml.old": column_map("A"),
    }
    for file_name, xml_text in column_maps.items():
        builder.add("column_maps", file_name=file_name, xml_text=xml_text)


def _add_corrections(builder: StagingAreaBuilder) -> None:
    """Widen text columns, retype decimals as text, invalidate the PROVIDER map and fix CUT's."""
    for column in builder.rows["table_columns"]:
        data_type = "TEXT" if column["data_type"] == "DECIMAL" else column["data_type"]
        builder.add(
            "corrected_table_columns",
            **column | {"data_type": data_type, "max_length": 9},
        )
    new_column = {"table_name": "NWTAP_CUT", "column_name": "A", "column_no": 1}
    builder.add(
        "corrected_table_columns", **new_column, data_type="INTEGER", is_nullable=False
    )
    column_maps = {
        row["file_name"]: row["xml_text"] for row in builder.rows["column_maps"]
    }
    column_maps |= {
        "map_CUT.xml": column_map("A,B,C", "A"),
        "map_PROVIDER.xml": column_map("A"),
    }
    for file_name, xml_text in column_maps.items():
        builder.add("corrected_column_maps", file_name=file_name, xml_text=xml_text)


def _add_feed(
    builder: StagingAreaBuilder, rng: Random, site_id: int, table: str
) -> None:
    def make_line() -> str:
        return "\t".join(_random_cells(rng, LAYOUTS.get(table, LAYOUTS["MEMBER"])))

    lines = [make_line() for _ in range(7)]
    digests = [md5(lines[0]), md5(lines[0]).upper(), md5(lines[3]).upper(), md5("gone")]
    for line in digests + rng.choice(
        [[], [], [], ["", md5("x") + "\tx", md5("x") + " "]]
    ):
        builder.add("prior_digests", site_id=site_id, table_name=table, line=line)
    for day in ["0225", "0226", "0226", "0228", "0230", "0301", "0302", "0303"]:
        if rng.random() < 0.5:
            lines = [*lines[2:], make_line(), make_line()]
        file_lines = _corrupt_lines(rng, lines) if rng.random() < 0.35 else lines
        suffix = rng.choice(
            ["230000.EXT"] * 8 + ["246161.EXT", "2300000.EXT", "230000.ext"]
        )
        file_id = builder.file(
            f"{table}_2024{day}_2024{day}_{suffix}",
            file_lines,
            site_id=site_id,
            is_regular=rng.random() < 0.95,
            final_newline=rng.random() < 0.85,
            arrived_at=_random_time(rng, "2024-02-29"),
        )
        if rng.random() < 0.1:
            digest = md5("".join(line + "\n" for line in file_lines))
            entry = rng.choice(
                [digest, f"{digest.upper()}  /old/a b", f"{digest}\t", "# note"]
            )
            builder.add("checksum_registry", entry_id=-file_id, line=entry)


def _add_run(builder: StagingAreaBuilder, rng: Random, run_id: int) -> None:
    format_total = "Total - 1 9 {} 0 0 0\n".format
    reports = [
        format_total("5 5"),
        format_total("005\t5"),
        format_total("5 4"),
        format_total("5 5") * 2,
        format_total("5 x"),
        None,
    ]
    table = rng.choice(list(LAYOUTS))
    batch_id = f"2024022500000{rng.randrange(6)}"
    file_name = table + rng.choice(["_20240224_20240225_000000.EXT", ".EXT"])
    builder.add(
        "load_runs",
        run_id=run_id,
        batch_id=batch_id,
        site_id=rng.choice([1, 2]),
        table_name=table,
        file_name=file_name,
        rec_count=5,
        job_id=rng.choice([None, f"job_{run_id % 7}"]),
        started_at=_random_time(rng),
        finished_at=rng.choice(
            [None, _random_time(rng), _random_time(rng, "2024-02-25")]
        ),
        exit_code=rng.choice([0, 0, 1, None]),
        report=rng.choice(reports),
    )
    counts_text = f"from {file_name}. Recs in file: 05. Processed: 5. Inserted: 4"
    status_lines = [
        f"Table  successfully loaded {counts_text}",
        f"Problem loading table T {counts_text}",
        f"Table T successfully loaded {counts_text} ",
        " Problem",
        "",
    ]
    builder.add(
        "status_lines",
        entry_id=run_id,
        batch_id=str(run_id % 20),
        line=rng.choice(status_lines),
    )


def _add_job(builder: StagingAreaBuilder, rng: Random, index: int) -> None:
    def make_attempt() -> dict:
        return {
            "attempt_id": rng.choice([None, "a1", "a2"]),
            "status": rng.choice(["SUCCESS"] * 4 + ["FAILED", "KILLED", None]),
            "host": rng.choice([None, "h1", "h2"]),
            "started_at": datetime(2024, 2, 24, microsecond=1),
            "finished_at": rng.choice(
                [None, _random_time(rng), _random_time(rng), _random_time(rng)]
            ),
            "log_url": rng.choice(
                [None, "ftp://h", *[f"http://h/{index + n}" for n in range(6)]]
            ),
        }

    def make_task() -> dict:
        return {
            "task_id": rng.choice([None, "t1", "t2"]),
            "task_type": rng.choice([None, "SETUP", "MAP", "MAP", "MAP"]),
            "attempts": rng.choice(
                [None, [], *[[None, *[make_attempt() for _ in range(5)]]] * 3]
            ),
        }

    builder.add(
        "job_history",
        history_path=rng.choice([f"{index}", f"/h/{index % 9}/{index}"])
        + rng.choice(["", "", "xml"]),
        job_id=f"job_{index % 7}",
        job_name=rng.choice(["load", "../a b", "é" * 200]),
        written_at=_random_time(rng),
        tasks=rng.choice(
            [None, [], *[[make_task(), None, make_task(), make_task()]] * 4]
        ),
    )


def _add_fetch(builder: StagingAreaBuilder, rng: Random, fetch_id: int) -> None:
    html = "".join(rng.choices(PAGE_PIECES, k=7)) + rng.choice(
        ["", "<!-- open", "<a cut"]
    )
    fetch = {
        "fetch_id": fetch_id,
        "url": f"http://h/{rng.randrange(25)}",
        "fetched_at": _random_time(rng),
        "http_status": rng.choice([200, 200, 200, 404, None]),
        "html": rng.choice([None, "", html, html, html, html]),
    }
    for _ in range(rng.choice([1, 1, 2])):
        builder.add("log_pages", **fetch)


def _add_staged_rows(builder: StagingAreaBuilder, rng: Random) -> None:
    successor_schemas = {
        "C2_NWTAP_CLAIM": f"ADDED TEXT, {LAYOUTS['CLAIM']}",
        "C2_NWTAP_COVERAGE": "COVERAGE_ID INTEGER, ADDED TEXT REQUIRED",
        "C2_NWTAP_MEMBER": "MEMBER_ID INTEGER REQUIRED, BIRTH_DATE DATE",
    }
    for table, schema in successor_schemas.items():
        builder.catalog(table, schema)
    staged_schemas = {f"NWTAP_{table}": schema for table, schema in LAYOUTS.items()}
    staged_schemas |= {
        "C2_NWTAP_MEMBER": successor_schemas["C2_NWTAP_MEMBER"],
        "NWTAPX": "A TEXT",
    }
    day = datetime(2024, 2, 24)
    next_day = datetime(2024, 2, 25)
    for table, schema in staged_schemas.items():
        sample_rows = [
            [cell or None for cell in _random_cells(rng, schema)] for _ in range(5)
        ]
        for index in rng.sample(range(40), 30):
            cells = rng.choice(sample_rows)
            builder.add(
                "staged_rows",
                etl_unique_key=bytes([6 * index]) * (16 if index % 9 else 3),
                table_name=table,
                cells=rng.choice(
                    [cells, cells, cells, cells[:-1], [*cells, "surplus"]]
                ),
                etl_prcs_cd=rng.choice(["N", "N", "Y", "y", None]),
                etl_insrt_user_id=rng.choice(["OLH"] * 5 + [None]),
                etl_src_sys_cd=rng.choice(["TAPESTRY"] * 5 + ["other"]),
                etl_batch_id=rng.choice(
                    ["20240225000001", "20240225000002", "7", None]
                ),
                etl_insrt_dttm=rng.choice([None, _random_time(rng)]),
                fork_extract_dttm=rng.choice([next_day] * 5 + [None]),
                fork_data_date=rng.choice([day] * 4 + [datetime(2024, 3, 9, 1), None]),
            )


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    builder = StagingAreaBuilder(folder)
    rng = Random(seed)
    _add_config(builder)
    _add_corrections(builder)
    for site_id in (1, 2, 3):
        for table in [*LAYOUTS, rng.choice(["CUT", "member"]), "PARTLY"]:
            _add_feed(builder, rng, site_id, table)
    for timestamp_suffix in (
        "00000101_20240101_000000",
        "00001301_99991231_235959",
        "202401_202401_202401",
    ):
        builder.file(f"MEMBER_{timestamp_suffix}.EXT", [f"1\t\t{timestamp_suffix}"])
    builder.file("_20240226_20240227_000000.EXT", ["nameless"])
    for index in range(60):
        _add_run(builder, rng, index)
        _add_fetch(builder, rng, index)
    for index in range(24):
        _add_job(builder, rng, index)
    _add_staged_rows(builder, rng)
    return builder.write()
