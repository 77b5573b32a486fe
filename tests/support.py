"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import io
import zipfile
from collections import Counter
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from caseloom.sources.tables import SCHEMAS

NOON = dt.datetime(2021, 4, 5, 12)
_DUCKDB_TYPES = {
    "ARRAY<STRUCT<title: STRING, vals: ARRAY<STRING>>>": "STRUCT(title STRING, vals STRING[])[]",
    "ARRAY<ARRAY<STRING>>": "STRING[][]",
    "TIMESTAMP_NTZ": "TIMESTAMP",
}


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named source table's schema. Omitted columns are null."""
    schema_ddl = SCHEMAS[name]
    for spark_type, duckdb_type in _DUCKDB_TYPES.items():
        schema_ddl = schema_ddl.replace(spark_type, duckdb_type)
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE layout ({schema_ddl})")
        return pa.Table.from_pylist(
            list(rows), pa.table(connection.sql("FROM layout")).schema
        )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder, **tables):
    """Write all source tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((key, _to_hashable(item)) for key, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return f"{value:.11g}" if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    extra = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_rows(df, expected):
    assert_same_rows([tuple(row.values()) for row in collect_dicts(df)], expected)


def assert_matches_sql(df, data_dir, sql, free=()):
    """Assert that ``df`` matches the DuckDB query result, ignoring the columns in ``free``, and return its rows."""
    actual = collect_dicts(df)
    expected = run_duckdb_query(data_dir, sql)
    assert expected, "the input gives this comparison nothing to compare"
    assert_same_rows(
        [
            {name: value for name, value in row.items() if name not in free}
            for row in actual
        ],
        expected,
    )
    return actual


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def make_lookup_lists(**entries):
    """Build ``lookup_lists`` rows from ``list_name=[(key, value), ...]`` keyword arguments."""
    flat_entries = [(name, *pair) for name, pairs in entries.items() for pair in pairs]
    return [
        {"seq": seq, "list_name": name, "entry_key": key, "entry_value": value}
        for seq, (name, key, value) in enumerate(flat_entries)
    ]


def make_submission(seq, form_name, answers, timestamp=NOON, **columns):
    """Build a ``form_submissions`` row. Each answer is a single value or a list of values."""
    items = [
        {"title": title, "vals": vals if isinstance(vals, list) else [vals]}
        for title, vals in answers.items()
    ]
    return {
        "seq": seq,
        "form_name": form_name,
        "submitted_at": timestamp,
        "response_id": f"r{seq}",
        "answers": items,
    } | columns


def extract(file_path, *lines):
    """Build the ``extract_lines`` rows for one file."""
    return [
        {"file_path": file_path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def make_sheet_xml(rows):
    """Build worksheet row XML with inline string cells. Cells set to None are omitted."""
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{chr(64 + column_no)}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column_no, text in enumerate(row, start=1)
            if text is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    )


def workbook(sheets, shared_strings="", styles="", properties=""):
    """Build XLSX bytes from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        for name, sheet_id in sheet_ids.items()
    )
    rels = [
        (f"s{sheet_id}", "worksheet", f"worksheets/sheet{sheet_id}.xml")
        for sheet_id in sheet_ids.values()
    ]
    rels += [
        ("t", "sharedStrings", "/xl/sharedStrings.xml"),
        ("u", "styles", "styles.xml"),
    ]
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{rel_namespace}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in rels
    )
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rel_namespace}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles}</styleSheet>",
    }
    for name, sheet_id in sheet_ids.items():
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = (
            f"<worksheet {main_xmlns}><sheetData>{sheets[name]}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
