"""Tests for the file sources. All file contents, including the corrupt ones, are synthetic."""

import csv
import io
import uuid
from random import Random

import pytest
from pyspark.sql.functions import expr

from caseloom.functions.csv_records import parse_csv_fields
from caseloom.sources import archive, workbooks
from caseloom.sources.csv_files import read_csv_records
from caseloom.sources.event_log import append_events
from caseloom.sources.folders import list_folder, scan_folder, read_file_contents
from caseloom.sources.forms import parse_submissions
from caseloom.sources.html_elements import extract_html_elements
from caseloom.sources.tables import load, create_local_df
from tests.support import (
    assert_rows,
    assert_same_rows,
    collect_dicts,
    records,
    make_sheet_xml,
    workbook,
)


def _list_files(spark, folder):
    return scan_folder(spark, str(folder)).drop("file_bytes")


@pytest.mark.parametrize(
    ("chunk_lines", "split_bytes"), [(1, 2**20), (3, 101), (1024, 2**20)]
)
def test_csv_records_are_independent_of_split_boundaries(
    spark, tmp_path, setting, chunk_lines, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    rng, expected = Random(chunk_lines), []
    for name, line_ending, encoding in [
        ("a [1] 5%.csv", "\n", "utf-8"),
        ("b+é.csv", "\r\n", "utf-8-sig"),
    ]:
        rows = [
            ["".join(rng.choices('é",\n\n x', k=rng.randrange(8))) for _ in range(3)]
            for _ in range(60)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows(rows)
        (tmp_path / name).write_bytes(
            buffer.getvalue().removesuffix("\r\n").encode(encoding)
        )
        expected += [(name, line_no, row) for line_no, row in enumerate(rows, start=1)]

    columns = ["file_path", "line_no", parse_csv_fields("line_text").alias("fields")]
    assert_rows(
        read_csv_records(_list_files(spark, tmp_path), chunk_lines).select(*columns),
        expected,
    )


def test_unbalanced_quote_affects_only_its_own_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '1,5" disk\n\n2,"x"y\n3,"never\n4,fine\n5,"two\nlines"\n6,"cut\n7'
    )
    expected = [
        '1,5" disk',
        None,
        '2,"x"y',
        '3,"never',
        "4,fine",
        '5,"two\nlines"',
        '6,"cut',
        "7",
    ]
    lines_df = read_csv_records(_list_files(spark, tmp_path)).drop("file_path")
    assert_rows(lines_df, [line for line in enumerate(expected, start=1) if line[1]])


@pytest.mark.parametrize("chunk_lines", [1, 2, 7])
def test_malformed_quoting_matches_sequential_parser(spark, tmp_path, chunk_lines):
    rng, expected, start = Random(chunk_lines), [], 0
    lines = [
        "".join(rng.choices(['"', '"', ",", "x", '","'], k=rng.randint(1, 4)))
        for _ in range(500)
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    while start < len(lines):
        reader = csv.reader((line + "\n" for line in lines[start:]), strict=True)
        try:
            expected.append(next(reader))
            start += reader.line_num
        except csv.Error:
            expected.append(None)
            start += 1
    records_df = read_csv_records(_list_files(spark, tmp_path), chunk_lines)
    assert_rows(
        records_df.select("line_no", parse_csv_fields("line_text")),
        enumerate(expected, start=1),
    )


def test_restore_preserves_file_names_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "a b.csv",
        "_x/.y",
        "../up",
        "/abs",
        "a//b/",
        "50%41+@7:*é",
        "x.gz",
        "x._COPYING_",
        "",
        "語" * 5000,
    ]
    files = [(name, name.encode() + b"!") for name in names] + [("nothing", b"")]
    folder = str(tmp_path / "in box")
    archive.restore_files(
        create_local_df(spark, files, "file_name STRING, file_bytes BINARY"), folder
    )
    assert_rows(
        read_file_contents(archive.original_names(list_folder(spark, folder), folder)),
        files,
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]


def test_list_folder_includes_nested_and_empty_files_and_skips_hidden(spark, tmp_path):
    for name, text in {
        "a": "",
        "x/y z/b": "12",
        "x/.draft": "1",
        "_log/c": "1",
        "d._COPYING_": "1",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    assert_rows(
        list_folder(spark, str(tmp_path)).drop("location"), [("a", 0), ("x/y z/b", 2)]
    )


def test_chunked_restore_preserves_line_numbers(spark, tmp_path):
    lines = [
        ("site/a.csv", line_no, f'"line\n{line_no}"')
        for line_no in range(1, 26)
        if line_no not in (3, 4, 11)
    ]
    archive.restore_text_files(
        create_local_df(
            spark, lines, "file_path STRING, line_no BIGINT, line_text STRING"
        ),
        str(tmp_path),
        10,
    )
    chunks_df = archive.original_names(_list_files(spark, tmp_path), str(tmp_path))
    assert_rows(chunks_df.select("first_line"), [(1,), (12,), (21,)])
    assert_rows(
        read_csv_records(chunks_df).select(
            "file_path", expr("first_line + line_no - 1"), "line_text"
        ),
        lines,
    )


def _make_files_df(spark, **contents):
    return create_local_df(
        spark, list(contents.items()), "name STRING, file_bytes BINARY"
    )


def test_parses_all_cell_types(spark):
    shared_strings = "<si><t> a </t></si><si><r><t>b</t></r><r><t>c_x000D_</t></r><rPh><t>aid</t></rPh></si><si><t/></si>"
    styles = """<numFmts><numFmt numFmtId="164" formatCode="d/m/yy"/><numFmt numFmtId="165" formatCode='[Red]0 "days"'/>
        </numFmts><cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
    rows_xml = """<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c><c r="F3"/>
        <c r="AA3" t="str"><f>A1</f><v>cached</v></c></row>
        <row><c><v>1.50</v></c><c s="1"><v>44260.49999999</v></c><c s="2"><v>44260</v></c><c s="3"><v>7</v></c></row>"""
    date1904_workbook = workbook(
        {"S": '<row><c s="1"><v>1</v></c></row>'},
        "",
        styles,
        '<workbookPr date1904="1"/>',
    )
    files_df = _make_files_df(
        spark,
        a=workbook(
            {"First": rows_xml, "Second": make_sheet_xml([["x"]])},
            shared_strings,
            styles,
        ),
        b=date1904_workbook,
    )
    first_sheet = [(3, 2, " a "), (3, 3, "bc\r"), (3, 27, "cached"), (4, 1, "1.50")]
    first_sheet += [
        (4, 2, "2021-03-05 12:00:00"),
        (4, 3, "2021-03-05 00:00:00"),
        (4, 4, "7"),
    ]
    assert_rows(
        workbooks.explode_cells(workbooks.scan_workbooks(files_df)),
        [("a", 1, "First", *cell) for cell in first_sheet]
        + [("a", 2, "Second", 1, 1, "x"), ("b", 1, "S", 1, 1, "1904-01-02 00:00:00")],
    )


def test_corrupt_workbook_is_reported_and_yields_no_cells(spark):
    corrupt = workbook({"Fine": make_sheet_xml([["x"]]), "Damaged": "<row>"})
    scan_df = workbooks.scan_workbooks(
        _make_files_df(spark, cut=corrupt[:50], damaged=corrupt, text=b"a,b", empty=b"")
    )
    assert sorted(
        row["name"]
        for row in collect_dicts(workbooks.broken_workbooks(scan_df))
        if row["error"]
    ) == ["cut", "damaged"]
    assert workbooks.explode_cells(scan_df).isEmpty()


@pytest.mark.parametrize("sheet", ["Cases", 2])
def test_read_range_preserves_sheet_row_numbers(spark, sheet):
    rows = [["skip", "skip"], ["out", "b", None, "out"], ["out"], [], [None, None, "c"]]
    files_df = _make_files_df(
        spark,
        a=workbook({"Other": make_sheet_xml(rows), "Cases": make_sheet_xml(rows)}),
    )
    range_df = workbooks.read_range(files_df, sheet, "B:C", ["x", "y"], skip_rows=1)
    assert range_df.columns == ["name", "row_no", "x", "y"]
    assert_rows(range_df, [("a", 2, "b", None), ("a", 5, None, "c")])


def test_extract_html_elements(spark):
    def make_paragraph(content, level=None):
        return "paragraph", level, content, None

    rule = "rule", None, None, None
    cases = {
        "<H2>A &amp;amp;\xa0 b<br/>c</H2>outside<HR><p></p>": [
            make_paragraph("A &amp; b c", 2),
            rule,
            make_paragraph(""),
        ],
        "<p>a<!-- <p> --><script>'</p><p>'</script><style><hr></style>b</i>c": [
            make_paragraph("abc")
        ],
        "<div><p><b>one<p>two</b> three</div>outside": [
            make_paragraph("one"),
            make_paragraph("two three"),
        ],
        "<p>a<span>b</span><div>c</div>d<hr>outside": [make_paragraph("abcd"), rule],
        "<p>x<table>no<tr><th>h<td><p>a</p> b<tr><td>c<table><tr><td>d</table>e</td>no<tr></table>": [
            make_paragraph("x"),
            ("table", None, None, [["h", "a b"], ["cde"], []]),
        ],
        "<p>1 < 2 &amp": [make_paragraph("1 < 2 &")],
        "<![odd]><p>cut<!-- <p>never closed": [make_paragraph("cut")],
        None: [],
    }
    documents_df = create_local_df(spark, list(enumerate(cases)), "id INT, html STRING")
    expected = [
        (doc_id, pos, *element)
        for doc_id, elements in enumerate(cases.values())
        for pos, element in enumerate(elements)
    ]
    assert_rows(extract_html_elements(documents_df, "id", "html"), expected)


def test_event_log_round_trip(spark, awkward_dir, tmp_path):
    append_events(load(spark, awkward_dir, "form_submissions"), str(tmp_path))
    (tmp_path / "damaged.json").write_text(
        '{"seq": 1, "form\n\n{"seq": "one"}\n{"seq": 2}\n'
    )
    events_df, rejected_df = parse_submissions(spark.read.text(str(tmp_path)))
    assert_same_rows(collect_dicts(events_df), records(awkward_dir, "form_submissions"))
    expected_rejected = [
        ('{"seq": 1, "form', "does not parse"),
        ('{"seq": "one"}', "does not parse"),
        ('{"seq": 2}', "no form_name"),
    ]
    assert_rows(rejected_df, expected_rejected)
