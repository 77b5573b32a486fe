import html
import re

import pytest

from caseloom.plans.dictionary import queries, sql
from caseloom.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_rows,
    records,
    run_duckdb_query,
    write_tables,
)


def test_resumed_load_matches_full_load(spark, awkward_dir, tmp_path, output_dir):
    (segment,) = run_duckdb_query(
        awkward_dir,
        f"FROM ({sql.DICTIONARY_SEGMENTS}) WHERE doc_id = 5 AND segment = 40",
    )
    partial_elements = [
        row
        for row in records(awkward_dir, "doc_elements")
        if row["doc_id"] != 5 or row["pos"] < segment["start_pos"]
    ]
    partial_dir = write_tables(
        tmp_path / "begun",
        doc_elements=partial_elements,
        lookup_lists=records(awkward_dir, "lookup_lists"),
    )
    queries.data_dictionary(spark, partial_dir, output_dir=output_dir)

    resumed_df = queries.data_dictionary(
        spark, awkward_dir, resume={5: 30}, output_dir=output_dir
    )
    assert_matches_sql(resumed_df, awkward_dir, sql.DATA_DICTIONARY)
    assert_matches_sql(
        Store(spark, output_dir).read("property_catalog"),
        awkward_dir,
        sql.DICTIONARY_PROPERTY_CATALOG,
    )


def _make_document(*segments, doc_id=1):
    texts = [text for lines in segments for text in [None, *lines]]
    return [
        {
            "doc_id": doc_id,
            "pos": pos,
            "kind": "paragraph" if text else "rule",
            "element_text": text,
        }
        for pos, text in enumerate(texts)
    ]


@pytest.mark.parametrize("resume", [None, {1: 2}])
def test_reloading_shortened_document_removes_stale_records(
    spark, tmp_path, output_dir, resume
):
    a = ["API Name: a"]
    b = ["API Name: b", "Gone: 1"]
    c = ["API Name: c"]
    other_doc = _make_document(["API Name: z"], doc_id=2)
    for run, (segments, options) in enumerate(
        [((a, b, c), {}), ((a, c), {"resume": resume})]
    ):
        data_dir = write_tables(
            tmp_path / str(run), doc_elements=_make_document(*segments) + other_doc
        )
        dictionary_df = queries.data_dictionary(
            spark, data_dir, output_dir=output_dir, **options
        )
    assert_rows(dictionary_df.select("api_name"), [("a",), ("c",), ("z",)])
    used_properties = (
        Store(spark, output_dir).read("property_catalog").filter("line_count > 0")
    )
    assert_rows(used_properties.select("property", "line_count"), [("API Name", 3)])


def test_wide_export_includes_all_properties(spark, data_dir):
    catalog = run_duckdb_query(
        data_dir,
        f"FROM ({sql.DICTIONARY_PROPERTY_CATALOG}) WHERE column_no > 6 ORDER BY column_no",
    )
    expected = []
    for record in run_duckdb_query(data_dir, sql.DATA_DICTIONARY):
        extra = {
            entry["property"]: entry["property_value"] for entry in record.pop("extra")
        }
        expected.append(
            (*record.values(), *[extra.get(row["property"]) for row in catalog])
        )
    assert_rows(queries.dictionary_wide_export(spark, data_dir), expected)


def test_wide_export_pivots_many_properties_to_columns(spark, tmp_path):
    properties = {f"P{i}": str(i) for i in range(600)}
    data_dir = write_tables(
        tmp_path, doc_elements=_make_document(map(": ".join, properties.items()))
    )
    assert (
        properties.items()
        <= queries.dictionary_wide_export(spark, data_dir).first().asDict().items()
    )


def test_element_scan_matches_regex_paragraph_extraction(spark, sample_dir):
    expected = []
    for page in records(sample_dir, "pages"):
        visible_html = re.sub(
            r"(?s)<!--.*?-->|<(script|style)>.*?</\1>", "", page["html"] or ""
        )
        for pos, (tag, inner_html) in enumerate(
            re.findall(r"(?s)<(p|h1)>(.*?)(?=</?(?:p|h1|article)>|\Z)", visible_html)
        ):
            text = html.unescape(re.sub("<[^>]*>", "", inner_html.replace("<br>", " ")))
            expected.append(
                (
                    page["page_id"],
                    pos,
                    "paragraph",
                    1 if tag == "h1" else None,
                    " ".join(text.split()),
                    None,
                )
            )
    assert_rows(queries.document_element_scan(spark, sample_dir), expected)


def test_builds_dictionary_from_html_files(spark, awkward_dir, tmp_path):
    (tmp_path / "fields.html").write_text(
        """<h1>Intake</h1><hr><p>Feild Name: Age<p>Notes: at 10:30<p>*skip: me<h1>Calls</h1><hr><p></p>
        <hr><p>Notes: ignored<table><tr><th>Object<tr><td>Call<td>Result<td>result_c<td>Text</table>
        <span style="color:red; font-size:12.5pt">Large</span>
        <hr><p>API Name: <span>x</span><p>Values: 1</p><span style="font-size:12pt">Values: 2</span>"""
    )
    assert_rows(
        queries.data_dictionary(spark, awkward_dir, html_dir=str(tmp_path)).drop(
            "doc_id", "row_no"
        ),
        [
            (1, "Intake", ".", "Age", None, None, "at 10:30", []),
            (3, "Calls", "result_c", "Result", "Text", "Call", "", []),
            (
                4,
                "Large",
                "x",
                None,
                None,
                None,
                None,
                [{"property": "Values", "property_value": "2"}],
            ),
        ],
    )
