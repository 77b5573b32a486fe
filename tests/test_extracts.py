import datetime as dt
from functools import partial

import pytest

from caseloom.plans.extracts import history, queries, sql
from caseloom.plans.extracts.files import CONTACTS, INTERACTIONS, Extracts, Selection
from caseloom.plans.extracts.incremental import get_merge_history, merge_new_files
from caseloom.plans.extracts.quality import (
    CatalogCheck,
    FieldCheck,
    check_catalog_tables,
)
from caseloom.sources.folders import scan_folder, watch_folder
from caseloom.sources.store import Store
from caseloom.streaming.jobs import upsert_extracts
from tests.support import assert_matches_sql, assert_rows, extract, table, write_tables

BASE_LINES = [
    "contact_id,modified_at,phone",
    "a,2021-08-24,1",
    "b,2021-08-24,2",
    "c,2021-08-01,3",
]
DELTA_LINES = [
    "note,contact_id,phone,modified_at",
    "x,b,,2021-09-02",
    ",d,4,2021-09-01",
]
START_DATE = dt.date(2021, 8, 24)


def test_field_check_on_csv_directory(spark, tmp_path):
    (tmp_path / "contacts_2021-08-24.csv").write_text("\n".join(BASE_LINES))
    (tmp_path / "contacts_2021-09-02.csv").write_text(
        "\r\n".join(DELTA_LINES), encoding="utf-8-sig"
    )
    (tmp_path / "contacts_2021-02-16.csv").write_text(
        "contact_id,before_the_floor\nz,1"
    )
    selection = Selection.to_fold(CONTACTS, start=dt.date(2020, 1, 1))
    extracts = Extracts.from_files(scan_folder(spark, str(tmp_path)), selection)
    database_df = table(
        spark,
        "contacts",
        [
            {"contact_id": key, "phone": "1", "modified_at": dt.datetime(2021, 8, 24)}
            for key in "ab"
        ],
    )

    check = FieldCheck(
        CONTACTS, extracts, database_df, START_DATE, ["2021-08", "2021-09"]
    )
    assert_rows(
        check.snapshot.select("contact_id", "phone", "note"),
        [("a", "1", None), ("b", None, "x"), ("c", "3", None), ("d", "4", None)],
    )
    assert_rows(
        check.summary.select(
            "field",
            "overall_extract",
            "overall_variance",
            "aug_variance",
            "sep_variance",
        ),
        [
            ("contact_id", 3, 1, -1, 2),
            ("modified_at", 3, 1, -1, 2),
            ("phone", 2, 0, -1, 1),
            ("note", 1, 1, 0, 1),
        ],
    )


def test_field_check_on_database_or_extracts_only(spark, awkward_dir, output_dir):
    options = {
        "table": "contacts",
        "fields": ["phone"],
        "months": ["2021-08", "2022-08"],
        "output_dir": output_dir,
    }
    database_report = queries.field_qc_report(
        spark, awkward_dir, check_extracts=False, **options
    )
    assert database_report.columns == [
        "table_name",
        "field",
        "overall_sql",
        "aug_2021_sql",
        "aug_2022_sql",
    ]
    written_rows = Store(spark, output_dir).read("contacts_field_summary").collect()
    assert written_rows == database_report.collect()
    assert [row.field for row in written_rows] == ["contact_id", "modified_at", "phone"]
    assert (
        queries.field_qc_report(
            spark, awkward_dir, check_database=False, **options
        ).columns[-1]
        == "aug_2022_extract"
    )
    with pytest.raises(ValueError, match="nothing to check"):
        queries.field_qc_report(
            spark, awkward_dir, check_extracts=False, check_database=False
        )


def test_snapshot_stores_every_column_and_quarantines_every_rejected_line(
    spark, awkward_dir, output_dir
):
    queries.extract_snapshot(spark, awkward_dir, output_dir=output_dir)
    store = Store(spark, output_dir)
    assert {"notes", "Notes_2", "file_date_2", "a.b"} <= set(
        store.read("snapshot").columns
    )
    rejected_sql = f"""WITH {sql.PARSED_EXTRACTS} SELECT file_path, line_no, line_text
        FROM (FROM lines EXCEPT FROM accepted) JOIN extract_lines USING (file_path, line_no)
        WHERE root = 'interactions' AND file_date >= DATE '2021-08-24'"""
    assert all(
        row["reason"]
        for row in assert_matches_sql(
            store.read("quarantine"), awkward_dir, rejected_sql, ["reason"]
        )
    )


def test_merge_evolves_schema_skips_processed_files_and_keeps_latest_versions(
    spark, output_dir
):
    base = extract("contacts_2021-08-24.csv", *BASE_LINES)
    delta = extract("contacts_2021-09-02.csv", *DELTA_LINES)
    late_older_file = extract(
        "contacts_2021-08-30.csv", "contact_id,phone,commit", "b,stale", "c,5,yes"
    )
    late_site_file = extract("other/contacts_2021-09-02.csv", "contact_id,phone", "e,6")
    for lines in (
        base,
        base + delta,
        base + delta,
        base + delta + late_older_file + late_site_file,
    ):
        load_extracts = partial(
            Extracts.from_lines, table(spark, "extract_lines", lines)
        )
        merge_new_files(
            load_extracts, Selection.to_fold(CONTACTS), Store(spark, output_dir)
        )

    store = Store(spark, output_dir)
    expected_rows = [
        ("a", "1", None),
        ("b", None, "x"),
        ("c", "5", None),
        ("d", "4", None),
        ("e", "6", None),
    ]
    assert_rows(
        store.read("contacts").select("contact_id", "phone", "note"), expected_rows
    )
    assert_rows(store.read("contacts").select("commit_2").dropna(), [("yes",)])
    expected_history = [
        (START_DATE, 3, 0, 0, 3),
        (dt.date(2021, 8, 30), 0, 1, 1, 3),
        (dt.date(2021, 9, 2), 2, 1, 0, 5),
    ]
    assert_rows(get_merge_history(store).drop("root"), expected_history)


def test_history_returns_point_in_time_snapshots(spark):
    lines = extract("contacts_2021-08-24.csv", *BASE_LINES) + extract(
        "contacts_2021-09-02.csv", *DELTA_LINES
    )
    extracts = Extracts.from_lines(
        table(spark, "extract_lines", lines), Selection.to_fold(CONTACTS)
    )
    versions = history.build_version_history(extracts, ["phone"])
    for day, phones in [(1, ["1", "2", "3"]), (2, ["1", None, "3", "4"])]:
        assert_rows(
            history.get_versions_as_of(versions, dt.date(2021, 9, day)).select(
                "record_id", "phone"
            ),
            zip("abcd", phones),
        )


def test_unclosed_quote_quarantines_one_line_for_table_folder_and_stream_sources(
    spark, tmp_path
):
    file_name = "interactions_2021-08-25.csv"
    extract_dir = tmp_path / "extracts"
    lines = [
        "\ufeffinteraction_id,modified_at,notes",
        'a,2021-08-25,5" disk',
        'b,2021-08-25,"cut off',
    ]
    lines += [f"{i},2021-08-25,fine" for i in range(1000)]
    data_dir = write_tables(tmp_path / "data", extract_lines=extract(file_name, *lines))
    extract_dir.mkdir()
    (extract_dir / file_name).write_text("\n".join(lines))
    queries.extract_snapshot(spark, data_dir, output_dir=f"{tmp_path}/table")
    queries.extract_snapshot(
        spark, data_dir, extract_dir=str(extract_dir), output_dir=f"{tmp_path}/folder"
    )
    upsert_extracts(
        watch_folder(spark, str(extract_dir)),
        INTERACTIONS,
        ["notes"],
        f"{tmp_path}/stream",
    ).awaitTermination()
    for source in ("table", "folder", "stream"):
        store = Store(spark, f"{tmp_path}/{source}")
        assert_rows(
            store.read("snapshot").groupBy("notes").count(),
            [("fine", 1000), ('5" disk', 1)],
        )
        assert_rows(
            store.read("quarantine"), [(file_name, 3, "not valid CSV", lines[2])]
        )
    assert_rows(
        queries.snapshot_preview(spark, data_dir, n=1).select("interaction_id"),
        [("a",), ("999",)],
    )


def test_handles_very_wide_schema(spark, tmp_path, output_dir):
    header = ",".join(
        ["interaction_id", "modified_at", *(f"c{i}" for i in range(1999))]
    )
    lines = extract(
        "interactions_2021-08-24.csv", header, "a,2021-08-24" + "," * 1999 + "last"
    )
    for site in range(200):
        lines += extract(
            f"headerless {site}/interactions_2021-08-24.csv",
            f"id {site},text {site}",
            "more,text",
        )
    data_dir = write_tables(tmp_path / "data", extract_lines=lines)

    assert queries.extract_snapshot(spark, data_dir, output_dir=output_dir).count() == 1
    assert_rows(
        Store(spark, output_dir).read("snapshot").select("c1998", "text 199"),
        [("last", None)],
    )
    assert_rows(
        queries.field_qc_report(spark, data_dir).groupBy("overall_extract").count(),
        [(0, 2398), (1, 3)],
    )
    assert_rows(
        queries.extract_completeness_drops(spark, data_dir)
        .groupBy("populated")
        .count(),
        [(0, 2398), (1, 3)],
    )
    assert_rows(
        queries.extract_incremental_merge(spark, data_dir),
        [("interactions", START_DATE, 1, 0, 0, 1)],
    )


def test_snapshot_and_field_check_support_custom_tables(spark, tmp_path):
    lines = extract(
        "visits_2021-08-24.csv",
        "visit,modified_at,room,other",
        "v,2021-08-24,1,x",
        "v,2021-08-25,2,y",
    )
    data_dir = write_tables(tmp_path, extract_lines=lines)
    options = {"table": "visits", "key": "visit"}
    dates = dt.date(2021, 8, 25), START_DATE
    assert_rows(
        queries.extract_snapshot(spark, data_dir, **options),
        [("v", "2021-08-25", "2", "y", *dates)],
    )
    rooms_df = queries.extract_snapshot(spark, data_dir, **options, fields=["room"])
    assert_rows(rooms_df, [("v", "2021-08-25", "2", *dates)])
    check = queries.field_check(
        spark, data_dir, **options, fields=["room"], months=[], check_database=False
    )
    assert_rows(check.snapshot.select("visit", "room"), [("v", "2")])
    assert_rows(
        check.summary,
        [("visits", field, 1) for field in ("visit", "modified_at", "room")],
    )


def test_catalog_check_reads_tables_by_name_and_returns_snapshots(spark, output_dir):
    database_rows = [
        {"contact_id": "a", "phone": " ", "modified_at": dt.datetime(2021, 10, 1)}
    ]
    table(spark, "contacts", database_rows).createOrReplaceTempView("people_to_check")
    lines = table(
        spark, "extract_lines", extract("contacts_2021-08-24.csv", *BASE_LINES)
    )
    checks = [CatalogCheck(CONTACTS, ["phone"], "people_to_check")]
    store = Store(spark, output_dir)
    snapshots, summary = check_catalog_tables(
        checks, partial(Extracts.from_lines, lines), START_DATE, START_DATE, store
    )
    assert_rows(
        snapshots["contacts"].select("contact_id", "phone"),
        [("a", "1"), ("b", "2"), ("c", "3")],
    )
    for counts in (summary, store.read("field_summary")):
        phone_counts = counts.filter("field = 'phone'").drop("table_name", "field")
        assert_rows(
            phone_counts,
            [("2021-08", 2, 0, 2), ("2021-10", 0, 0, 0), ("Overall", 2, 0, 2)],
        )
