"""Report bundles, the CSV export loader and the workbook reader on files the tests write."""

import io
import os
import tempfile
import zipfile

import pytest

from casemetrics.plans import bundles, comments, rate
from casemetrics.sources.csv_exports import MissingColumnsError, load_csv_exports
from casemetrics.sources.files import newest_file

from compare import rows_of


def _rows(df):
    return rows_of(df.toPandas())


def test_rate_bundle_replaces_previous_report(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = bundles.write_rate_report(spark, sf_small, out)
    second = bundles.write_rate_report(spark, sf_small, out)
    assert first["run"] != second["run"]
    current = bundles.read_bundle(spark, out)
    assert set(current) == {"source_data", "resolution_counts", "category_rates", "manager_rates", "coverage"}
    assert second["rows"] == {name: table.count() for name, table in current.items()}
    assert _rows(current["category_rates"]) == _rows(rate.rate_report(spark, sf_small))
    cov = current["coverage"].first()
    assert cov["matched_rows"] + cov["fallback_rows"] == cov["total_rows"]


def test_comment_bundle_tables(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bundles.write_comment_report(spark, sf_small, out)
    current = bundles.read_bundle(spark, out)
    cols = current["cleaned_data"].columns
    assert cols[cols.index("advisor_comments") + 1] == "cleaned_comments" and cols[-1] == "category_group"
    assert _rows(current["by_category"]) == _rows(comments.comment_report(spark, sf_small))
    assert current["by_manager"].where("is_total").count() == 1


def test_queue_and_weekly_bundles(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bundles.write_queue_report(spark, sf_small, out)
    assert bundles.read_bundle(spark, out)["view_stats"].count() == 27
    out2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bundles.write_weekly_scorecard(spark, sf_small, out2)
    card = bundles.read_bundle(spark, out2)["scorecard"]
    assert {"skip_manager", "category", "current_skill", "role", "tenure"} <= set(card.columns)


def test_csv_loader_keeps_text_order_and_checks_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made up for the test: an ID with leading zeros, NA tokens, a comment spanning two lines
    with open(os.path.join(folder, "case_data_20260907_000.csv"), "w", encoding="utf-8") as fh:
        fh.write(' Case ID ,Requester,Advisor Comments\n')
        fh.write('00123, ann ,"#Tool_error\nsecond line"\n')
        fh.write('456,N/A,NA\n')
        fh.write('789,bob,\n')
    df = load_csv_exports(spark, folder, required=["Case ID", "Requester"])
    rows = [tuple(r) for r in df.orderBy("file_row").select("Case ID", "Requester", "Advisor Comments",
                                                             "source_file").collect()]
    assert rows == [
        ("00123", " ann ", "#Tool_error\nsecond line", "case_data_20260907_000.csv"),
        ("456", None, None, "case_data_20260907_000.csv"),
        ("789", "bob", None, "case_data_20260907_000.csv"),
    ]
    with pytest.raises(MissingColumnsError):
        load_csv_exports(spark, folder, required=["Gap"])


def _shared_string_workbook() -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                    f'<sheet name="Resolved Cases" sheetId="1" r:id="rId1"/>'
                    f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                    f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
                    '</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t> Case_ID </t></si><si><t>IN REVIEW</t></si>'
                    '<si><r><t>40</t></r><r><t>01</t></r></si></sst>')
        # header from shared strings, a sparse row (column B only), a cached formula value
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><f>1+2</f><v>3</v></c></row>'
                    '<row r="4"><c r="C4" t="inlineStr"><is><t>n/a</t></is></c></row>'
                    '</sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>'
                    '<row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_newest_file_by_modification_time(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, name in enumerate(["case_data_b.csv", "case_data_a.csv", "notes.txt"]):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write("Case ID\n1\n")
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    assert newest_file(spark, folder, "case_data_*.csv").endswith("case_data_a.csv")
    with pytest.raises(FileNotFoundError):
        newest_file(spark, folder, "resolution_data_*.csv")
