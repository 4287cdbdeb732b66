import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfcast.sources import csv, schemas
from shelfcast.sources.uploads import parse_price_lines, rejected_lines
from tests.compare import column

EDGE_CASE_TEXTS = [
    "a,b",
    '12" tin',
    " padded ",
    "größe½",
    "back\\slash",
    "line\nbreak",
    "#hash",
    "NaN",
    "null",
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, 0.1 + 0.2) for text in EDGE_CASE_TEXTS], "id string, F1 double"
    )
    assert sorted(
        csv.CsvTable(spark, str(tmp_path)).write(df).read().collect()
    ) == sorted(df.collect())
    assert {path.read_text().splitlines()[0] for path in tmp_path.rglob("*.csv")} == {
        "id,F1"
    }


def test_read_sales_resolves_columns_by_name_in_any_order(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text(
        'd_10,state_id,comment,d_2,id,store_id,cat_id,dept_id,item_id\n-3,CA,hello,,"a, ""b""",007,c,p,i\n'
    )
    row = csv.read_sales(spark, str(path)).first()
    assert (row.id, row.store_id, row.d_2, row.d_10) == ('a, "b"', "007", None, -3)
    assert "comment" not in row


def test_read_sales_rejects_missing_columns(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("id,d_1\na,1\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        csv.read_sales(spark, str(path))


@pytest.mark.parametrize(
    ("line", "problem"),
    [("s,x,11101,cheap", "unreadable price"), ("s,x,wk1,1", "MALFORMED")],
)
def test_read_prices_rejects_non_numeric_values(spark, tmp_path, line, problem):
    path = tmp_path / "prices.csv"
    path.write_text(f"store_id,item_id,wm_yr_wk,sell_price\n{line}\n")
    with pytest.raises((Py4JJavaError, PySparkException), match=problem):
        csv.read_prices(spark, str(path)).collect()


def test_read_prices_rejects_inconsistent_column_order_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "store_id,item_id,wm_yr_wk,sell_price\ns,x,11101,1.5\n"
    )
    (tmp_path / "b.csv").write_text(
        "item_id,store_id,wm_yr_wk,sell_price\nx,s,11102,1.5\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv.read_prices(spark, str(tmp_path)).collect()


def test_read_calendar_accepts_short_column_names(spark, tmp_path):
    path = tmp_path / "calendar.csv"
    path.write_text(
        "date,wm_yr_wk,weekday,month,year,d,event_name_1,event_type_1,event_name_2,event_type_2,"
        "snap_CA,snap_TX,snap_WI\n"
        '2020-01-04,12001,Saturday,1,2020,d_1,"Bread, Salt",Civic,"",,1,0,0\n'
    )
    row = csv.read_calendar(spark, str(path)).first()
    assert (row.date_text, row.month_no, row.snap_ca) == ("2020-01-04", 1, 1)
    assert (row.event_name_1, row.event_name_2, row.event_type_2) == (
        "Bread, Salt",
        None,
        None,
    )


def test_parse_price_lines_assigns_first_matching_status(spark):
    # Synthetic lines, most of them intentionally malformed.
    expected_by_line = {
        " s , x ,011101, 2.50 ": ("ok", "s", "x", 11101, 2.5),
        "s,x,1,NaN": ("ok", "s", "x", 1, None),
        "\ts,x,1,": ("ok", "\ts", "x", 1, None),
        "": "bad_shape",
        "s,x,1,2,50": "bad_shape",
        "s,x,1,2,": "bad_shape",
        "store_id, item_id,wm_yr_wk,sell_price": "header",
        " ,x,1,n/a": "bad_key",
        "s,x,wk1,1": "bad_key",
        "s,x,1234567890,1": "bad_key",
        "s,x,١٢,1": "bad_key",
        "s,x,1,-1": "bad_price",
        "s,x,1,1.": "bad_price",
        "s,x,1,nan": "bad_price",
        "s,x,1,1\n": "bad_price",
    }
    lines = [(line_id, "f.csv", text) for line_id, text in enumerate(expected_by_line)]
    parsed_df = parse_price_lines(
        spark.createDataFrame(lines, schemas.to_ddl(schemas.UPLOADS_SCHEMA))
    )
    for text, *actual in parsed_df.select(
        "line_text", "status", *schemas.PRICES_SCHEMA
    ).collect():
        expected = expected_by_line[text]
        assert tuple(actual) == (
            (expected, None, None, None, None)
            if isinstance(expected, str)
            else expected
        )
    assert (
        column(rejected_lines(parsed_df), "reason", "line_id")
        == list(expected_by_line.values())[3:]
    )
