"""Raw CSV line checks on small made-up uploads with odd lines."""

from tripflow.sources import uploads

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
          "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _ok(vendor="2", pickup="2020-01-18 04:25:30", passengers="1", total="14.30"):
    return f"{vendor},{pickup},2020-01-18 05:07:46,{passengers},3.21,1,N,183,245,2,10.50,0.50,0.5,0.00,0,0.3,{total},2.5"


def test_headers_by_name(spark):
    # Made-up uploads: a reordered lower-case header, a missing column, an extra column.
    rev = ",".join(reversed(HEADER.lower().split(",")))
    files = {
        "a.csv": [HEADER + "\r", _ok() + "\r"],
        "b.csv": [rev, _ok()],
        "c.csv": [HEADER.replace(",congestion_surcharge", ""), _ok()],
        "d.csv": [HEADER + ",airport_fee", _ok() + ",0"],
    }
    got = {r.file_name: r for r in uploads.check_file_headers(_lines(spark, files)).collect()}
    assert got["a.csv"].verdict == "ok" and got["a.csv"].n_columns == 18
    assert got["b.csv"].verdict == "ok"
    assert got["c.csv"].verdict == "missing_filled" and got["c.csv"].missing == ["congestion_surcharge"]
    assert got["d.csv"].verdict == "rejected" and got["d.csv"].extra == ["airport_fee"]


def test_validate_and_parse(spark):
    # Made-up lines: each odd line is built to trip one rejection reason.
    lines = [
        HEADER,
        _ok(),                                   # 2 accepted
        "",                                      # 3 empty, ignored
        _ok(passengers="1.0"),                   # 4 bad_integer
        _ok(total="abc"),                        # 5 bad_number
        _ok(pickup="x"),                         # 6 bad_pickup
        _ok() + ",extra",                        # 7 field_count
        _ok(vendor="NA", passengers=" 3 "),      # 8 accepted: token is NULL, blanks trimmed
        _ok(total=".50"),                        # 9 accepted
        '2,"2020-01-18 04:25:30",2020-01-18 05:07:46,1,3.21,1,"N,Y",183,245,2,10.50,0.50,0.5,0.00,0,0.3,14.30,2.5',
        _ok(),                                   # 11 repeated line, kept
    ]
    df = _lines(spark, {"up.csv": lines})
    reasons = {r.line_no: r.reason for r in uploads.validate_trip_lines(df).collect()}
    assert reasons == {4: "bad_integer", 5: "bad_number", 6: "bad_pickup", 7: "field_count"}
    parsed = {r.line_no: r for r in uploads.parse_trip_lines(df).collect()}
    assert sorted(parsed) == [2, 8, 9, 10, 11]
    assert parsed[8].vendorid is None and parsed[8].passenger_count == 3
    assert abs(parsed[9].total_amount - 0.5) < 1e-6
    assert parsed[10].store_and_fwd_flag == "N,Y"
    # accepted + rejected + empty = all data lines
    assert len(parsed) + len(reasons) + 1 == len(lines) - 1


def test_infer_and_null_tokens(spark):
    lines = [HEADER, _ok(vendor="NA"), _ok(passengers="1.5"), _ok()]
    df = _lines(spark, {"t.csv": lines})
    kinds = {r.column_name: r.inferred_type for r in uploads.infer_landing_schema(df).collect()}
    assert kinds["vendorid"] == "real"          # a NULL in an integer column types it real
    assert kinds["passenger_count"] == "real"
    assert kinds["pulocationid"] == "integer"
    assert kinds["tpep_pickup_datetime"] == "text"
    nulls = {r.column_name: r.null_fields for r in uploads.count_null_tokens(df).collect()}
    assert nulls == {"vendorid": 1}
