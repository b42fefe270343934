"""Landing from headered CSV files by column name."""

import os

import pytest

from tripflow.session import fresh_work_dir
from tripflow.sources.bucket import CsvTripSource

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
          "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
ROW = "2,2019-08-01 04:25:30,2019-08-01 05:07:46,NA,.50,1,N,183,245,2,10.50,0.50,0.5,0.00,0,0.3,14.30,2.5"


def test_csv_files_land_by_name(spark):
    # Made-up trip files: one in file order, one lower-case and reordered without a column.
    root = fresh_work_dir(spark, "csv")
    os.makedirs(f"{root}/trip data")
    with open(f"{root}/trip data/yellow_rides_2019-08.csv", "w") as fh:
        fh.write(HEADER + "\n" + ROW + "\n")
    names = HEADER.lower().split(",")[:-1]
    values = ROW.split(",")[:-1]
    with open(f"{root}/trip data/yellow_rides_2019-09.csv", "w") as fh:
        fh.write(",".join(reversed(names)) + "\n" + ",".join(reversed(values)) + "\n")
    src = CsvTripSource(spark, root, "nyc-tlc")
    rows = {r.file_name: r for r in src.read(["trip data/yellow_rides_2019-08.csv",
                                              "trip data/yellow_rides_2019-09.csv"]).collect()}
    a, b = rows["trip data/yellow_rides_2019-08.csv"], rows["trip data/yellow_rides_2019-09.csv"]
    assert a.passenger_count is None and abs(a.trip_distance - 0.5) < 1e-6 and a.pulocationid == 183
    assert a.congestion_surcharge == pytest.approx(2.5) and b.congestion_surcharge is None
    assert b.pulocationid == 183 and b.tpep_pickup_datetime == "2019-08-01 04:25:30"
    assert a.bucket == "nyc-tlc"
