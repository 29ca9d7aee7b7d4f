"""Schedule files: CSV reading by header, later rows winning, and file checks."""

from __future__ import annotations

import os

from railpulse.sources import dimensions as D

# A made-up stops file: quoted names with commas and doubled quotes, an id that starts with
# a digit, a repeated platform id whose later line wins, and a blank entrance name.
STOPS_CSV = '''stop_id,stop_code,stop_name,stop_desc,stop_lat,stop_lon,zone_id,plc_url,location_type,parent_station
12TH-1,,"Twelfth St, Oak",,37.80,-122.27,,,0,12TH
007-1,,"The ""Old"" Mill",,37.70,-122.20,,,0,007
12TH,,"Twelfth St, Oak",,37.80,-122.27,,,1,
12TH_E1,,,,37.80,-122.27,,,2,12TH
12TH-1,,Twelfth Street – Oak,,37.80,-122.27,,,0,12TH
'''

TRIPS_CSV = '''route_id,service_id,trip_id,trip_headsign,direction_id,block_id,shape_id
R1,WKDY,1000001WKDY,North,0,,
R1,WKDY,1000002WKDY,South ,1,,
R2,WKDY,1000001WKDY,Harbor,0,,
R2,WKDY,1000003WKDY,,1,,
'''


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def test_csv_read_by_header_and_last_line_wins(spark, scratch_dir):
    stops = D.read_stops_csv(spark, write(scratch_dir, "stops.txt", STOPS_CSV))
    current = {r.stop_id: r.stop_name for r in D.current_stops(stops).collect()}
    assert current == {"12TH-1": "Twelfth Street – Oak", "007-1": 'The "Old" Mill',
                       "12TH": "Twelfth St, Oak", "12TH_E1": ""}
    trips = D.read_trips_csv(spark, write(scratch_dir, "trips.txt", TRIPS_CSV))
    lines = {r.trip_id: (r.headsign, r.route_id) for r in D.trip_lines(trips).collect()}
    assert lines == {"1000001WKDY": ("Harbor", "R2"), "1000002WKDY": ("South ", "R1"),
                     "1000003WKDY": ("", "R2")}


def test_file_checks(spark, scratch_dir):
    stops = D.read_stops_csv(spark, write(scratch_dir, "stops.txt", STOPS_CSV))
    trips = D.read_trips_csv(spark, write(scratch_dir, "trips.txt", TRIPS_CSV))
    found = sorted((r.file, r.problem, r.id) for r in D.schedule_file_checks(stops, trips).collect())
    assert found == [
        ("stops_file", "blank_name", "12TH_E1"),
        ("stops_file", "repeated_id", "12TH-1"),
        ("trips_file", "blank_name", "1000003WKDY"),
        ("trips_file", "repeated_id", "1000001WKDY"),
        ("trips_file", "untrimmed_name", "1000002WKDY"),
    ]


def test_missing_column_is_reported(spark, scratch_dir):
    path = write(scratch_dir, "bad_trips.txt", "route_id,service_id\nR1,WKDY\n")
    try:
        D.read_trips_csv(spark, path)
    except D.MissingColumnError as err:
        assert "trip_id" in str(err)
    else:
        raise AssertionError("a trips file without trip_id must be refused")


def test_line_numbers_survive_split_files(spark, scratch_dir):
    # A made-up stops file large enough to be read in many splits; every stop_id is the
    # line it sits on, so each row's line number can be checked against its id.
    lines = ["stop_id,stop_name"] + [f"{n},Stop {n}" for n in range(2, 3002)]
    path = write(scratch_dir, "many_stops.txt", "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        stops = D.read_stops_csv(spark, path)
        assert stops.rdd.getNumPartitions() > 5
        rows = stops.select("line_no", "stop_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3000
    assert all(r.line_no == int(r.stop_id) for r in rows)
