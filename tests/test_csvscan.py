"""Scans of exported CSV lines."""

from __future__ import annotations

import datetime as dt

from plantpulse.operators import csvscan
from plantpulse.sources.tables import EXPORT_LINES_SCHEMA


def lines(spark, files: dict[str, list[str]]):
    rows, line_id = [], 0
    for name, texts in files.items():
        for no, text in enumerate(texts, start=1):
            line_id += 1
            rows.append((line_id, name, no, text))
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)


def test_environment_rows_by_header_name(spark):
    # Export lines made up for the test: reordered header, CR endings, blanks.
    df = lines(spark, {"exports/b1/env_data.csv": [
        "ReadTime , temperature,humidity,pressure\r",
        "2024-05-06T10:00:00,20.5,90,1001.25\r",
        "",
        "2024-05-06 10:01:00,n/a,91.5,\r",
        "junk,1,2,3",
    ]})
    got = sorted((tuple(r)[2:] for r in csvscan.environment_rows(df).collect()), key=repr)
    assert got == sorted([
        (dt.datetime(2024, 5, 6, 10, 0), 90.0, 1001.25, 20.5),
        (dt.datetime(2024, 5, 6, 10, 1), 91.5, None, None),
        (None, 2.0, 3.0, 1.0),
    ], key=repr)


def test_machine_rows_quoted_fields(spark):
    # Export lines made up for the test.
    df = lines(spark, {"exports/b1/machine_data.csv": [
        "machine_id,current,current_alert,location,name,state,reading_time,type",
        'm1,12.5,10,"Werk 2, Bay 2","Saw ""S""",working,2024-05-06T10:00:00.123Z,saw',
        "m2,,22,Hall Süd – Bay 2,Mill,idle,2024-05-06T12:00:00+02:00,MILL\r",
        "m3,x,,Hall,Lathe,working,1970-01-01T00:00:00,lathe",
    ]})
    got = {r.machine_id: r for r in csvscan.machine_rows(df).collect()}
    assert got["m1"].location == "Werk 2, Bay 2" and got["m1"].name == 'Saw "S"'
    assert got["m1"].reading_time == dt.datetime(2024, 5, 6, 10, 0, 0, 123000) and got["m1"].current == 12.5
    assert got["m2"].current is None and got["m2"].location == "Hall Süd – Bay 2" and got["m2"].type == "MILL"
    assert got["m2"].reading_time == dt.datetime(2024, 5, 6, 10, 0)
    assert got["m3"].current is None and got["m3"].current_alert is None and got["m3"].reading_time is None


def test_training_rows_drop_every_header(spark):
    # Training lines made up for the test.
    df = lines(spark, {
        "exports/b1/lathe.csv": [
            "current,temperature,pressure,humidity,type",
            "15.049,17.56,996.43,90.27,lathe\r",
            "CURRENT,TEMPERATURE,PRESSURE,HUMIDITY,TYPE",
            "",
            "n/a,17,996,90,lathe",
            "12,21,1005,86,lathe",
            "1,2,3,lathe",
            "1,2,3,4,lathe,extra",
        ],
        "exports/b1/notes.csv": ["current,temperature,pressure,humidity,type", "1,2,3,4,x"],
    })
    got = sorted((r.type, r.current, r.temperature, r.pressure, r.humidity)
                 for r in csvscan.training_rows(df).collect())
    assert got == [("lathe", 12.0, 21.0, 1005.0, 86.0), ("lathe", 15.049, 17.56, 996.43, 90.27)]
