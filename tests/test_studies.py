"""Study questions on small tables with answers worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from cohortlake.operators.register import REGISTER_COLUMNS
from cohortlake.sources.delimited import scan_csv2, write_csv2

D = dt.date
EVENT = "dataset_filename string, data_id string, subject_id string, event_date date, case_control string"
VALUE = "source_file string, sample_id string, analyte string, value double"


def test_delimited_delivery_reads_back_as_written(spark, scratch):
    rows = [("x;1", ' say "a;b" ', 0.1, D(1800, 1, 2), 7), ("x;1", "two\nlines", 1e-7, None, None), ("y", "", 12345678901234567.0, None, 1), ("y", None, None, None, 2)]
    df = spark.createDataFrame(rows, "file string, note string, v double, day date, n long")
    write_csv2(df.repartition(4), f"{scratch}/out", "file")
    back = scan_csv2(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert back.select("_metadata.file_path").distinct().count() == 2
