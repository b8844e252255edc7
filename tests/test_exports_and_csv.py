"""CSV export parsing and the CSV round trip, on text made up for the test."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from pricewatch.sources import csv_files

HEADER = ("id,url,region_url,price,year,manufacturer,model,condition,cylinders,fuel,odometer,title_status,"
          "transmission,VIN,drive,size,type,paint_color,image_url,description,county,state,lat,long,posting_date")


def _record(**kw):
    cols = HEADER.split(",")
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow([kw.get(c, "") for c in cols])
    return buf.getvalue()


def test_csv_round_trip_keeps_strings_exact(spark, tmp_path):
    rows = [(1, " lead", "trail ", 'q"uote', "a,b", "line\nbreak", ""),
            (1, " lead", "trail ", 'q"uote', "a,b", "line\nbreak", ""), (2, None, "x", "", "", "", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string, e string, f string")
    path = str(tmp_path / "out")
    csv_files.write_csv(df, path)
    back = csv_files.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.where(F.col("f").isNull()).count() == 1


def test_null_marks_of_other_tools_are_kept_as_text(spark, tmp_path):
    df = spark.createDataFrame([(1, "\\N"), (2, "null"), (3, None)], "id long, a string")
    csv_files.write_csv(df, str(tmp_path / "marks"))
    assert sorted(csv_files.read_csv(spark, str(tmp_path / "marks"), df.schema).collect()) == sorted(df.collect())
