"""Small frames built by the tests."""

import datetime as dt

from pyspark.sql.types import StringType, StructField, StructType

SNAP_COLS = ["APINumber", "UploadKey", "IngredientKey", "OperatorName", "JobEndDate", "CASNumber", "raw_filename"]

# A tiny old and new snapshot pair: reordered rows, a removal, edits,
# an added line, a duplicated row and a well move.
OLD = """001,U1,I01,Acme,2020-01-01,7732-18-5,f1.csv
001,U1,I02,Acme,2020-01-01,,f1.csv
002,U2,I03,Bolt,2020-02-01,67-56-1,f1.csv
003,U3,I04,Core,2020-03-01,67-56-1,f2.csv
003,U4,I05,Core,2020-04-01,64-17-5,f2.csv
004,U5,I06,Dyna,2020-05-01,7732-18-5,f2.csv
004,U5,I07,Dyna,2020-05-01,64-17-5,f2.csv
005,U6,I08,Echo,2020-06-01,7732-18-5,f3.csv
006,U7,I10,Flux,2020-07-01,67-56-1,f3.csv
007,U8,I11,Gale,2020-08-01,67-56-1,f4.csv"""

NEW = """001,U1,I02,Acme,2020-01-01,,f2.csv
001,U1,I01,Acme,2020-01-01,7732-18-5,f2.csv
003,U3,I04,Core,2020-03-01,67-56-1,f1.csv
003,U4,I05,Core,2020-04-01,proprietary,f1.csv
004,U5,I06,Dyna LLC,2020-05-01,7732-18-5,f1.csv
004,U5,I07,Dyna LLC,2020-05-01,64-17-5,f2.csv
005,U6,I08,Echo,2020-06-01,7732-18-5,f2.csv
005,U6,I09,Echo,2020-06-01,64-17-5,f3.csv
006,U7,I10,Flux,2020-07-01,67-56-1,f3.csv
006,U7,I10,Flux,2020-07-01,67-56-1,f3.csv
008,U8,I11,Gale,2020-08-01,67-56-1,f5.csv
009,U9,I12,Halo,2020-09-01,67-56-1,f5.csv"""

OLD_DAY = dt.date(2024, 1, 13)
NEW_DAY = dt.date(2024, 1, 20)


def parse(text):
    return [tuple(line.split(",")) for line in text.splitlines()]


def archive(spark, old=OLD, new=NEW):
    schema = StructType([StructField("snapshot_date", StringType())]
                        + [StructField(c, StringType()) for c in SNAP_COLS])
    rows = [(OLD_DAY.isoformat(), *r) for r in parse(old)] + [(NEW_DAY.isoformat(), *r) for r in parse(new)]
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("snapshot_date", df.snapshot_date.cast("date"))
