import os

from pyspark.sql import functions as F

from cabflow.operators import cleaning
from cabflow.plans import monthly
from cabflow.schemas import RAW_COLUMNS
from tests.compare import rows_of
from tests.rows import raw_frame, sample_rows

HEADER = ",".join(RAW_COLUMNS)
FILE = "yellow_tripdata_2021-01_001.csv"


def csv_text(rows):
    return "\n".join([HEADER, *(",".join("" if v is None else str(v) for v in r[2:]) for r in rows)]) + "\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write(text)


def fact(spark, root):
    return rows_of(spark.read.parquet(f"{root}/{monthly.FACT_TABLE}").select(*cleaning.CLEAN_COLUMNS).toPandas())


def test_months_come_only_from_their_own_files(spark, tmp_dir):
    rows = sample_rows()
    want = rows_of(cleaning.clean_trips(raw_frame(spark, rows)).toPandas())
    write(f"{tmp_dir}/one", FILE, csv_text(rows) + "\n1,2,3\n" + "x" * 5000 + "\r\n")
    root = f"{tmp_dir}/lake"
    loaded = monthly.load_csv_months(spark, f"{tmp_dir}/one", root)
    assert rows_of(loaded.select(*cleaning.CLEAN_COLUMNS).toPandas()) == want
    rejected = spark.read.parquet(f"{root}/{monthly.REJECTED_LINES_TABLE}")
    assert sorted((r["line_no"], r["reason"]) for r in rejected.collect()) == [(6, "field_count"), (7, "field_count")]
    # The same file under another name, one of another kind, and one without a month.
    for name in ("yellow_tripdata_2021-01_002.csv", "green_tripdata_2021-01.csv", "yellow_trips.csv"):
        write(f"{tmp_dir}/one", name, csv_text(rows))
    monthly.load_csv_months(spark, f"{tmp_dir}/one", root)
    assert fact(spark, root) == want
    # Another month, in which none of these trips is valid, leaves January as it was.
    write(f"{tmp_dir}/two", "yellow_tripdata_2021-02.csv", csv_text(rows))
    assert monthly.load_csv_months(spark, f"{tmp_dir}/two", root).count() == 0
    assert fact(spark, root) == want
    assert spark.read.parquet(f"{root}/{monthly.FACT_TABLE}").where(F.col("source_month") != "2021-01-01").count() == 0
