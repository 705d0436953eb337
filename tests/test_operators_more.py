import os

import pandas as pd
from pyspark.sql import functions as F
from tidewater.operators import posts as P
from tidewater.operators import records as R
from tidewater.operators import user_functions as U
from tidewater.plans import records as record_jobs


def test_filter_nonempty_keeps_whitespace(spark):
    df = spark.createDataFrame([("",), (None,), (" ",), ("x",)], "content string")
    assert sorted(r.content for r in P.filter_nonempty(df).collect()) == [" ", "x"]


def test_latest_window_and_leaderboard(spark):
    df = spark.createDataFrame([(1, "a", 3), (2, "b", 1), (2, "c", 5)], "window_start int, k string, count int")
    assert sorted(r.k for r in P.latest_window(df).collect()) == ["b", "c"]
    assert [r.k for r in P.leaderboard(df, ["window_start", "count"]).collect()] == ["c", "b", "a"]
    assert [r.k for r in P.leaderboard(df, ["count"], 1).collect()] == ["c"]


def test_project_nested(spark):
    df = spark.createDataFrame([((1, (2, "x")),)], "data struct<a:int, location:struct<b:int, state:string>>")
    assert R.project_nested(df, ["data.*"]).columns == ["a", "location"]
    assert R.project_nested(df, ["data.location.state"]).first().state == "x"


def test_user_functions(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c"), (3, "")], "id int, s string")
    out = U.apply_scalar(df, lambda s: s.str.upper(), ["s"], "string", "up")
    assert [r.up for r in out.orderBy("id").collect()] == ["A B", "C", ""]
    const = U.apply_scalar(df, lambda n: pd.Series(["k"] * n), [], "string", "k")
    assert {r.k for r in const.collect()} == {"k"}

    def mapper(b):
        rows = [(i, w) for i, s in zip(b["id"], b["s"]) for w in s.split()]
        return pd.DataFrame(rows, columns=["id", "w"])

    words = U.flat_map_rows(df, mapper, "id int, w string")
    assert sorted(tuple(r) for r in words.collect()) == [(1, "a"), (1, "b"), (2, "c")]

    def reducer(g):
        return pd.DataFrame({"id": [g["id"].iloc[0]], "n": [int(g["n"].sum())]})

    counted = U.reduce_groups(words.withColumn("n", F.lit(1)), ["id"], reducer, "id int, n long",
                              combine=lambda d: d.groupBy("id").agg(F.count("*").alias("n")))
    assert sorted(tuple(r) for r in counted.collect()) == [(1, 2), (2, 1)]


def test_vehicle_load_to_database(spark, scratch):
    p = os.path.join(scratch, "day.tsv")
    header = "time_received\tvehicle_id\tlatitude\tlongitude\troute_id\tdirection_id\ttrip_id\tphase\tdist_along_trip\tnext_stop_id\tnext_stop_dist"
    # Made-up reports: a (0, 0) fix, an out-of-range latitude, a null marker and a single zero.
    rows = ["2014-08-01 10:00:00\tv1\t40.1\t-73.9\tR1\t0\tT1\tIN\t1.0\tS1\t2.0",
            "2014-08-01 10:00:05\tv1\t0\t0\tR1\t0\tT1\tIN\t1.0\tS1\t2.0",
            "2014-08-01 10:00:06\tv2\t91\t0\tR1\t0\tT1\tIN\t1.0\tS1\t2.0",
            "2014-08-01 10:00:07\tv3\tnull\t5\tR1\t0\tT1\tIN\t1.0\tS1\t2.0",
            "null\tv4\t0\t5\tR2\t1\tT2\tIN\t1.0\tS2\t2.0"]
    with open(p, "w") as fh:
        fh.write(header + "\n" + "\n".join(rows) + "\n")
    url = "jdbc:derby:memory:vehicles;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    kept = record_jobs.load_vehicle_reports(spark, p, url, "reports", properties=props)
    assert sorted(r.vehicle_id for r in kept.collect()) == ["v1", "v4"]
    back = spark.read.jdbc(url, "reports", properties=props)
    assert back.count() == 2
    hour = next(c for c in back.columns if c.lower() == "report_hour")
    assert {r[hour] for r in back.collect()} == {"2014-08-01 10:00:00", None}
    record_jobs.load_vehicle_reports(spark, p, url, "reports", properties=props)
    assert spark.read.jdbc(url, "reports", properties=props).count() == 4
