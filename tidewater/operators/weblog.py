"""Web access-log reports: parsing, visits, lengths, top pages, quarters.

A log line is ``date time url ip visit_len`` separated by single spaces.
Splitting keeps empty fields between doubled spaces; each field is stripped
of surrounding whitespace. Lines with fewer than four fields are rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import INTEGER_TEXT, strip

DEFAULT_YEAR = "2014"


def split_access_log(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines with their parsed fields and an ``accepted`` flag."""
    fields = F.transform(F.split(F.col(column), " ", -1), lambda f: strip(f))
    length = F.get(F.col("_f"), 4)
    visit_len = F.coalesce(
        F.when(length.rlike(INTEGER_TEXT), length.try_cast("bigint")), F.lit(1).cast("bigint")
    )
    return (
        lines.withColumn("_f", fields)
        .withColumn("accepted", F.size("_f") >= 4)
        .withColumn("date", F.get(F.col("_f"), 0))
        .withColumn("time", F.get(F.col("_f"), 1))
        .withColumn("url", F.get(F.col("_f"), 2))
        .withColumn("ip", F.get(F.col("_f"), 3))
        .withColumn("visit_len", visit_len)
        .drop("_f")
    )


def parse_access_log(lines: DataFrame, column: str = "line") -> DataFrame:
    """Accepted lines as ``log_file, date, time, url, ip, visit_len``."""
    return (
        split_access_log(lines, column).where("accepted")
        .select("log_file", "date", "time", "url", "ip", "visit_len")
    )


def access_log_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines with fewer than four fields, kept as ``log_file, line``."""
    return split_access_log(lines, column).where(~F.col("accepted")).select("log_file", column)


def visitor_sessions(log: DataFrame, idle: str = "30 minutes") -> DataFrame:
    """Visits of each ip: a request more than ``idle`` after the visitor's previous one starts a new session.

    Requests without a valid date and time are left out. Time is cut into slices
    as long as ``idle``. No session can start within a slice after its first
    request, so one row per ip and slice is enough to tell sessions apart, and a
    visitor with most requests is spread over many tasks.
    """
    form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    text = F.concat_ws(" ", "date", "time")
    at = F.when(text.rlike(form), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    # Dealt by ip and slice once, which serves both groupings and the join below.
    requests = (log.select("ip", at.alias("at"), "url").withColumn("slice", F.window("at", idle)["start"])
                .where("ip IS NOT NULL AND slice IS NOT NULL").repartition("ip", "slice"))
    urls = requests.groupBy("ip", "slice", "url").agg(
        F.count("*").alias("requests"), F.min("at").alias("first"), F.max("at").alias("last"))
    slices = urls.groupBy("ip", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    visitor = Window.partitionBy("ip").orderBy("slice")
    goes_on = F.col("first") <= F.lag("last").over(visitor) + F.expr(f"INTERVAL {idle}")
    starts = slices.select("ip", "slice", F.when(goes_on, None).otherwise(F.col("first")).alias("start"))
    starts = starts.select("ip", "slice", F.last("start", ignorenulls=True).over(visitor).alias("session_start"))
    pages = (urls.join(starts, ["ip", "slice"]).groupBy("ip", "session_start", "url")
             .agg(F.sum("requests").alias("requests"), F.min("first").alias("first"), F.max("last").alias("last")))
    return pages.groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("requests").alias("requests"), F.count("url").alias("pages"),
        F.min(F.struct("first", "url"))["url"].alias("entry_url"), F.max(F.struct("last", "url"))["url"].alias("exit_url"))


def with_year_month(log: DataFrame) -> DataFrame:
    """Add ``year`` (characters 1-4 of date) and ``month`` (6-7), as text."""
    return log.withColumn("year", F.substring("date", 1, 4)).withColumn("month", F.substring("date", 6, 2))


def filter_year(log: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Records whose date starts with ``year``."""
    return with_year_month(log).where(F.col("year") == year)


def page_visits(log: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Visits per URL in one year."""
    return filter_year(log, year).groupBy("url").count()


def monthly_page_visits(log: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Visits per two-character month and URL in one year."""
    return filter_year(log, year).groupBy("month", "url").count()


def avg_visit_length(log: DataFrame) -> DataFrame:
    """Mean visit length per URL over all years, as text with two decimals.

    ``format_number`` rounds the exact binary value half-to-even, like C's
    ``%.2f``: 0.125 gives ``0.12``.
    """
    return log.groupBy("url").agg(
        F.expr("format_number(avg(visit_len), '0.00')").alias("avg_visit_len")
    )


def top_page_per_month(log: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """The URL with the most visits in each month; ties go to the greater URL.

    The per-(month, url) counts are aggregated to one row per month with
    ``max(struct(count, url))``, a small second aggregate after the first.
    """
    counts = monthly_page_visits(log, year)
    best = counts.groupBy("month").agg(F.max(F.struct("count", "url")).alias("_b"))
    return best.select("month", F.col("_b.url").alias("url"), F.col("_b.count").alias("count"))


def top_pages(log: DataFrame, year: str = DEFAULT_YEAR, n: int = 3) -> DataFrame:
    """The ``n`` most visited URLs, ranked by (count, url) descending.

    ``orderBy().limit(n)`` plans as a per-partition top-n merged once
    (TakeOrderedAndProject), so only n rows per task cross the network.
    """
    order = [F.col("count").desc(), F.col("url").desc()]
    top = page_visits(log, year).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "url", "count")


def bin_by_quarter(log: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Records of one year tagged ``Q1``-``Q4``; months that are not integers drop out."""
    month_no = F.col("month").try_cast("int")
    quarter = (
        F.when(month_no <= 3, "Q1").when(month_no <= 6, "Q2").when(month_no <= 9, "Q3").otherwise("Q4")
    )
    return (
        filter_year(log, year)
        .where(month_no.isNotNull())
        .select(quarter.alias("quarter"), "date", "time", "url", "ip", "visit_len")
    )


def write_by_quarter(binned: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store binned records in one folder per quarter."""
    binned.write.mode(mode).partitionBy("quarter").parquet(path)


def visit_length_quantiles(log: DataFrame) -> DataFrame:
    """Exact visits and approximate median, p90 and p99 of visit length per URL."""
    from tidewater.operators.sketches import approx_quantiles

    return approx_quantiles(log, ["url"], "visit_len", count_as="visits")
