"""Whether the regional offices delivered their extracts, and how late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.operators.keys import number_by_order
from premiumlake.sources.extracts import parse_extracts, path_lineage
from premiumlake.sources.tables import extract_lines, file_arrivals, written_once


def file_arrival_lateness(arrivals: DataFrame) -> DataFrame:
    """Per region and batch day: late files and how many days after their batch date they came.

    A file counts from its first arrival.  Without an arrival time or a real batch date it is
    never late.
    """
    first = arrivals.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    days = F.datediff(F.to_date("arrived_at"), F.try_to_date("batch_date", "yyyy-MM-dd"))
    files = path_lineage(first).select("region", "detected_day", F.when(days > 0, days).alias("days"))
    return files.groupBy("region", "detected_day").agg(
        F.count("days").alias("late_files"), F.avg("days").alias("avg_days_late"), F.max("days").alias("max_days_late"))


def extract_coverage_by_day(lines: DataFrame) -> DataFrame:
    """Files, rejected files and usable data lines of every region on every batch day.

    Each region is expected on each day that any region has, so the result has one row per
    pair; ``missing`` marks pairs without a usable data line.
    """
    files = parse_extracts(lines).files.where("detected_day <> 'unknown'")
    found = files.groupBy("region", "detected_day").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("rejected").alias("rejected"),
        F.sum(F.when(~F.col("rejected"), F.col("data_lines"))).alias("data_lines"))
    expected = files.select("region").distinct().crossJoin(files.select("detected_day").distinct())
    return expected.join(found, ["region", "detected_day"], "left").fillna(0).withColumn(
        "missing", F.col("data_lines") == 0)


def resent_extract_files(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per readable file: its distinct records, how many of them an earlier file held, and the earlier file most like it.

    Files are ordered by their first arrival, those without one last.  Records are compared as
    text; lines of commas and white space are none.  Records held by the same files are counted
    together before files are paired, so pairs grow with the files, not with their records.
    """
    first = arrivals.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    readable = parse_extracts(lines).files.where("not rejected").select("source_file").join(first, "source_file", "left")
    place = F.struct(F.col("arrived_at").isNull().alias("unknown"), "arrived_at", "source_file")
    files = written_once(number_by_order(readable.withColumn("place", place), "place", "file").select("source_file", "file"), "files")

    records = lines.where((F.col("line_no") >= 2) & F.col("line").rlike(r"[^,\s]")).join(files, "source_file")
    held = records.groupBy("line").agg(F.sort_array(F.collect_set("file")).alias("files"))
    held = held.groupBy("files").agg(F.count(F.lit(1)).alias("n")).select("files", "n", F.posexplode("files").alias("before", "file"))
    held = written_once(held, "records-by-files")
    counts = held.groupBy("file").agg(F.sum("n").alias("records"), F.sum(F.when(F.col("before") > 0, F.col("n"))).alias("seen_before"))
    pairs = held.where("before > 0").select("file", F.explode(F.slice("files", F.lit(1), F.col("before"))).alias("earlier"), "n")
    closest = pairs.groupBy("file", "earlier").agg(F.sum("n").alias("shared_records")).groupBy("file").agg(
        F.max_by(F.struct("earlier", "shared_records"), F.struct("shared_records", -F.col("earlier"))).alias("closest"))
    names = files.select(F.col("file").alias("earlier"), F.col("source_file").alias("closest_file"))
    closest = closest.select("file", "closest.*").join(names, "earlier")
    return files.join(counts, "file", "left").join(closest, "file", "left").fillna(0, ["records", "seen_before", "shared_records"]).select(
        "source_file", "records", "seen_before", "closest_file", "shared_records")


def file_arrival_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_arrival_lateness(file_arrivals(spark, data_dir))


def extract_coverage_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_coverage_by_day(extract_lines(spark, data_dir))


def resent_extract_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resent_extract_files(extract_lines(spark, data_dir), file_arrivals(spark, data_dir))
