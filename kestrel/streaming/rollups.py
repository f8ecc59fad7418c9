"""Access-log reports per hour, day and month, kept up to date as lines arrive.

Each micro-batch is reduced to summaries per hour: lines per response code,
address and endpoint, and size sums and extremes. They are added to the stored
summaries of the hours they fall in. Days are added up from stored hours and
months from stored days, and only those that a batch touches. So the work of a
batch follows the month it falls in, not the length of the history, and no
report reads a line again. Late lines correct their own hour, day and month.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import weblogs as ops
from kestrel.session import run_folder
from kestrel.sources.streams import stream_files, stream_table
from kestrel.streaming.runner import ChangeLog, delete_own_folder, path_exists, run_to_end, start
from kestrel.streaming.weblogs import unique_lines

LEVELS = ("hour", "day", "month")


class RollUps:
    """``foreachBatch`` sink of access-log lines that keeps summaries per period.

    Summaries of a period lie in ``<root>/<level>/period=<start>/version=<batch>``,
    and its highest version is the valid one. A batch builds on versions before
    its own only, so one that is replayed after a crash counts nothing twice.
    Of the versions that this object wrote, it deletes those that two later ones
    replace; a reader can thus finish with the version it began with.
    Malformed lines go to ``<root>/quarantine``.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.changes, self.quarantine = ChangeLog(f"{self.root}/changes"), ChangeLog(f"{self.root}/quarantine")
        self.written: dict[str, list[int]] = {}

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines.persist()
        try:
            self.quarantine(ops.quarantine_access_logs(lines), batch_id)
            logs = ops.parse_access_logs(lines, keep=("received_at",))
            self.changes(ops.hourly_summaries(logs), batch_id)
        finally:
            lines.unpersist()
        added = spark.read.schema(ops.SUMMARY).parquet(f"{self.changes.root}/batch_id={batch_id}")
        hours = _periods(added)
        self._store("hour", added.unionByName(self._stored(spark, "hour", hours, batch_id)), hours, batch_id)
        for below, level in zip(LEVELS, LEVELS[1:]):
            periods = sorted({ops.start_of(level, p) for p in hours})
            parts = [p for start_ in periods for p in ops.parts_of(level, start_)]
            self._store(level, self._stored(spark, below, parts, batch_id + 1), periods, batch_id)

    def _store(self, level: str, parts: DataFrame, periods: list[int], batch_id: int) -> None:
        """Write the sum of ``parts`` as this batch's version of ``periods``."""
        if not periods:
            return
        (ops.merged_summaries(parts, level).withColumn("version", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period", "version").parquet(f"{self.root}/{level}"))
        for period in periods:
            folder = f"{self.root}/{level}/period={period}"
            versions = self.written.setdefault(folder, [])
            if batch_id not in versions:
                versions.append(batch_id)
            while len(versions) > 2:
                delete_own_folder(parts.sparkSession, f"{folder}/version={versions.pop(0)}")

    def _stored(self, spark: SparkSession, level: str, periods: list[int], before: int) -> DataFrame:
        """Valid summaries of those of ``periods`` that have any, from batches before ``before``."""
        folders = [f for p in periods if path_exists(spark, f := f"{self.root}/{level}/period={p}")]
        if not folders:
            return spark.createDataFrame([], ops.SUMMARY)
        stored = (spark.read.schema(f"{ops.SUMMARY}, version long").option("basePath", f"{self.root}/{level}")
                  .parquet(*folders).filter(F.col("version") < before))
        return _valid(stored)

    def report(self, spark: SparkSession) -> DataFrame:
        """The reports of every hour, day and month so far; see ``ops.summary_report``."""
        reports = []
        for level in LEVELS:
            folder = f"{self.root}/{level}"
            stored = (_valid(spark.read.schema(f"{ops.SUMMARY}, version long").parquet(folder))
                      if path_exists(spark, folder) else spark.createDataFrame([], ops.SUMMARY))
            reports.append(ops.summary_report(stored).select(F.lit(level).alias("level"), "*"))
        return reports[0].unionByName(reports[1]).unionByName(reports[2])


def _periods(summaries: DataFrame) -> list[int]:
    """The distinct hours of some summaries: a few for arriving lines, and at
    most some thousand a year for a first run over an old log."""
    return sorted(row[0] for row in summaries.select("period").distinct().collect())


def _valid(stored: DataFrame) -> DataFrame:
    """The rows of each period's highest version."""
    last = stored.groupBy("period").agg(F.max("version").alias("version"))  # one row per period
    return stored.join(F.broadcast(last), ["period", "version"]).drop("version")


def rollups_from(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Take in every line that has arrived and return the reports of all periods."""
    sink = RollUps(f"{folder}/summaries")
    run_to_end(unique_lines(lines), f"{folder}/checkpoint", sink)
    return sink.report(spark)


def access_log_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups_from(spark, stream_table(spark, data_dir, "access_lines"), run_folder(spark, "access_log_rollups"))


def keep_rollups(spark: SparkSession, source: str, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream over log files landing in ``source`` that keeps the
    summaries under ``<root>/summaries``. A file's lines are taken in once."""
    lines = stream_files(spark, source).select(F.col("_metadata.file_path").alias("source_file"),
                                               F.current_timestamp().alias("received_at"), "value")
    sink = RollUps(f"{root}/summaries")

    def numbered(batch: DataFrame, batch_id: int) -> None:
        sink(batch.withColumn("line_no", F.monotonically_increasing_id()), batch_id)

    return start(lines, f"{root}/checkpoint", numbered, trigger=trigger)


def main(argv: list[str] | None = None) -> None:
    """Long-lived roll-up of log files landing in a folder."""
    from kestrel.session import build_session
    parser = argparse.ArgumentParser(description="Hourly, daily and monthly access-log reports")
    parser.add_argument("--source", required=True, help="folder where log files land")
    parser.add_argument("--output", required=True, help="folder for summaries and checkpoint")
    parser.add_argument("--every", default="10 minutes")
    args = parser.parse_args(argv)
    keep_rollups(build_session("access-log-rollups"), args.source, args.output.rstrip("/"),
                 {"processingTime": args.every}).awaitTermination()


if __name__ == "__main__":
    main()
