"""Raw rows streamed through staging and keying into the fact.

The stream stages and keys every new raw file and lands the rows, with the number
of their micro-batch, in a Parquet sink (exactly-once through the checkpoint).  Landed
micro-batches are then applied to the stored fact one after another, each under
its number, which the fact keeps: after a stop the next run goes on with the
first micro-batch that the fact lacks, and none is applied twice.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.plans.fact import keyed_readings, read_fact
from meteoframe.plans.incremental import update_fact_table
from meteoframe.sources import schemas, versions
from meteoframe.sources.sinks import exists, workspace
from meteoframe.streaming.feeds import raw_changes
from meteoframe.streaming.runner import run_available

ARRIVAL = "arrival"
#: Arrivals count up run by run, and by their time in milliseconds within a run.
RUN = 10**14


def landed(spark: SparkSession, out: str) -> DataFrame:
    """Keyed rows that the stream has landed, with the number of their micro-batch."""
    empty = keyed_readings(spark.createDataFrame([], schemas.RAW_WEATHER)).withColumn(ARRIVAL, F.lit(0).cast("long"))
    return spark.read.schema(empty.schema).parquet(f"{out}/landed") if exists(spark, f"{out}/landed") else empty


def land_keyed(spark: SparkSession, root: str, out: str, max_files_per_trigger: Optional[int] = None) -> None:
    """Stream new raw files into keyed rows, numbered by micro-batch.

    The clock orders the micro-batches of one run only, so setting it back
    between runs does no harm.
    """
    last = landed(spark, out).agg(F.max(ARRIVAL)).first()[0] or 0
    number = F.lit((last // RUN + 1) * RUN) + F.unix_millis(F.current_timestamp())
    stream = keyed_readings(raw_changes(spark, root, max_files_per_trigger)).withColumn(ARRIVAL, number)
    # No folder per micro-batch: a partitioned write sorts each task's rows.  A
    # file holds one micro-batch, so readers find it by its statistics.
    run_available(stream, f"{out}/landed", f"{out}/_checkpoint")


def apply_landed(spark: SparkSession, out: str) -> None:
    """Apply every landed micro-batch that the fact lacks, storing the fact after each."""
    rows, fact_path = landed(spark, out), f"{out}/fact"
    done = versions.applied(versions.entries(spark, fact_path))
    numbers = sorted(row[0] for row in rows.select(ARRIVAL).distinct().collect())
    for number in numbers:
        if str(number) not in done:
            update_fact_table(spark, fact_path, rows.where(F.col(ARRIVAL) == number).drop(ARRIVAL), name=str(number))


def stream_raw_to_fact(
    spark: SparkSession, source_dir: str, output_dir: Optional[str] = None, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """The fact after applying every streamed micro-batch under the global
    high-water rule, in arrival order."""
    out = output_dir or workspace(spark, "stream_raw_to_fact")
    land_keyed(spark, source_dir, out, max_files_per_trigger)
    apply_landed(spark, out)
    return read_fact(spark, f"{out}/fact")
