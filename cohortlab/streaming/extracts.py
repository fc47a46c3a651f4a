"""Continuous ingestion of yearly student extracts with Structured Streaming.

New extract files dropped into a landing folder are read as a stream with
the declared schema; every micro-batch is upserted into the stored clean
table by :func:`cohortlab.plans.cleaning.merge_extract_into_table`. The merge
is idempotent and resolves by extract year, so a micro-batch replayed after
a failure, or extracts arriving out of order, leave the same table as one
clean run over all extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlab.plans import cleaning
from cohortlab.sources.tables import STUDENT_YEARS


def start_table(spark: SparkSession, table_root: str, first_extract: DataFrame) -> str:
    """Create the clean table from an initial batch of extracts."""
    result = cleaning.clean_student_years(first_extract)
    return cleaning.publish_clean_table(spark, table_root, result, "initial")


def ingest_extracts(spark: SparkSession, landing_dir: str, table_root: str,
                    stream_checkpoint: str, files_per_batch: int = 1,
                    available_now: bool = False) -> StreamingQuery:
    """Start a stream that merges each new extract file into the clean table.

    ``stream_checkpoint`` must be on storage shared by the cluster; it records
    which files were merged, so a restarted stream resumes where it stopped.
    """
    stream = (spark.readStream.schema(STUDENT_YEARS)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        cleaning.merge_extract_into_table(spark, table_root, batch, f"batch{batch_id}")

    writer = (stream.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", stream_checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
