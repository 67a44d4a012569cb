"""Replay historical data through a streaming job to backfill its tables or test a rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import holds
from riskloom.session import session_settings
from riskloom.sources import folders
from riskloom.sources.scratch import new_scratch_path
from riskloom.streaming.job import StreamJob

REPLAY_BATCHES = 3
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _choose_state_partitions(history: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at the parallelism the replay can use.

    Spark cannot coalesce state store partitions, and checkpoints each one in every micro-batch.
    """
    spark = history.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism, history.rdd.getNumPartitions()
    )
    return min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), max_partitions)


def replay(
    job: StreamJob,
    history: DataFrame,
    arrival_order: Column,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay ``history`` through a new ``job`` by numeric ``arrival_order`` and return its result.

    Rows land as files in ``batches`` parts of roughly equal size. Like a scheduled stream, the job
    processes each part, stops, and resumes from its checkpoint for the next one.
    """
    spark = history.sparkSession
    if folders.exists(spark, job.checkpoints):
        raise FileExistsError(
            f"the job in {job.folder} has run before; a replay would count twice"
        )
    staging_dir = new_scratch_path(spark, "waiting")
    landing_dir = new_scratch_path(spark, "landing")
    quantiles = [index / batches for index in range(1, batches + 1)]
    (boundaries,) = history.agg(F.percentile_approx(arrival_order, quantiles)).first()
    boundary_flags = (
        holds(arrival_order > boundary).cast("int")
        for boundary in (boundaries or [])[:-1]
    )
    history.withColumn("part", sum(boundary_flags, F.lit(0))).write.partitionBy(
        "part"
    ).parquet(staging_dir)
    folders.make_folder(spark, landing_dir)
    shuffle_conf = {_SHUFFLE_PARTITIONS_KEY: str(_choose_state_partitions(history))}
    for index in range(batches):
        staged_path = f"{staging_dir}/part={index}"
        landing_path = f"{landing_dir}/{index}"
        if folders.exists(spark, staged_path):
            folders.move(spark, staged_path, landing_path)
        else:
            history.limit(0).write.parquet(landing_path)
        with session_settings(spark, shuffle_conf):
            job.catch_up(
                spark.readStream.schema(history.schema).parquet(f"{landing_dir}/*")
            )
    return job.result()
