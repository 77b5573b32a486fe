"""Apply micro-batches to a store exactly once, and replay stored rows as a stream."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from caseloom.session import short_lived_steps, new_work_folder
from caseloom.sources.folders import exists, make_folder, move
from caseloom.sources.store import Store


def start_job(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, Store], None],
    output_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``apply_batch`` on each micro-batch. ``apply_batch`` must commit at most once.

    The query runs every ``trigger_interval`` or, if none is given, processes the available data and stops. Its
    checkpoint is stored in ``output_dir``, so a restart resumes where it left off. Spark replays a batch that was
    interrupted before being checkpointed, so each commit records its batch ID and committed batches are skipped.
    """
    checkpoint_dir = f"{output_dir}/_checkpoint"
    has_committed_batches = (
        Store(stream.sparkSession, output_dir).note("batch_no") is not None
    )
    if has_committed_batches and not exists(stream.sparkSession, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so new batches could not be told from applied ones"
        )

    def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output_dir, stamp={"batch_no": batch_id})
        if batch_id > store.note("batch_no", -1):
            with short_lived_steps(batch_df.sparkSession):
                apply_batch(batch_df, store)
        else:
            # Spark commits streaming state only for fully consumed batches, so write this one to the noop sink.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(apply_idempotently)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def _assign_batch_numbers(
    df: DataFrame, arrival_order: Column, num_batches: int
) -> tuple[Column, range]:
    position = coalesce(arrival_order.cast("double"), lit(0.0))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = set(
        df.select(position.alias("position")).approxQuantile(
            "position", quantiles, 0.01
        )
        if quantiles
        else []
    )
    return sum(((position > bound).cast("int") for bound in bounds), lit(0)), range(
        len(bounds) + 1
    )


def deliveries(
    df: DataFrame, arrival_order: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` similarly sized batches, by ascending numeric ``arrival_order``."""
    batch_col, batch_numbers = _assign_batch_numbers(df, arrival_order, num_batches)
    return [df.filter(batch_col == batch_no) for batch_no in batch_numbers]


def simulate_stream(
    df: DataFrame, arrival_order: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Replay ``df`` as a file stream, yielding the stream after each batch is added (see ``deliveries``).

    All batches are staged in a single write, then moved one at a time into the stream's input folder.
    """
    spark, (batch_col, batch_numbers) = df.sparkSession, _assign_batch_numbers(
        df, arrival_order, num_batches
    )
    staging_dir = new_work_folder(spark, "deliveries")
    input_dir = new_work_folder(spark, "inbox")
    df.withColumn("delivery", batch_col).write.parquet(
        staging_dir, partitionBy="delivery"
    )
    make_folder(spark, input_dir)
    for batch_no in batch_numbers:
        if exists(spark, f"{staging_dir}/delivery={batch_no}"):
            move(spark, f"{staging_dir}/delivery={batch_no}", f"{input_dir}/{batch_no}")
            yield spark.readStream.schema(df.schema).parquet(
                input_dir, recursiveFileLookup=True
            )
