"""Load and archive activity files as they land."""

from pyspark.sql import DataFrame

from holdlake.functions.days import utc_now
from holdlake.lake import Lake
from holdlake.plans.load import ARRIVAL_ORDER
from holdlake.plans.nightly import ingest_deliveries
from holdlake.sources.landing import Delivery
from holdlake.streaming.runner import StreamJob


def ingest_new_files(lake: Lake) -> StreamJob:
    """Build a job that runs the nightly load, archive and log steps on new files each micro-batch.

    Spark's file source tracks files by path only, so it would read incomplete multi-part
    deliveries and miss corrected versions. The stream therefore acts only as a trigger, and the
    load log tracks progress: each complete delivery is read in full, once per name and
    modification time. Every step is idempotent, so replaying a micro-batch adds nothing.
    """
    lake.store.require()
    processed: set[Delivery] = set()

    def ingest_batch(_trigger_df: DataFrame, _batch_id: int) -> None:
        nonlocal processed
        deliveries = set(lake.landing.deliveries())
        if pending := lake.unhandled(sorted(deliveries - processed)):
            batch = lake.landing.take(pending)
            ingest_deliveries(lake, batch, utc_now(), order_by=ARRIVAL_ORDER)
            deliveries.difference_update(batch.unreadable)
        processed = deliveries

    trigger_df = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return StreamJob(trigger_df, ingest_batch, f"{lake.root}/_ingest_ticks")
