"""Continuous ingest: workbooks are ingested as their listing rows arrive.

The listing arrives as a stream (for instance files dropped into a landing
folder, read with ``readStream``).  Each micro-batch is ingested as one batch of
the incremental fact table (see :mod:`sealedger.plans.ingest`):

* the batch folder is named after the micro-batch id and published by rename, so
  a micro-batch replayed after a restart finds its folder and adds nothing;
* workbooks already recorded by an earlier batch are skipped, so a file listed
  again is not ingested twice;
* Spark's checkpoint keeps the stream's progress, so a restart resumes where the
  last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.vocabulary import Vocabulary
from ..plans.ingest import commit_batch, unrecorded
from ..sources.delivery import Delivery


def start_ingest_stream(
    listing_stream: DataFrame,
    report_rows: DataFrame,
    vocab: Vocabulary,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ingesting arriving listing rows into the batch table at ``root``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to drain what has arrived and stop).
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        delivery = unrecorded(Delivery(batch, report_rows), root)
        commit_batch(delivery, vocab, root, f"{batch_id:012d}", run=batch_id + 1)

    writer = listing_stream.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
