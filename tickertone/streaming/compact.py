"""Merge the many small writes of the price and post streams into compact stores."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickertone.streaming.posts import SCORE_LOG, read_record_scores
from tickertone.streaming.prices import FACT_LOG, QUARANTINE, read_last_deliveries, read_quarantine
from tickertone.streaming.store import write_batch


def compact_stores(spark: SparkSession, store: str, target: str) -> None:
    """Write what the streams' logs in ``store`` hold now, without superseded or repeated writes, to the new folder ``target``.

    Rows keep their place in the topic, so a stream that goes on in ``target`` still counts a replayed record once and
    keeps the later of two deliveries. Nothing in ``store`` changes: readers and streams may move over once this
    returns. Stop the streams first, or let them read again what they wrote meanwhile. To go on where they stopped,
    give them the old ``checkpoints``.
    """
    for log, schema, rows in (("daily_facts", FACT_LOG, read_last_deliveries(spark, store)),
                              ("quarantine", QUARANTINE, read_quarantine(spark, store)),
                              ("record_scores", SCORE_LOG, read_record_scores(spark, store))):
        write_batch(rows.select(*schema.fieldNames()), f"{target}/{log}")
