"""Loads supplier files into the catalogue as they arrive."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockyard.functions.text import Keywords
from stockyard.functions.times import utc_now
from stockyard.plans.catalogue_load import (
    MANIFEST_TABLE,
    append_feed_files,
    load_catalogue,
)
from stockyard.presets.catalogue import CATEGORY_KEYWORDS, FEEDS
from stockyard.sources.feeds import select_feed_files
from stockyard.sources.layouts import Feed
from stockyard.sources.store import Store, Update
from stockyard.streaming.batches import publish_batches, stream_writer


def start_catalogue_load(
    objects_df: DataFrame,
    store: Store,
    feeds: Sequence[Feed] = FEEDS,
    keywords: Keywords = CATEGORY_KEYWORDS,
    clock: Callable[[], datetime] = utc_now,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run a catalogue load for each micro-batch of landing objects, timestamped by `clock`.

    The stream shares its manifest with `load_catalogue`, so neither reloads a file that the other has loaded.
    """

    def write_batch(txn: Update, files_df: DataFrame) -> None:
        append_feed_files(txn, files_df, clock(), feeds, keywords, resume=True)

    return publish_batches(
        select_feed_files(objects_df, feeds), store, MANIFEST_TABLE, write_batch, every
    )


def watch_bucket(
    location: str,
    store: Store,
    feeds: Sequence[Feed] = FEEDS,
    keywords: Keywords = CATEGORY_KEYWORDS,
    clock: Callable[[], datetime] = utc_now,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Poll the feeds' folders on each trigger and load the objects not yet accounted for in the manifest.

    Spark's file source would skip empty and hidden files. The manifest tracks all progress, so the rate stream
    serves only as a trigger.
    """

    def load_new_files(*_) -> None:
        load_catalogue(location, store, clock(), feeds, keywords=keywords, resume=True)

    trigger_df = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return (
        stream_writer(trigger_df, store, f"{MANIFEST_TABLE}_ticks", every)
        .foreachBatch(load_new_files)
        .start()
    )
