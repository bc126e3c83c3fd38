"""Run the load and count jobs continuously on an inbox directory of plain export files."""

from pyspark.sql.streaming import StreamingQuery

from shoptally.jobs.count import recount
from shoptally.jobs.inbox import load_files
from shoptally.jobs.storage import AnyStore
from shoptally.sources.collections import CountCollections
from shoptally.streaming.feed import ExportFeed, start_query


def watch_inbox(
    store: AnyStore,
    collections: CountCollections,
    feed: ExportFeed,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of pending or new files into the store and recount the affected days.

    For duplicate keys, the latest batch takes precedence, then the last file name and line within
    it. Errors and processed files are logged in the store, and the checkpoint is written under
    ``checkpoint_dir``. Without an ``interval``, the query stops after loading the available files.
    """
    store.require()

    def load_and_recount(paths: list[str], batch_id: int) -> None:
        recount(store, collections, load_files(store, feed.path, paths))

    return start_query(
        feed.for_each_batch(store.spark, load_and_recount), checkpoint_dir, interval
    )
