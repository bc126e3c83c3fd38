"""Roll back faulty loads, even after later loads have run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shoptally import schemas
from shoptally.functions.calendar import utc_date
from shoptally.functions.days import DaySet
from shoptally.jobs.count import recount
from shoptally.operators.joins import join_lookup
from shoptally.operators.keyed import latest_per_key
from shoptally.schemas import EVENT_KEY
from shoptally.session import run_concurrently
from shoptally.sources.collections import CountCollections
from shoptally.sources.event_store import EventStore
from shoptally.sources.history import LoadHistory
from shoptally.sources.scratch import materialize, temporary_table

log = logging.getLogger(__name__)


def roll_back_loads(
    store: EventStore, collections: CountCollections, loads: DataFrame
) -> DataFrame:
    """Revert the effects of each ``load_id`` in ``loads`` on the store, quarantine and counts.

    History must have been enabled when the loads ran. Returns each key whose latest version came
    from one of them, with its new values and an ``action`` of 'restored' or 'removed'. Only the
    days of those keys are rewritten and recounted. Every step is derived from the immutable
    history, so a rerun completes an interrupted rollback and is a no-op after a completed one.
    """
    history = store.records.history
    if not history.is_kept():
        raise ValueError(
            f"{store.path} keeps no history, so its loads can't be withdrawn"
        )
    store.finish_interrupted_swap()
    loads = loads.select("load_id", lit(True).alias("unwanted")).dropna().distinct()
    with temporary_table(loads) as loads:
        history.withdrawn.append(
            loads.join(history.withdrawn.read(), "load_id", "left_anti")
        )
        changes = materialize(_get_rollback_changes(history, loads))
        affected_days = DaySet.of(changes, utc_date())
        log.info(
            "withdrawing loads from %d days of %s",
            len(affected_days.numbers),
            store.path,
        )
        updates = changes.selectExpr(*store.columns, "action = 'removed' AS is_removed")
        quarantine = store.records.quarantine
        run_concurrently(
            store.spark,
            lambda: store.amend(updates, affected_days),
            lambda: quarantine.discard(
                lambda df: join_lookup(df, loads, ["load_id"], "left")
            ),
        )
    recount(store, collections, affected_days)
    value_columns = (name for name in schemas.EVENT if name not in EVENT_KEY)
    return changes.select(*EVENT_KEY, "action", *value_columns)


def _get_rollback_changes(history: LoadHistory, loads: DataFrame) -> DataFrame:
    """Return keys whose latest version came from ``loads``, with any active version to restore."""
    key = list(EVENT_KEY)
    reverted = join_lookup(history.versions.read(), loads, ["load_id"], "left_semi")
    reverted = materialize(
        reverted.groupBy(key).agg(F.max("ingest_seq").alias("withdrawn_seq"))
    )
    active_versions = history.standing(
        history.versions.read_days(DaySet.of(reverted, utc_date()))
    )
    active_versions = join_lookup(
        active_versions, reverted.select(key), key, "left_semi"
    )
    return (
        reverted.join(latest_per_key(active_versions, key, ["ingest_seq"]), key, "left")
        .filter("ingest_seq IS NULL OR ingest_seq < withdrawn_seq")
        .withColumn("action", expr("IF(week IS NULL, 'removed', 'restored')"))
    )
