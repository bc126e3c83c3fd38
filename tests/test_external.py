"""Tests for connector-backed stores and collections, using Spark file sources in place of databases."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from shoptally import schemas
from shoptally.functions.days import DaySet
from shoptally.jobs.count import count_all, recount
from shoptally.jobs.load import load_full, load_incremental
from shoptally.jobs.storage import Storage
from shoptally.sources.collections import CountCollections
from shoptally.sources.deliveries import Delivery
from shoptally.sources.external import Connector, ExternalCollection, ExternalStore
from tests.rows import make_event, make_df, make_raw_event, make_raw_df, values


@pytest.fixture
def store(spark, tmp_path):
    connector = Connector("parquet", {"path": str(tmp_path / "table")})
    return ExternalStore(spark, connector, str(tmp_path / "events"))


@pytest.fixture
def collections(spark, tmp_path):
    def make_collection(name, schema):
        connector = Connector("json", {"path": str(tmp_path / name)})
        return ExternalCollection(
            spark, connector, schema, str(tmp_path / "records" / name)
        )

    return CountCollections(
        make_collection("hourly", schemas.HOURLY_COUNT),
        make_collection("daily", schemas.DAILY_COUNT),
    )


def test_storage_passes_names_as_connector_options(spark, tmp_path):
    storage = Storage(
        Connector("wide", {"port": "1"}), Connector("documents"), str(tmp_path)
    )
    store = storage.store(spark, "shop", "events")
    daily = storage.collections(spark, "counts", "by_hour", "by_day").daily
    assert store.connector.options == {
        "port": "1",
        "keyspace": "shop",
        "table": "events",
    }
    assert daily.connector.options == {"database": "counts", "collection": "by_day"}


def test_rejects_duplicate_collection_names(spark):
    with pytest.raises(ValueError, match="different names"):
        Storage().collections(spark, "counts", "users", "users/")


def test_load_deduplicates_by_key_and_recount_overwrites_affected_days(
    spark, store, collections
):
    initial_df = make_raw_df(
        spark, make_raw_event(1, "2019-12-28", 1), make_raw_event(2, "2019-12-29", 1)
    )
    load_full(store, Delivery("a", initial_df))
    count_all(store, collections)
    updates_df = make_raw_df(
        spark,
        make_raw_event(4, "2019-12-29", 2, brand="new"),
        make_raw_event(3, "2019-12-29", 2),
    )
    recount(store, collections, load_incremental(store, Delivery("b", updates_df)))
    assert values(store.read(), "user_id", "brand") == [
        (1, None),
        (1, None),
        (2, "new"),
    ]
    daily_counts = values(collections.daily.documents())
    assert daily_counts == [(date(2019, 12, 28), 1), (date(2019, 12, 29), 2)]


def test_read_casts_double_ids_to_integers(spark, store):
    schema = schemas.STORED_EVENT | {"user_id": "double"}
    store.connector.write(
        make_df(spark, schema, [make_event("2019-12-29", 5)]), "append"
    )
    actual_df = store.read_days(DaySet.only(date(2019, 12, 29)))
    assert actual_df.dtypes == list(schemas.STORED_EVENT.items()) and values(
        actual_df, "user_id"
    ) == [(5,)]


def test_incremental_load_requires_existing_table(spark, store):
    with pytest.raises(AnalysisException):
        load_incremental(store, Delivery("a", make_raw_df(spark)))


def test_connector_requires_shared_records_directory(spark):
    with pytest.raises(ValueError, match="shared folder"):
        Storage(Connector("wide")).store(spark, "shop", "events")


def test_failed_recount_and_retry_preserve_all_days(spark, collections, monkeypatch):
    daily = collections.daily
    recount_date = date(2019, 12, 29)
    existing_counts = [(date(2019, 12, day), day) for day in range(1, 29)]
    daily.overwrite(make_df(spark, schemas.DAILY_COUNT, existing_counts))
    updates_df = make_df(spark, schemas.DAILY_COUNT, [(recount_date, 5)])
    original_write = Connector.write

    def truncate_and_fail(connector, df, mode):
        original_write(connector, df.limit(0), mode)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Connector, "write", truncate_and_fail)
        daily.replace_days(updates_df, DaySet.only(recount_date))
    assert daily.documents().count() == 29
    daily.replace_days(updates_df, DaySet.only(recount_date))
    assert values(daily.connector.read(spark, schemas.DAILY_COUNT)) == [
        *existing_counts,
        (recount_date, 5),
    ]
