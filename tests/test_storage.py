import math
import sys
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.datasource import DataSource
from pyspark.sql.streaming import DataStreamReader

from hearthmart.sources import files, run_files
from hearthmart.sources.compaction import compact_by_run
from hearthmart.sources.lake import RUN_ID_FORMAT, Lake, next_run_id
from hearthmart.sources.scratch import materialize
from hearthmart.sources.snapshots import SnapshotStore
from hearthmart.sources.tables import BRONZE_LISTINGS
from hearthmart.sources.topic import FolderTopic, KafkaTopic, kafka_rows_as_messages
from hearthmart.sources.warehouse import Warehouse
from tests.support import (
    START,
    assert_same_rows,
    bronze_listings,
    make_dataframe,
    make_listing,
    collect_rows,
)

MAX_FLOAT = sys.float_info.max


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), files.all_or_nothing(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        raise ZeroDivisionError
    assert list(tmp_path.glob("*/*")) == []


def test_write_once_does_not_overwrite_existing_output(spark, tmp_path):
    files.write_once(spark.range(3), f"{tmp_path}/out")
    files.write_once(spark.range(9), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_snapshot_publish_is_atomic_across_tables(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("a")
    first_snapshot = store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="broken"):
        store.publish(
            {
                "a": spark.range(2),
                "b": spark.range(2).select(raise_error("broken").cast("int")),
            }
        )
    assert {name: df.count() for name, df in store.read_all().items()} == {
        "a": 1,
        "b": 1,
    }
    store.publish({"a": spark.range(3)})
    assert (store.read("a").count(), first_snapshot["a"].count(), store.versions()) == (
        3,
        1,
        [1, 2],
    )


def test_only_one_concurrent_writer_succeeds(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.draft() as staging_dir:
        spark.range(1).write.parquet(f"{staging_dir}/a")
        store.publish({"a": spark.range(2)})
    assert store.read("a").count() == 2


def simulate_partial_write(output_dir):
    """Delete the commit marker and one data file to simulate a process killed mid-write."""
    next(output_dir.glob("_finished-*")).unlink()
    next(output_dir.rglob("*.parquet")).unlink()


def test_partially_written_batch_is_invisible_until_retried(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    df = spark.range(0, 6, numPartitions=3).selectExpr("string(id) AS price")
    for run_id in ("r1", "r2"):
        lake.append(BRONZE_LISTINGS, df, run_id, 0)
    simulate_partial_write(tmp_path / "bronze_listings.parquet" / "run_id=r2" / "lot=0")
    assert (
        lake.read(BRONZE_LISTINGS).count(),
        BRONZE_LISTINGS.run_ids(spark, lake.root),
    ) == (6, ["r1"])
    for _ in range(2):
        lake.append(BRONZE_LISTINGS, df, "r2", 0)
    assert_same_rows(
        lake.read(BRONZE_LISTINGS).groupBy("run_id").count(), [("r1", 6), ("r2", 6)]
    )


def test_partially_written_snapshot_is_invisible_until_retried(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for size in (4, 8):
        store.publish({"a": spark.range(size)})
    simulate_partial_write(tmp_path / "00000002")
    assert (store.read("a").count(), store.versions()) == (4, [1])
    store.publish({"a": spark.range(8)})
    assert (store.read("a").count(), store.versions()) == (8, [1, 2])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_table_without_files_is_empty_but_missing_data_dir_raises(spark, tmp_path):
    empty_df = BRONZE_LISTINGS.read(spark, str(tmp_path))
    assert (empty_df.count(), dict(empty_df.dtypes)) == (
        0,
        BRONZE_LISTINGS.column_types,
    )
    with pytest.raises(FileNotFoundError):
        BRONZE_LISTINGS.read(spark, f"{tmp_path}/mistyped")


def test_next_run_id_sorts_after_previous_id():
    assert datetime.strptime(next_run_id(""), RUN_ID_FORMAT).year >= 2025
    assert next_run_id("29991231_235959") == "30000101_000000"
    assert next_run_id("imported") > "imported"


def test_topic_publish_is_ordered_and_idempotent(spark, tmp_path):
    topic = FolderTopic.create(spark, f"{tmp_path}/topic")
    for delivery_id in ("first", "second", "second"):
        topic.publish(
            spark.range(0, 5, numPartitions=3).select(
                lit(delivery_id.encode()).alias("value")
            ),
            delivery_id,
        )
    values_by_offset = dict(sorted(collect_rows(topic.read(), "msg_offset", "value")))
    assert list(values_by_offset.values()) == [b"first"] * 5 + [b"second"] * 5


def test_publishing_does_not_read_earlier_deliveries(spark, tmp_path):
    topic = FolderTopic.create(spark, str(tmp_path))
    message_df = spark.sql("SELECT X'00' AS value")
    topic.publish(message_df, "first")
    next(tmp_path.glob("first/*.parquet")).write_text("made unreadable for the test")
    topic.publish(message_df, "second")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/second"), "msg_offset") == [
        (1,)
    ]


def test_kafka_offsets_become_unique_across_partitions(spark):
    rows = [(0, 7, START, b"a"), (1, 7, START, b"b"), (1, 8, START, None)]
    kafka_df = make_dataframe(
        spark, "partition int, offset bigint, timestamp timestamp, value binary", rows
    )
    assert collect_rows(kafka_rows_as_messages(kafka_df), "msg_offset") == [
        (7,),
        (2**48 + 7,),
        (2**48 + 8,),
    ]


def test_kafka_topic_passes_options_to_connector(spark, monkeypatch):
    class StubConnector(DataSource):
        """Kafka connector stub that raises an error containing the options it received."""

        def schema(self):
            raise ValueError(sorted(self.options.items()))

        def writer(self, schema, overwrite):
            raise ValueError(schema.names, sorted(self.options.items()))

    spark.dataSource.register(StubConnector)
    stub_formats = {"kafka": StubConnector.name()}
    for builder in (DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            builder,
            "format",
            lambda self, name, original_format=builder.format: original_format(
                self, stub_formats[name]
            ),
        )
    topic = KafkaTopic(
        spark, "broker.example.org:9092", "feed", {"failOnDataLoss": "false"}
    )
    read_options_pattern = "failondataloss.*broker.example.org.*maxoffsetspertrigger.*earliest.*'subscribe', 'feed'"
    with pytest.raises(Exception, match=read_options_pattern):
        topic.stream()
    with pytest.raises(
        Exception, match=r"\['value'\].*broker.example.org.*'topic', 'feed'"
    ):
        topic.publish(spark.sql("SELECT 1 AS key, X'00' AS value"), "today")


def test_compaction_merges_files_and_preserves_rows(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    df = bronze_listings(
        spark,
        [
            make_listing(city=" ", remarks="x" * 50_000),
            make_listing(price=None),
            make_listing(price=None),
        ],
    )
    for run_id, batch_id in (("007", 0), ("007", 1), ("20250301_020000", 2)):
        lake.append(
            BRONZE_LISTINGS,
            df.drop("run_id").withColumn("msg_offset", lit(batch_id)),
            run_id,
            batch_id,
        )
    source_dir, compacted_dir, recompacted_dir = (
        BRONZE_LISTINGS.path(f"{tmp_path}/{name}") for name in ("lake", "once", "twice")
    )
    expected = collect_rows(lake.read(BRONZE_LISTINGS))

    compact_by_run(spark, source_dir, compacted_dir)
    compact_by_run(spark, compacted_dir, recompacted_dir)

    for table_dir in (source_dir, compacted_dir, recompacted_dir):
        assert_same_rows(BRONZE_LISTINGS.read_path(spark, table_dir), expected)
    assert sorted(
        path.parts[-4] for path in Path(compacted_dir).rglob("*.parquet")
    ) == ["run_id=007", "run_id=20250301_020000"]
    assert "msg_offset" in spark.read.parquet(recompacted_dir).columns


def test_compaction_preserves_values_across_schemas_and_skips_retracted_runs(
    spark, tmp_path
):
    source_dir = f"{tmp_path}/source"
    target_dir = f"{tmp_path}/target"
    for run_id, columns in (
        ("r1", "5.5D AS price, 2.5D AS bed"),
        ("r1", "'TBD' AS price"),
        ("r2", "'1' AS price"),
    ):
        spark.sql(f"SELECT {columns}").write.mode("append").parquet(
            f"{source_dir}/run_id={run_id}"
        )
    run_files.retract(spark, source_dir, "r2")
    compact_by_run(spark, source_dir, target_dir)
    for table_dir in (source_dir, target_dir):
        df = BRONZE_LISTINGS.read_path(spark, table_dir).select(
            "run_id", "price", "bed"
        )
        assert_same_rows(df, [("r1", "5.5", "2.0"), ("r1", "TBD", None)])


def test_interrupted_compaction_resumes_with_remaining_runs(spark, tmp_path):
    source_dir = tmp_path / "source"
    target_dir = tmp_path / "target"
    df = spark.range(0, 400, numPartitions=4).selectExpr(
        "concat('r', id % 2 + 1) AS run_id", "string(id) AS price"
    )
    df.write.partitionBy("run_id").parquet(str(source_dir))
    corrupt_file = source_dir / "run_id=r2" / "obstacle.parquet"
    corrupt_file.write_text("made unreadable for the test")
    with pytest.raises(Exception, match="obstacle"):
        compact_by_run(spark, str(source_dir), str(target_dir))
    [compacted_file] = target_dir.rglob("*.parquet")

    corrupt_file.unlink()
    compact_by_run(spark, str(source_dir), str(target_dir), file_bytes=1)

    assert list(target_dir.glob("run_id=r1/**/*.parquet")) == [compacted_file]
    assert len(list(target_dir.glob("run_id=r2/**/*.parquet"))) > 1
    assert_same_rows(
        BRONZE_LISTINGS.read_path(spark, str(target_dir)).select("run_id", "price"),
        collect_rows(df),
    )


def test_warehouse_replace_overwrites_table_and_round_trips_values(spark):
    warehouse = Warehouse.embedded(spark)
    cities = [" Cañada ", "CAÑADA", "", "\U0001f3e0" * 40_000, None]
    rows = list(
        zip(
            cities,
            [math.nan, math.inf, -math.inf, 0.1 + 0.2, None],
            [2**62, 0, -1, 1, None],
        )
    )
    rows += [
        ("largest", sign * price, 0)
        for sign in (1, -1)
        for price in (MAX_FLOAT, math.nextafter(MAX_FLOAT, 0))
    ]
    warehouse.replace("mart", spark.range(9))
    warehouse.replace(
        "mart",
        make_dataframe(spark, "city string, price double, listings bigint", rows),
    )
    assert_same_rows(warehouse.read("mart"), rows)
    assert warehouse.read("mart").filter("city = ''").count() == 1
    raw_jdbc_df = spark.read.jdbc(
        warehouse.url, f"{warehouse.schema}.mart", properties=warehouse.options
    )
    assert collect_rows(
        raw_jdbc_df.filter("city <> 'largest' AND price IS NOT NULL"), "price"
    ) == [(0.1 + 0.2,)]


def test_warehouse_replace_retries_when_rows_are_duplicated(spark, monkeypatch):
    row_counts = iter([4, 2, 4, 4, 4])
    monkeypatch.setattr(Warehouse, "row_count", lambda self, name: next(row_counts))
    warehouse = Warehouse.embedded(spark)
    warehouse.replace("mart", spark.range(2))
    with pytest.raises(RuntimeError, match="could not copy"):
        warehouse.replace("mart", spark.range(2))


def test_warehouse_reads_session_config_and_omits_password_from_repr(spark):
    session = spark.newSession()
    # Dummy credentials for this test.
    for key, value in {
        "url": "jdbc:postgresql://host/db",
        "schema": "gold",
        "password": "made-up",
    }.items():
        session.conf.set(f"spark.hearthmart.warehouse.{key}", value)
    warehouse = Warehouse.from_session(session)
    assert warehouse == Warehouse(
        session, "jdbc:postgresql://host/db", "gold", {"password": "made-up"}
    )
    assert "made-up" not in repr(warehouse)
