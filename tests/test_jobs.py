"""Test multi-step jobs end to end, through the CLI where available. All input data is synthetic."""

import json
import uuid
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthmart import cli
from hearthmart.marts import gold
from hearthmart.settings import Settings, SettingsError
from hearthmart.sources.tables import BRONZE_LISTINGS
from hearthmart.sources.topic import KafkaTopic
from hearthmart.sources.warehouse import Warehouse
from tests.support import (
    HEADER,
    assert_same_rows,
    collect_rows,
    write_table,
)


@pytest.fixture
def settings(spark, tmp_path):
    """Return the path to a settings file whose sources contain two valid listings and one mortgage rate."""
    (tmp_path / "listings.csv").write_text(
        f'{HEADER}\n200000,2,1,,1 Elm,"Oak, Town of",A\r\n300000,,,,,,A\n"broken\n'
    )
    write_rate_response(tmp_path, "6.0")
    path = tmp_path / "settings.toml"
    path.write_text(f"""
        lake = "{tmp_path}/lake"
        sources = {{ listings = "{tmp_path}/listings.csv", responses = "{tmp_path}/responses.jsonl" }}
        warehouse = {{ url = "{Warehouse.embedded(spark).url}", schema = "test_{uuid.uuid4().hex}" }}
        """)
    return str(path)


def write_rate_response(output_dir, rate):
    body = json.dumps({"observations": [{"date": "2025-01-02", "value": rate}]})
    response = {
        "response_id": 1,
        "series_id": "MORTGAGE30US",
        "status_code": 200,
        "body": body,
    }
    (output_dir / "responses.jsonl").write_text(json.dumps(response))


def test_daily_job_succeeds_with_and_without_listings_file(
    spark, settings, tmp_path, caplog, capsys
):
    job = Settings.load(settings).daily_job(spark)
    assert cli.main(["daily", settings]) == 0
    assert collect_rows(job.warehouse.read(gold.AFFORDABILITY)) == [
        ("A", 250_000.0, 6.0, 1199.10, "$$")
    ]
    assert spark.sql("SELECT * FROM stg_listings").count() == 2
    assert "1 rejected csv lines" in caplog.text

    (tmp_path / "listings.csv").unlink()
    write_rate_response(tmp_path, "3.0")
    assert cli.main(["daily", settings]) == 0
    assert collect_rows(job.warehouse.read(gold.AFFORDABILITY)) == [
        ("A", 250_000.0, 3.0, 843.21, "$")
    ]
    assert "going on without it" in caplog.text
    assert [
        len(list(tmp_path.glob(f"lake/bronze_{dataset}*/*")))
        for dataset in ("listings", "indicators")
    ] == [1, 2]

    assert cli.main(["dashboard", settings, "--from-warehouse"]) == 0
    assert "Oak, Town of" in capsys.readouterr().out


def test_retry_after_failed_quality_check_is_idempotent_and_next_day_is_ingested(
    spark, settings, tmp_path
):
    def run_and_get_state(*options):
        assert cli.main(["daily", settings, *options]) == 1
        [(listing_count,)] = collect_rows(
            job.warehouse.read(gold.MARKET_OVERVIEW), "total_listings"
        )
        return (
            listing_count,
            len(BRONZE_LISTINGS.run_ids(spark, job.lake.root)),
            job.lake.gold.versions(),
        )

    (tmp_path / "listings.csv").write_text("price,state\nTBD,A\n200000,A\n")
    job = Settings.load(settings).daily_job(spark)
    assert run_and_get_state() == run_and_get_state() == (2, 1, [1])
    assert run_and_get_state("--day", "2025-03-17") == (4, 2, [1, 2])
    (tmp_path / "listings.csv").touch()
    assert run_and_get_state("--day", "2025-03-17") == (4, 2, [1, 2])


def test_individual_steps_and_queries_use_same_lake(spark, settings, tmp_path):
    for command in ("publish", "drain", "publish", "drain"):
        assert cli.main([command, settings]) == 0
    for name, expected_count in (("gold_city_stats", 2), ("latest_run_city_stats", 1)):
        assert (
            cli.main(
                ["query", name, f"{tmp_path}/lake", "--output", f"{tmp_path}/{name}"]
            )
            == 0
        )
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), "total_listings"
        ) == [(expected_count,)]


def test_sql_and_live_tables_read_configured_lake_and_topic(spark, settings, tmp_path):
    def run_and_collect(command, argument, *columns):
        output_dir = f"{tmp_path}/{uuid.uuid4().hex}"
        assert cli.main([command, settings, argument, "--output", output_dir]) == 0
        return collect_rows(spark.read.parquet(output_dir), *columns)

    assert cli.main(["daily", settings, "--stop-after", "rebuild"]) == 0
    statement = "SELECT max(price - avg_price) AS premium FROM stg_listings JOIN gold_price_stats USING (state)"
    assert run_and_collect("sql", statement) == [(50_000.0,)]
    assert run_and_collect("live", "affordability", "est_monthly_payment") == [
        (1199.10,)
    ]
    assert sorted(
        run_and_collect("live", "listing_payments", "price", "price_to_median")
    ) == [(2e5, 1.0), (3e5, None)]


def test_legacy_import_is_idempotent_and_uses_filename_timestamp_as_run_id(
    spark, settings, tmp_path
):
    (tmp_path / "old").mkdir()
    pq.write_table(
        pa.table({"price": [5.5], "bed": [2.5]}),
        tmp_path / "old" / "homes_20240101_020000.parquet",
    )
    pq.write_table(
        pa.table({"price": ["TBD"]}), tmp_path / "old" / "homes_20240102_020000.parquet"
    )
    command = ["import", settings, BRONZE_LISTINGS.name, f"{tmp_path}/old"]
    assert (cli.main(command), cli.main(command)) == (0, 0)
    imported_df = BRONZE_LISTINGS.read(spark, f"{tmp_path}/lake").select(
        "run_id", "price", "bed"
    )
    assert_same_rows(
        imported_df,
        [("20240101_020000", "5.5", "2.0"), ("20240102_020000", "TBD", None)],
    )

    pq.write_table(pa.table({"price": ["1"]}), tmp_path / "old" / "undated.parquet")
    with pytest.raises(ValueError, match="need a run_id"):
        cli.main(command)


def test_settings_read_secrets_from_environment(spark, pytestconfig, monkeypatch):
    example_path = str(pytestconfig.rootpath / "settings.example.toml")
    # Dummy credentials for this test.
    monkeypatch.setenv("WAREHOUSE_USER", "someone")
    monkeypatch.delenv("WAREHOUSE_PASSWORD", raising=False)
    with pytest.raises(SettingsError, match="WAREHOUSE_PASSWORD"):
        Settings.load(example_path)
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "made-up")
    job = Settings.load(example_path).daily_job(spark)
    assert job.warehouse.options == {"user": "someone", "password": "made-up"}
    assert isinstance(job.topic, KafkaTopic)
    assert "made-up" not in repr(job)


def test_invalid_settings_exit_with_usage_error(tmp_path):
    (tmp_path / "settings.toml").write_text('lake = "somewhere"')
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["daily", f"{tmp_path}/settings.toml"])
    assert exc_info.value.code == 2
