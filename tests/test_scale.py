"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.catalog import discover_queries
from riskloom.operators.anomalies import find_customer_amount_anomalies
from riskloom.operators.credit import with_customer_columns
from riskloom.operators.frames import as_lookup, spread, with_running_totals
from riskloom.operators.keys import get_latest_transactions
from riskloom.schemas import TRANSACTIONS
from riskloom.session import session_settings
from riskloom.sources import pruning
from riskloom.sources.tables import read_table, read_transactions
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.alerts import NewCategoryAlerts
from riskloom.streaming.ingest import FileIngest, TransactionUpsert
from riskloom.streaming.monitors import MerchantRisk
from tests.support import assert_rows_equal, make_df, count_scanned_rows

# Makes a few thousand rows behave like a table too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def final_plan(spark, capsys):
    def run_and_explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.collect()
            df.explain()
        explain_output = capsys.readouterr().out
        return explain_output.rpartition("== Initial Plan ==")[0] or explain_output

    return run_and_explain


@pytest.fixture
def skewed(spark):
    """Return skewed transactions (one customer has a third of the rows) and customer profiles."""
    customer_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).cast("string")
    )
    transactions_df = spark.range(60_000, numPartitions=6).withColumns(
        {"transaction_id": F.col("id").cast("string"), "customer_id": customer_id}
    )
    profiles_df = spark.range(4000).selectExpr(
        "string(id) AS customer_id", "string(id % 9) AS city"
    )
    return transactions_df.to(TRANSACTIONS.schema), profiles_df


def as_records(df):
    return df.withColumns(
        {"record_id": F.xxhash64("transaction_id"), "conforms": F.lit(True)}
    )


def as_feed(df):
    id_hash = F.pmod(F.xxhash64("transaction_id"), 10**7)
    timestamp = F.timestamp_seconds(id_hash).cast("timestamp_ntz")
    columns = {
        "amount": id_hash.cast("decimal(15,2)"),
        "merchant_category": F.lit("fuel"),
    }
    return df.withColumns(
        {**columns, "transaction_date": timestamp, "received_at": timestamp}
    )


def as_segments(profiles_df):
    return profiles_df.withColumnRenamed("city", "risk_segment")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, final_plan):
    queries = discover_queries()
    high_value_plan = final_plan(queries["high_value_transactions"](spark, odd_dir))
    assert "GreaterThan(amount,500" in high_value_plan
    hourly_plan = final_plan(queries["hourly_counts"](spark, odd_dir))
    assert "ReadSchema: struct<transaction_date:timestamp_ntz>" in hourly_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("amount_anomalies", 0),
        ("feature_anomalies", 0),
        ("cap_outliers", 0),
        ("type_violations", 0),
        ("location_risk", 1),
        ("segment_risk", 1),
        ("risk_correlation", 1),
        ("velocity_metrics", 1),
        ("calendar_velocity", 1),
    ],
)
def test_queries_avoid_extra_shuffles_and_python_udfs(
    spark, odd_dir, final_plan, name, shuffles
):
    plan = final_plan(discover_queries()[name](spark, odd_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "BatchEvalPython" not in plan


def test_transactions_are_partially_deduplicated_before_shuffle(
    spark, odd_dir, final_plan
):
    plan = final_plan(get_latest_transactions(read_transactions(spark, odd_dir)))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_hot_key_uses_skew_join_when_customer_history_is_split(
    spark, skewed, final_plan, monkeypatch
):
    monkeypatch.setattr("riskloom.operators.anomalies.MAX_UNCUT_HISTORY", 1000)
    monkeypatch.setattr("riskloom.operators.anomalies.materialize", as_lookup)
    with session_settings(spark, LARGE_DATA_CONF):
        anomalies_df = find_customer_amount_anomalies(as_feed(skewed[0]), threshold=1)
        assert re.search(r"skew=true\) \[customer_hash#", final_plan(anomalies_df))


@pytest.mark.parametrize(
    "job_type", [FileIngest, TransactionUpsert, MerchantRisk, NewCategoryAlerts]
)
def test_batch_scan_stays_bounded_when_table_grows_tenfold(
    spark, tmp_path, monkeypatch, job_type
):
    def make_batch(count):
        ids_df = spark.range(count).selectExpr(
            "md5(string(id)) AS transaction_id", "id AS record_id"
        )
        if job_type is FileIngest:
            file_metadata = {
                "dataset": TRANSACTIONS.name,
                "file_name": "f",
                "header_line": "transaction_id",
            }
            return ids_df.toDF("csv_line", "record_id").withColumns(
                {k: F.lit(file_metadata[k]) for k in file_metadata}
            )
        return as_feed(
            ids_df.withColumn("customer_id", ids_df.transaction_id).to(
                TRANSACTIONS.schema
            )
        )

    original_matching = VersionedTable.matching
    scanned_row_counts = []

    def matching_spy(table, keys_df):
        scanned_row_counts.append(count_scanned_rows(original_matching(table, keys_df)))
        return original_matching(table, keys_df)

    monkeypatch.setattr(VersionedTable, "matching", matching_spy)
    for table_size in 10_000, 100_000:
        job = job_type(spark, f"{tmp_path}/{table_size}")
        if job_type is NewCategoryAlerts:
            job.learn(make_batch(table_size))
        else:
            job.apply(job.prepare(make_batch(table_size)), 0)
        job.apply(job.prepare(make_batch(10)), 1)
    small_scan_rows, large_scan_rows = scanned_row_counts
    assert large_scan_rows <= 1.5 * small_scan_rows and large_scan_rows <= 3000


def test_covering_ranges_include_all_keys_and_skip_wide_gaps(spark, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_COLLECTED", 500)
    monkeypatch.setattr(pruning, "MAX_RANGES", 3)
    keys = [-7000, *range(1000), 5000, 5001, None]
    ranges = pruning.compute_covering_ranges(make_df(spark, "key long", keys), "key")
    assert ranges == [(-7000, -7000), (0, 999), (5000, 5001)]
    subset_ranges = pruning.compute_covering_ranges(
        make_df(spark, "key long", keys[:50] + keys[-3:]), "key"
    )
    assert subset_ranges == [(-7000, -7000), (0, 48), (5000, 5001)]


def test_sparse_key_lookup_scans_at_most_one_page_per_key(spark, tmp_path):
    def make_keys_df(count):
        return spark.range(count).selectExpr("md5(string(id)) AS key")

    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(make_keys_df(1_000_000))
    matched_df = table.matching(make_keys_df(800))
    assert count_scanned_rows(matched_df) <= 800 * pruning.PAGE_ROWS
    assert_rows_equal(matched_df, map(tuple, make_keys_df(800).collect()))


def test_numbered_ids_within_one_page_merge_into_one_range(spark):
    keys_df = make_df(
        spark, "key string", [f"T{n:06d}" for n in (7, *range(9000, 12_000, 3))]
    )
    ranges = pruning.compute_covering_ranges(keys_df, "key", pruning.PAGE_ROWS)
    assert ranges == [("T000007", "T000007"), ("T009000", "T011997")]
    assert len(pruning.compute_covering_ranges(keys_df, "key")) == 1001


def test_key_lookup_handles_special_characters(spark, tmp_path):
    # Synthetic keys that would break a filter if interpolated into SQL.
    keys = [
        "",
        "'",
        "\\",
        "a' OR '1'='1",
        "${x}",
        "\x00",
        "\uffff",
        "\U0001f600",
        "٣",
        "4",
    ]
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(make_df(spark, "key string", [*keys, "other", "5"]))
    assert_rows_equal(
        table.matching(make_df(spark, "key string", [*keys, None])), zip(keys)
    )


def test_merge_scans_only_dates_in_batch(spark, tmp_path, final_plan):
    days = [datetime(2024, 1, day).date() for day in range(1, 20)]
    table = VersionedTable(spark, str(tmp_path), ["day"])
    table.replace(make_df(spark, "day date", days))
    with table.compare(make_df(spark, "day date", days[4:5])) as comparison_df:
        assert "EqualTo(day,2024-01-05)" in final_plan(comparison_df)


def test_spread_skips_repartition_when_scan_has_enough_partitions(spark):
    scan_df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(scan_df) is scan_df


def test_spread_does_not_execute_plan_with_shuffle(spark):
    failing_df = (
        spark.range(9).select(F.assert_true(F.col("id") < 0).cast("int")).distinct()
    )
    assert spread(failing_df) is failing_df


def test_running_totals_accumulate_across_buckets(spark):
    df = spark.range(200).withColumn("parity", F.col("id") % 2)
    totals_df = with_running_totals(
        df, ["parity"], F.floor(df.id / 7), ["id"], {"sum": df.id}
    )
    expected = [(n, sum(range(n % 2, n + 1, 2))) for n in range(200)]
    assert_rows_equal(totals_df.select("id", "sum"), expected)
