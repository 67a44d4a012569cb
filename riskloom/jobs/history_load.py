"""Load typed history exports, either resumably with a quarantine or all-or-nothing."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_in_parallel, started
from riskloom.functions.columns import any_of, all_not_null
from riskloom.functions.numeric import total
from riskloom.jobs.loading import Target, publish, reconcile
from riskloom.operators.constraints import (
    conform_rows,
    screen_history,
    split_history,
    with_broken_rules,
)
from riskloom.schemas import CHILD_DATASETS, DATASETS, PROFILES, Dataset
from riskloom.sources import folders
from riskloom.sources.scratch import materialize_with_metrics
from riskloom.sources.tables import create_summary_df
from riskloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

RULES = ("type", "key", "reference")
# Up to this many rows, materializing the whole export is cheaper than isolating its suspect rows.
SMALL_EXPORT_ROWS = 2_500_000
_HISTORY_REPORT_SCHEMA = (
    "table_name string, source_rows bigint, copies bigint, rejected bigint, stored_rows bigint, "
    "stored_customers bigint"
)
_STRICT_REPORT_SCHEMA = (
    "table_name string, source_rows bigint, type_rows bigint, key_rows bigint, "
    "reference_rows bigint, offending_rows bigint, published boolean, stored_rows bigint"
)


def _completion_marker_path(load_dir: str, dataset: Dataset) -> str:
    return f"{load_dir}/finished/{dataset.table}.json"


def is_load_incomplete(spark: SparkSession, load_dir: str) -> bool:
    """Return whether a ``load_history`` run in ``load_dir`` started but has not finished."""
    has_started = folders.exists(spark, load_dir)
    return has_started and not folders.exists(
        spark, _completion_marker_path(load_dir, DATASETS[-1])
    )


@dataclass(frozen=True)
class _ValidatedExport:
    """An export's deduplicated rows, split into accepted and rejected, with row counts."""

    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def _validate_export(
    df: DataFrame, dataset: Dataset, target: Target
) -> _ValidatedExport:
    """Validate one export. For a large export, only the suspect rows are materialized."""
    customers = None if dataset == PROFILES else target.read(PROFILES)
    source_count = df.count()
    valid_df = df.limit(0)
    suspect_df = df
    if source_count > SMALL_EXPORT_ROWS:
        valid_df, suspect_df = split_history(df, dataset, customers)
    validated_df, counts = materialize_with_metrics(
        screen_history(suspect_df, dataset, customers),
        copies=total(F.col("occurrences") - 1),
        rejected=F.count("reason"),
    )
    return _ValidatedExport(
        accepted=valid_df.unionByName(
            validated_df.filter(F.isnull("reason")).select(*df.columns)
        ),
        rejected=validated_df.filter(all_not_null("reason")),
        counts={"source_rows": source_count, **counts},
    )


def _replace_table(
    export: _ValidatedExport,
    dataset: Dataset,
    target: Target,
    load_dir: str,
    load_time: datetime,
) -> None:
    """Overwrite the table with the export's accepted rows and quarantine the rejected rows."""
    quarantine = VersionedTable(target.spark, f"{load_dir}/quarantine/{dataset.table}")
    quarantine.replace(export.rejected)
    target.check_fits(dataset, export.accepted)
    with target.transaction():
        # Later tables are stale, and in a database their foreign keys block dropping the parent.
        target.drop_tables(DATASETS[DATASETS.index(dataset) :])
        target.create_tables([dataset])
        target.append(dataset, export.accepted, load_time)


def load_history(
    tables: Mapping[Dataset, DataFrame],
    target: Target,
    load_dir: str,
    *,
    load_time: datetime | None = None,
    on_written: Callable[[Dataset], None] | None = None,
) -> DataFrame:
    """Run a resumable load of the five exports, parent table first.

    Identical rows are deduplicated. Rows with a null or conflicting key, oversized or malformed
    text, or an unknown customer are quarantined in ``load_dir``. Each finished table also gets a
    completion marker there, so a rerun with the same directory skips it and reloads the rest.
    ``on_written`` is called after each table is written, before its marker is created and before
    the next export is read. Without this callback, child exports are validated in parallel.
    """
    spark = target.spark
    load_time = load_time or datetime.now()

    def validate(dataset: Dataset) -> _ValidatedExport:
        return _validate_export(tables[dataset], dataset, target)

    for stage in [PROFILES], CHILD_DATASETS:
        pending = [
            d
            for d in stage
            if not folders.exists(spark, _completion_marker_path(load_dir, d))
        ]
        with started(spark, validate, [] if on_written else pending) as futures:
            for dataset in pending:
                export = futures[dataset].result() if futures else validate(dataset)
                _replace_table(export, dataset, target, load_dir, load_time)
                if on_written:
                    on_written(dataset)
                marker_path = _completion_marker_path(load_dir, dataset)
                folders.publish_text(spark, marker_path, json.dumps(export.counts))

    counts = {
        d: json.loads(folders.read_text(spark, _completion_marker_path(load_dir, d)))
        for d in DATASETS
    }
    stored_counts = reconcile(
        target,
        {d: n["source_rows"] - n["copies"] - n["rejected"] for d, n in counts.items()},
    )
    customer_counts = run_in_parallel(spark, target.count_customers, DATASETS)
    report_rows = (
        {
            "table_name": d.table,
            **n,
            "stored_rows": stored_counts[d],
            "stored_customers": customer_counts[d],
        }
        for d, n in counts.items()
    )
    return create_summary_df(spark, report_rows, _HISTORY_REPORT_SCHEMA)


def load_strict(
    tables: Mapping[Dataset, DataFrame],
    target: Target,
    report_dir: str,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Replace the five tables only if every row passes the type, key and reference rules.

    Invalid rows are written to ``report_dir`` with the rules they violate. A rejected load is
    reported in the result's ``published`` column and leaves the target unchanged.
    """
    has_violation = any_of(F.col(f"breaks_{rule}") for rule in RULES)

    def audit(dataset: Dataset) -> dict[str, Any]:
        observation = Observation()
        validated_df = with_broken_rules(tables[dataset], dataset, tables[PROFILES])
        validated_df.filter(has_violation).observe(
            observation,
            F.count("*").alias("offending_rows"),
            *(F.count_if(f"breaks_{rule}").alias(f"{rule}_rows") for rule in RULES),
        ).write.parquet(f"{report_dir}/{dataset.table}")
        return {"source_rows": tables[dataset].count(), **observation.get}

    audits = run_in_parallel(target.spark, audit, DATASETS)
    should_publish = not any(counts["offending_rows"] for counts in audits.values())
    if should_publish:
        conformed = {
            dataset: conform_rows(tables[dataset], dataset) for dataset in DATASETS
        }
        expected_counts = {
            dataset: counts["source_rows"] for dataset, counts in audits.items()
        }
        stored_counts = publish(
            target,
            conformed,
            expected_counts,
            load_time or datetime.now(),
            replace=True,
        )
    else:
        log.warning("load refused; the offending rows are in %s", report_dir)
        stored_counts = run_in_parallel(target.spark, target.count_rows, DATASETS)
    report_rows = (
        {
            "table_name": d.table,
            **counts,
            "published": should_publish,
            "stored_rows": stored_counts[d],
        }
        for d, counts in audits.items()
    )
    return create_summary_df(target.spark, report_rows, _STRICT_REPORT_SCHEMA)
