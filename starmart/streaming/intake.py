"""Ingestion streams that run before the load: upload staging, deduplication and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_add, lit, sha2

from starmart.functions.dates import parse_date, truncate_to_utc_hour, utc_midnight
from starmart.functions.money import is_number
from starmart.functions.text import null_if_missing
from starmart.model import (
    BIGINT,
    FILE_ID,
    FILE_NAME,
    SALE_COLUMNS,
    SALES_FILE_COLUMNS,
    TIMESTAMP,
    Field,
    Table,
    text_fields,
)
from starmart.session import run_in_parallel
from starmart.sources.uploads import Uploads
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Transaction, Snapshot, Warehouse
from starmart.streaming.job import StreamJob, deduplicate_stream

LATE_THRESHOLD_DAYS = 7

STAGED_SALES = Table(
    name="staged_sales",
    comment="The records of uploaded sales files, each version of a file once",
    fields=(
        FILE_ID,
        FILE_NAME,
        Field("record_no", BIGINT),
        *text_fields(*SALE_COLUMNS),
    ),
)

UPLOAD_LOG = Table(
    name="seen_uploads",
    comment="Every sales upload; its status is ok, repeated, unreadable or missing_columns",
    fields=(FILE_ID, FILE_NAME, *text_fields("sha256", "status", "cause")),
)

DEDUPLICATED_SALES = Table(
    name="unique_sales",
    comment="Raw sales without their resent copies",
    fields=text_fields(*SALES_FILE_COLUMNS),
)

_HEALTH_METRIC_COLUMNS = (
    "row_count",
    "missing_discounts",
    "bad_dates",
    "bad_numbers",
    "late_rows",
)

FEED_HEALTH = Table(
    name="sales_feed_health",
    comment="Rows and faults of the sales feed per UTC hour of arrival",
    fields=(
        Field("hour_start", TIMESTAMP),
        *(Field(name, BIGINT) for name in _HEALTH_METRIC_COLUMNS),
    ),
)


def stage_uploads(warehouse: Warehouse, files: DataFrame) -> StreamJob:
    """Stage records from sales uploads. Duplicate files (same name and content) are only logged."""
    return StreamJob(
        "stage_uploads", warehouse, files.filter(col("feed") == "sales"), _stage_uploads
    )


def summarize_uploads(snapshot: Snapshot) -> DataFrame:
    """Count uploads, distinct versions, rejected versions and staged records per file name."""
    status = col("status")
    upload_log_df = snapshot.read(UPLOAD_LOG).select("file_name", "status")
    staged_df = snapshot.read(STAGED_SALES).select("file_name", "record_no")
    return (
        upload_log_df.unionByName(staged_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count(status).alias("uploads"),
            count_if(status != "repeated").alias("versions"),
            count_if(~status.isin("repeated", "ok")).alias("refused_versions"),
            count("record_no").alias("staged_records"),
        )
    )


def drop_resent_sales(warehouse: Warehouse, sales: DataFrame) -> StreamJob:
    """Deduplicate sales on all file columns, preserving distinct lines of the same order."""

    def append_batch(draft: Transaction, batch_df: DataFrame) -> None:
        draft.append(DEDUPLICATED_SALES, batch_df)

    deduplicated_df = deduplicate_stream(sales, SALES_FILE_COLUMNS)
    return StreamJob(
        "drop_resent_sales", warehouse, deduplicated_df, append_batch, large_state=True
    )


def watch_feed_health(warehouse: Warehouse, sales: DataFrame) -> StreamJob:
    """Count rows, missing or malformed values and late rows hourly. State is one row per hour."""
    order_date = col("day")
    has_valid_numbers = coalesce(
        is_number("quantity") & is_number("unit_price"), lit(False)
    )
    is_late = col("received_at") >= utc_midnight(
        date_add(order_date, LATE_THRESHOLD_DAYS + 1)
    )
    hourly_metrics_df = (
        sales.withColumn("day", parse_date("order_date"))
        .groupBy(truncate_to_utc_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(null_if_missing("discount").isNull()).alias("missing_discounts"),
            count_if(order_date.isNull()).alias("bad_dates"),
            count_if(~has_valid_numbers).alias("bad_numbers"),
            count_if(is_late).alias("late_rows"),
        )
    )

    def overwrite_metrics(draft: Transaction, metrics_df: DataFrame) -> None:
        draft.replace(FEED_HEALTH, metrics_df)

    return StreamJob(
        "watch_feed_health", warehouse, hourly_metrics_df, overwrite_metrics, "complete"
    )


def _stage_uploads(draft: Transaction, files: DataFrame) -> None:
    dedup_keys = ["file_name", "sha256"]
    digest = sha2("content", 256).alias("sha256")
    digests_df = materialize(files.select("file_id", "file_name", digest), "arrived")
    # Deduplicate on digests alone, to avoid shuffling every copy of a file's content to one task.
    new_uploads_df = (
        digests_df.groupBy(*dedup_keys)
        .agg(F.min("file_id").alias("file_id"))
        .join(
            draft.read(UPLOAD_LOG).filter(col("status") != "repeated"),
            dedup_keys,
            "left_anti",
        )
    )
    uploads = Uploads.decode(
        files.join(new_uploads_df, "file_id", "left_semi")
    ).staged()
    checks_df = uploads.checks().select("file_id", "status", "cause")
    upload_log_df = digests_df.join(checks_df, "file_id", "left").fillna(
        {"status": "repeated"}
    )
    run_in_parallel(
        draft.spark,
        lambda: draft.append(STAGED_SALES, uploads.sales()),
        lambda: draft.append(UPLOAD_LOG, upload_log_df),
    )
