"""Run corpus pipeline stages, persisting each result so that a failed job can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.queries import read
from starmart.llm.tasks import store
from starmart.storage.folders import (
    qualify_path,
    read_latest_manifest,
    unique_name,
    write_manifest,
)
from starmart.storage.scratch import short_lived_scratch

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> list[dict]:
    """Run the stages on ``documents`` in ``data_dir``, writing each result under ``output_dir``.

    Returns ``stage``, ``folder``, ``rows_in`` and ``rows_out`` for each stage. A stage is recorded
    in the manifest once its Parquet files are complete and is skipped on reruns, so use a new
    ``output_dir`` if the documents or stages change. Raises ``ValueError`` if ``output_dir`` holds
    results for a different source directory or different stage names.
    """
    source = qualify_path(spark, data_dir)
    _, manifest = read_latest_manifest(spark, output_dir)
    completed = manifest.get("stages", [])
    expected_names = [name for name, _ in stages[: len(completed)]]
    if completed and (manifest["source"], [entry["stage"] for entry in completed]) != (
        source,
        expected_names,
    ):
        raise ValueError(f"{output_dir} holds the results of other documents or stages")

    docs = (
        spark.read.parquet(completed[-1]["folder"])
        if completed
        else read(spark, data_dir, "documents")
    )
    for name, stage in stages[len(completed) :]:
        stage_dir = f"{qualify_path(spark, output_dir)}/{name}/{unique_name()}"
        rows_in = docs.count()
        with short_lived_scratch(spark):
            docs = store(stage(spark, docs, data_dir), stage_dir)
        completed.append(
            {
                "stage": name,
                "folder": stage_dir,
                "rows_in": rows_in,
                "rows_out": docs.count(),
            }
        )
        write_manifest(
            spark, output_dir, len(completed), {"source": source, "stages": completed}
        )
    return completed
