"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves its input columns,
regardless of their names. Null ids sort last, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

writes each stage's output under ``OUTPUT``. A rerun after a failure resumes from the failed stage.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from starmart.llm.near_dedup import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality import drop_low_quality
from starmart.llm.queries import read, severity_model
from starmart.llm.stages import run_stages
from starmart.llm.substring_dedup import remove_repeated_windows
from starmart.llm.tasks import working_tables
from starmart.llm.toxicity import drop_toxic
from starmart.operators.columns import quoted
from starmart.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and junk texts using thresholds certified per language."""
    return drop_low_quality(docs, read(spark, sf_dir, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts without words are not grouped."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and update ``n_chars``. No rows are dropped."""
    passthrough_cols = [name for name in docs.columns if name != "text"]
    passthrough_struct = struct(*map(quoted, passthrough_cols)).alias("others")
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", passthrough_struct), window=20
    )
    columns = {"text": col("text")} | {
        name: col("others")[name] for name in passthrough_cols
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(columns[name].alias(name) for name in docs.columns))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences. A null or empty text contributes only its EOS token."""
    return pack_documents(docs, max_length=1024)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with working_tables(spark, name) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where the results of the stages are kept")
    args = parser.parse_args(arguments)
    for entry in run_stages(
        spark or build_session(), STAGES, args.data_dir, args.output
    ):
        print(json.dumps(entry))


if __name__ == "__main__":
    main()
