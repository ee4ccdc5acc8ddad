"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage consumes the previous stage's output. Results are written to Parquet and read back to truncate lineage,
so losing an executor only reruns tasks of the current stage.

    spark-submit --py-files funnelcast.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from funnelcast.llm.decontamination import drop_contaminated
from funnelcast.llm.jaccard import drop_near_duplicates
from funnelcast.llm.line_dedup import drop_repeated_lines
from funnelcast.llm.mixing import sample_mixture
from funnelcast.llm.quality import drop_low_quality
from funnelcast.llm.tables import read_corpus_table
from funnelcast.plans.storage import unique_folder_path
from funnelcast.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document and update ``n_chars``. Emptied documents are retained."""
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Rows with no words or no id are always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Documents with empty text are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, raking to the target source, language and topic shares. Drops empty documents."""
    return sample_mixture(docs)


# Every stage preserves its input columns, whatever their names, and returns no rows for empty input. See each
# operator for how it handles nulls, ties and duplicate rows.
STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes to a new folder under ``output``, which defaults to a path in the cluster's shared folder.
    """
    output = output or unique_folder_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output}/{stage_number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
