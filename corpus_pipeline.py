"""Text corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents for training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. All stages except the last return a subset of their input rows, preserving extra columns. Null text
is treated as empty, null ids, languages and sources are tolerated, and empty input produces empty output.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanecast.llm.decontamination import drop_contaminated
from lanecast.llm.mixing import resample_to_joint_mixture
from lanecast.llm.near_duplicates import drop_near_duplicates
from lanecast.llm.quality import fit_quality
from lanecast.llm.queries import (
    MIN_QUALITY,
    corpus_divisions,
    build_token_index,
    read_table,
)
from lanecast.llm.tokenizer import token_count
from lanecast.session import build_session
from lanecast.sources.files import StagingFolder, exists, shared_folder, new_workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier. Keep all if there are no labels."""
    return docs.filter(
        fit_quality(docs, read_table(spark, sf_dir, "labels")).score(docs)
        >= MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id and keep the smallest id per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, min_percent=80, words_per_shingle=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item. Keep all if the benchmark is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample, without replacement, that matches the target token shares by source and language."""
    return resample_to_joint_mixture(docs, corpus_divisions(docs), token_count(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Store the token ids at `store` or below `spark.checkpoint.dir`, and return each document's place and checksum."""
    return build_token_index(docs, store or new_workspace(spark, "token-shards"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_to_weights),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output to the shared directory and deleting the previous one.

    Args:
        store: A new output directory for the token ids.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = StagingFolder(spark, shared_folder(spark), name)
        stage_kwargs = {"store": store} if stage is write_tokens else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(output.path)
        if previous_output:
            previous_output.discard()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs


def build_corpus(spark: SparkSession, tables: str, output: str) -> dict[str, int]:
    """Run all stages and retain their outputs so an interrupted run can resume after the last completed stage.

    Each stage's output is published atomically to `output/NAME/rows`, and `output/token_ids` is also the token store.
    Existing outputs are reused without validation, so use a new output directory when the input tables change.

    Returns:
        Row counts for `documents` and for each stage's output.
    """
    docs = read_table(spark, tables, "documents")
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        if not exists(spark, stage_path):
            staging = StagingFolder(spark, f"{output}/unfinished", name)
            stage_kwargs = {"store": staging.path} if stage is write_tokens else {}
            try:
                stage(spark, docs, tables, **stage_kwargs).write.parquet(
                    f"{staging.path}/rows"
                )
                staging.publish(stage_path)
            finally:
                staging.discard()
        docs = spark.read.parquet(f"{stage_path}/rows")
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run `build_corpus` from the command line and print its row counts as JSON."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and encode a text corpus."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of a stopped run to go on with",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    print(json.dumps(build_corpus(spark, args.tables, args.output)))


if __name__ == "__main__":
    main()
