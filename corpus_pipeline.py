"""From raw documents to token files for training: filter, deduplicate, decontaminate, mix and encode.

Every stage takes the previous stage's output and the folder containing the ``labels`` and ``benchmark`` tables.
Intermediate results are written as Parquet to the shared scratch folder, so losing an executor only recomputes part of
one stage. All stages but the last preserve their input columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cupel.llm import decontamination, jaccard, mixing, token_files, toxicity
from cupel.llm.queries import (
    END_ID,
    OTHER_SOURCE_WEIGHT,
    SOURCE_WEIGHTS,
    get_tokenizer_path,
)
from cupel.session import build_session
from cupel.sources.archive import read_raw
from cupel.sources.scratch import new_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on all labels and drop documents scoring 0.7 or more. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_raw(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents match at a Jaccard similarity threshold of 0.8 on five-word shingles. Texts with no words are kept.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_raw(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle. A null source gets the default weight."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, default_weight=OTHER_SOURCE_WEIGHT)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files in the shuffled order and return each document's position, length and checksum.

    A null or empty text produces only the end token. Without ``output_dir``, the files last until the application ends.
    """
    output_dir = output_dir or new_scratch_folder(spark).path
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(), end_id=END_ID, order_by=()
    )
    return token_files.read_documents(spark, output_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result."""
    docs = read_raw(spark, sf_dir, "documents")
    *transform_stages, (_, final_stage) = STAGES
    for _, stage in transform_stages:
        stage_path = new_scratch_folder(spark).path
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return final_stage(spark, docs, sf_dir, output_dir)


def main() -> None:
    """Run the pipeline from the command line and print the number of documents and tokens written."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    args = parser.parse_args()
    result_df = run(build_session("corpus-pipeline"), args.source, args.output)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
