"""Pipeline that converts raw documents into shuffled token files for training.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes the
full output of the previous stage. Every stage except the last preserves its input schema. Stages
inherit the handling of nulls, ties and duplicate rows from the underlying operator, and return an
empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm import corpus
from wardlens.llm.batches import get_tokenizer_path
from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.language import drop_rejected, fit_languages
from wardlens.llm.mixing import resample_documents
from wardlens.llm.near_dedup import drop_near_duplicates
from wardlens.llm.queries import BYTE_LEVEL_TOKENIZER, read_token_index
from wardlens.llm.token_files import write_token_files
from wardlens.scratch import new_result_path, stage_to_parquet
from wardlens.session import build_session

TOKEN_DIR_CONFIG_KEY = "spark.wardlens.tokenFolder"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language learned from ``lang``."""
    return drop_rejected(docs, fit_languages(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, corpus.benchmark(spark, sf_dir))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Upsampled copies keep the original document ID.
    """
    return resample_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in shuffled order and return each document's offset and checksum.

    Output goes to ``spark.wardlens.tokenFolder`` if set, otherwise to a new shared directory.
    """
    output_dir = spark.conf.get(TOKEN_DIR_CONFIG_KEY, None) or new_result_path(
        spark, "tokens"
    )
    write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), sort_by_id=False
    )
    return read_token_index(spark, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shuffled token files."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    spark.conf.set(TOKEN_DIR_CONFIG_KEY, args.tokens)
    totals = (
        run(spark, args.corpus)
        .selectExpr("count(*)", "ifnull(sum(n_tokens), 0)")
        .first()
    )
    print("{} documents, {} tokens".format(*totals))


if __name__ == "__main__":
    main()
