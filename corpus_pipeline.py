"""Pipeline that builds a deduplicated, mixed and tokenized training corpus from raw documents."""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gigledger.llm import stages
from gigledger.llm.corpus import read_documents, releasing_shuffles
from gigledger.llm.runs import run_stages
from gigledger.session import build_session
from gigledger.sources.scratch import materialize_result

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("exact_dedup", stages.remove_exact_copies),
    ("near_dedup", stages.remove_near_copies),
    ("source_mixing", stages.mix_sources),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is materialized as Parquet in the shared directory and read by the next stage.
    """
    docs = read_documents(spark, sf_dir)
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run or resume the pipeline, saving each stage's output and printing its row count and path."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and labels"
    )
    parser.add_argument(
        "run_path", help="where the results go; give it again to resume"
    )
    options = parser.parse_args()
    for result in run_stages(
        build_session(), STAGES, options.data_dir, options.run_path
    ):
        print(*result, sep="\t")


if __name__ == "__main__":
    main()
