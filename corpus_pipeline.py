"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize."""

import json
from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from priceloom.llm import stages
from priceloom.session import build_session
from priceloom.sources.workspace import new_work_folder

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.keep_uncontaminated),
    ("domain_mixing", stages.mix_domains),
    ("token_output", stages.store_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the token index.

    Stage outputs are written to ``work_dir``, with token files under ``tokens``. Reuse the same
    directory to resume a failed run. Defaults to a new one in the session's shared directory.
    """
    work_dir = work_dir or new_work_folder(spark, "corpus")
    *filter_stages, (name, store_tokens) = STAGES
    output_stage = name, partial(store_tokens, path=f"{work_dir}/tokens")
    return stages.run_stages(spark, [*filter_stages, output_stage], sf_dir, work_dir)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "work_dir", help="where each stage's result and the token files go"
    )
    args = parser.parse_args()
    index_df = run(build_session(), args.data_dir, args.work_dir)
    totals_df = index_df.selectExpr(
        "count(*) AS documents", "coalesce(sum(n_tokens), 0) AS tokens"
    )
    print(json.dumps(totals_df.first().asDict()))


if __name__ == "__main__":
    main()
