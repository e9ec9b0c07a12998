"""Corpus preparation stages. Each takes a SparkSession, documents and their data directory.

All stages except the last return complete input rows, including any extra columns. Empty input
produces empty output. See each stage's operator for how nulls, ties and duplicates are handled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from priceloom.llm.corpus import read_corpus, exclude_documents
from priceloom.llm.decontamination import drop_contaminated
from priceloom.llm.domains import DomainModel, fit_domain_model
from priceloom.llm.jaccard_join import drop_near_duplicates
from priceloom.llm.mixing import MixSettings, mix_documents
from priceloom.llm.quality_rules import screen_documents
from priceloom.llm.token_store import build_token_index, write_token_store
from priceloom.llm.tokenization import get_default_tokenizer_path
from priceloom.sources.locations import Location
from priceloom.sources.tables import read_table, overwrite_table
from priceloom.sources.workspace import new_work_folder, scratch_space

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Target token share per domain: high-quality text by language, with low-quality text excluded.
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12, "low_quality": 0.0}
# Reach the target mix by downsampling only, since upsampling would reintroduce duplicates.
SINGLE_EPOCH_MIX = MixSettings(DOMAIN_WEIGHTS, budget=0.75, max_rate=1.0)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    quality_df = screen_documents(docs, read_corpus(spark, data_dir, "labels"))
    return exclude_documents(docs, quality_df.filter("NOT kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample documents to the target domain weights. Texts with no words are dropped."""
    return mix_documents(
        docs, fit_corpus_domain_model(spark, docs, data_dir), SINGLE_EPOCH_MIX
    )


def store_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write each row's token ids to ``path`` or a new shared directory, and return the index."""
    path = path or new_work_folder(spark, "tokens")
    return build_token_index(
        write_token_store(docs, path, get_default_tokenizer_path())
    )


def fit_corpus_domain_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DomainModel:
    """Fit a domain model on labelled documents: ``lang`` if high quality, else ``low_quality``."""
    quality_labels = read_corpus(spark, data_dir, "labels").select("doc_id", "quality")
    domain_labels = quality_labels.join(
        docs.select("doc_id", "lang"), "doc_id"
    ).selectExpr(
        "doc_id",
        "CASE quality WHEN 1 THEN lang WHEN 0 THEN 'low_quality' END AS domain",
    )
    return fit_domain_model(docs, domain_labels)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> DataFrame:
    """Run ``stages`` in order, checkpointing each output as Parquet in ``work_dir``.

    An output is only published once complete, so rerunning a failed job with the same ``work_dir``
    resumes after the last completed stage.
    """
    docs = read_corpus(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, start=1):
        checkpoint = Location(spark, work_dir) / f"{stage_number}_{name}"
        if not checkpoint.exists():
            with scratch_space(spark):
                overwrite_table(stage(spark, docs, data_dir), checkpoint.path)
        docs = read_table(spark, checkpoint.path)
    return docs
