"""Queries that run each operator on a data directory's full tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.llm.corpus import read_corpus
from priceloom.llm.decontamination import find_contamination
from priceloom.llm.html_extraction import extract_main_text
from priceloom.llm.jaccard_join import find_near_duplicate_groups
from priceloom.llm.license_scan import scan_licenses
from priceloom.llm.mixing import MixSettings, compute_mixing_rates
from priceloom.llm.quality_classifier import fit_neighbour_model, score_quality
from priceloom.llm.quality_rules import screen_documents
from priceloom.llm.sharding import shuffle_into_shards
from priceloom.llm.stages import DOMAIN_WEIGHTS, fit_corpus_domain_model, store_tokens

NUM_SHARDS = 16
QUALITY_THRESHOLD = 0.3
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their positions."""
    return scan_licenses(read_corpus(spark, data_dir, "documents")).drop("detections")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 16 shards of equal row count."""
    digests = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return shuffle_into_shards(digests, NUM_SHARDS).selectExpr(
        *digests.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and list the matching items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "n_items",
        "array_join(sort_array(array_distinct(matches.item_id)), ',') AS items",
        "array_min(matches.edits) AS fewest_edits",
        "array_min(matches.start) AS first_char",
        "array_max(matches.end) AS end_char",
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling rates that match the target domain weights at the original corpus size."""
    docs = read_corpus(spark, data_dir, "documents")
    rates = compute_mixing_rates(
        docs,
        fit_corpus_domain_model(spark, docs, data_dir),
        MixSettings(DOMAIN_WEIGHTS),
    )
    return rates.selectExpr(
        "doc_id",
        "domain",
        "to_json(posteriors) AS posteriors",
        "n_tokens",
        "rate",
        "copies",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as ORC and return an index of the file contents."""
    return store_tokens(spark, read_corpus(spark, data_dir, "documents"), data_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model, holding out 20% of the labels."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_neighbour_model(docs, labels.filter(f"NOT {IS_HELD_OUT}"))
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the calibrated quality rules."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return screen_documents(docs, labels).drop("text_hash")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")
