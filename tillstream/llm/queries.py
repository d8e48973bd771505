"""Queries that run each operator on a directory of Parquet tables and summarise results as counts, flags and digests.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.decontamination.leaks import flag_contaminated
from tillstream.llm.language import identify_languages, fit_profiles
from tillstream.llm.licenses.scan import scan_licenses
from tillstream.llm.mixing import mix_sources
from tillstream.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tillstream.llm.pii.detection import detect_pii, fit_tagger
from tillstream.llm.pii.patterns import STRUCTURED_PII_TYPES
from tillstream.llm.quality import assess_quality
from tillstream.llm.substrings.removal import deduplicate_substrings
from tillstream.llm.toxicity.classifier import fit_toxicity, score_toxicity
from tillstream.llm.warc.reader import index_archive
from tillstream.llm.warc.writer import write_archive
from tillstream.session import new_workspace


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``location``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep per cluster."""
    return group_near_duplicates(
        read_table(spark, location, "documents"), SimilarityConfig(threshold=0.85)
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the structured PII types."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(docs, fit_tagger(docs)).select(
        "doc_id",
        *[
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in STRUCTURED_PII_TYPES
        ],
        F.sha2(format_spans(filter_spans(*STRUCTURED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return scan_licenses(
        read_table(spark, location, "documents").select("doc_id", "text")
    ).drop("text")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_table(spark, location, "documents")
    predictions = identify_languages(docs, fit_profiles(docs.where(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters."""
    return assess_quality(read_table(spark, location, "documents"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's toxicity probability using a model fitted on the training split's labels."""
    docs = read_table(spark, location, "documents")
    model = fit_toxicity(
        docs, read_table(spark, location, "labels").where(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document; return word counts and a digest of the remainder."""
    deduplicated_df = deduplicate_substrings(
        read_table(spark, location, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Rebalance sources into a corpus-sized mixture; return which documents are sampled, how often and in what order."""
    return mix_sources(
        read_table(spark, location, "documents").select("doc_id", "source", "text")
    ).drop("text")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write the pages to a new WARC archive in the shared directory, then read it back and return its index."""
    archive_path = new_workspace(spark, "archive")
    write_archive(read_table(spark, location, "pages"), archive_path)
    return index_archive(spark, archive_path).drop("file", "offset", "length")
