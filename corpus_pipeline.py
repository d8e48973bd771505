"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the last
preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.decontamination.leaks import drop_contaminated
from tillstream.llm.frames import materialise
from tillstream.llm.language import filter_known_languages, fit_profiles
from tillstream.llm.mixing import mix_sources
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.pii.detection import fit_tagger, redact
from tillstream.llm.queries import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in the corpus."""
    return filter_known_languages(docs, fit_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, including variants with different numbers, names or units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``."""
    return redact(docs, fit_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources within a token budget equal to the corpus size, adding each row's epoch and training position."""
    return mix_sources(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
