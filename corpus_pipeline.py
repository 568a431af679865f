"""Convert raw documents into packed training sequences using the ``chartprep.llm`` operators.

Each stage takes a Spark session, the previous stage's output documents and the input data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.llm.corpus import alias_passthrough_columns
from chartprep.llm.decontamination import drop_contaminated
from chartprep.llm.near_dedup import drop_near_duplicates
from chartprep.llm.quality_rules import drop_low_quality
from chartprep.llm.queries import training_pieces
from chartprep.llm.secret_scan import redact_secrets
from chartprep.sources.scratch import RollingCheckpoint
from chartprep.sources.tables import read_source, spread


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from hosts where most fail.

    Null and empty texts fail. Values exactly at a threshold pass. Duplicate rows each count toward their host's
    failure rate and are kept or dropped together. Rows without a source are checked against the document rules only.
    IDs do not affect the result.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group (nulls last).

    Ties on ID are broken by text hash, and identical rows are reduced to one. Null, empty and blank texts share a
    fingerprint, so they are deduplicated to a single row.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept.

    Each row is checked on its text alone, so duplicate rows are kept or dropped together, and duplicate or null IDs
    have no effect. An overlap of exactly the minimum length counts as contamination.
    """
    return drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present (null for null text).

    All rows are kept, including duplicates. Identical or overlapping match spans are merged into one redaction marker.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    with_length_df = alias_passthrough_columns(
        redacted_df, "text", "n_chars"
    ).withColumn("n_chars", F.length("text").cast("long"))
    return with_length_df.toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents into 2,048-token sequences, and return the segments of each sequence.

    Null text is treated as empty, and duplicate rows are each packed. Ties on ID are broken by text, and null IDs sort
    last. When split points are equally good, the later one is used.
    """
    return training_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet in shared scratch space between stages.

    Every stage reads the full text, returns empty output for empty input and accepts extra columns, which all but the
    last stage pass through. Each checkpoint is deleted once the next one has been written.
    """
    docs = spread(read_source(spark, sf_dir, "documents"), "doc_id")
    *upstream_stages, (_, final_stage) = STAGES
    checkpoint = RollingCheckpoint()
    for _, stage in upstream_stages:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
