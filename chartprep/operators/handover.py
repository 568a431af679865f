"""Validate the delivered train, val and test splits for completeness and data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.functions.names import named


def compute_row_fingerprints(df: DataFrame, malformed: str) -> DataFrame:
    """Return each row's ids, a ``malformed`` flag, and a ``hash`` of its column names and values."""
    columns = [name for name in df.columns if name != malformed]
    ids = [
        F.expr(f"string({name if name in columns else 'NULL'}) AS {name}")
        for name in ("subject_id", "hadm_id")
    ]
    row_json = F.to_json(F.struct(*map(named, columns)))
    return df.select(
        *ids,
        F.isnotnull(named(malformed)).alias("malformed"),
        F.xxhash64(row_json).alias("hash"),
    )


def checksum() -> Column:
    """Sum the ``compute_row_fingerprints`` hashes, duplicates included. Independent of row order and file layout."""
    return F.expr("string(sum(CAST(hash AS DECIMAL(28)))) AS checksum")


def _count_ids_by_split(fingerprints: DataFrame, key: str) -> DataFrame:
    """Count the distinct ``ids`` in the key column per ``split``, and how many are ``shared`` with another split."""
    per_id = (
        fingerprints.dropna(subset=[key]).select(key, "split").distinct().groupBy(key)
    )
    id_splits = per_id.agg(F.collect_list("split").alias("splits")).withColumn(
        "split", F.explode("splits")
    )
    return id_splits.groupBy("split").agg(
        F.count("*").alias("ids"), F.expr("count_if(size(splits) > 1) AS shared")
    )


def verify_splits(fingerprints: DataFrame, expected: DataFrame) -> DataFrame:
    """Reconcile the row fingerprints of each ``split`` with ``report_rows``, ``report_patients`` and ``report_sum``.

    A split ``is_intact`` if it matches the expected values and has no ``malformed_rows`` or ``shared_patients``.
    ``checksum_matches`` is null if there is no expected checksum. ``shared_admissions`` come from an admission recorded
    under two patients, so they indicate data leakage, not file corruption. Null ids are excluded from all id counts.
    """
    row_stats = fingerprints.groupBy("split").agg(
        F.count("*").alias("row_count"),
        F.count_if("malformed").alias("malformed_rows"),
        checksum(),
    )
    patients = _count_ids_by_split(fingerprints, "subject_id").toDF(
        "split", "patient_count", "shared_patients"
    )
    admissions = _count_ids_by_split(fingerprints, "hadm_id").selectExpr(
        "split", "shared AS shared_admissions"
    )
    joined = (
        expected.join(row_stats, "split", "left")
        .join(patients, "split", "left")
        .join(admissions, "split", "left")
    )
    return joined.fillna(0).selectExpr(
        *("split", "row_count", "report_rows", "patient_count", "report_patients"),
        *("malformed_rows", "shared_patients", "shared_admissions"),
        "coalesce(checksum, '0') = report_sum AS checksum_matches",
        """row_count = report_rows AND patient_count = report_patients AND malformed_rows + shared_patients = 0
            AND checksum_matches IS NOT FALSE AS is_intact""",
    )
