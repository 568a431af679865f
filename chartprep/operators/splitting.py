"""Divide rows into train, val and test by patient, so that no patient leaks across splits.

A seeded hash of the patient id stands in for a shuffle. It depends on nothing else, so a split is the same on every
run, under any row order and after any lost executor. The numbers of patients meet the ratios exactly.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.errors import DuplicateKeyError, require_columns
from chartprep.functions.demographics import fill_unknown
from chartprep.functions.names import named, quoted
from chartprep.operators.encoding import decode
from chartprep.operators.joins import join_lookup, find_duplicate_keys
from chartprep.operators.linking import find_linked_patient_groups
from chartprep.operators.ordering import first_per_key, with_positions
from chartprep.presets import ADMISSION_TYPE_PREFIX, ONE_HOT_COLUMNS, SEED, SPLITS
from chartprep.sources.scratch import materialize
from chartprep.sources.tables import create_small_dataframe

# The leading bits of the hash cut the shuffled patients into 4,096 blocks of about equal size.
_BLOCK_BITS = 12


@dataclass(frozen=True)
class SplitRatios:
    """The shares of patients in each split."""

    train: float = 0.70
    val: float = 0.15
    test: float = 0.15

    def __post_init__(self):
        shares = (self.train, self.val, self.test)
        if not (min(shares) >= 0 and abs(sum(shares) - 1) < 1e-6):
            raise ValueError(f"ratios must be non-negative and sum to 1, got {shares}")


DEFAULT_RATIOS = SplitRatios()


def _seeded_hash(seed: int, key: str = "subject_id") -> Column:
    return F.xxhash64(F.lit(str(seed)), F.col(key).cast("string"))


def _get_patient_ids(rows: DataFrame) -> DataFrame:
    return rows.select("subject_id").dropna().distinct()


def _locate_block(position: int, block_sizes: dict[int, int]) -> tuple[int, int] | None:
    """The block that holds a position counted from 0, and the place in it counted from 1; None past the end."""
    for block, size in sorted(block_sizes.items()):
        if position < size:
            return block, position + 1
        position -= size
    return None


def build_split_expr(
    rows: DataFrame, ratios: SplitRatios = DEFAULT_RATIOS, seed: int = SEED
) -> Column:
    """An expression that gives the split of any ``subject_id`` in ``rows``. Test takes what rounding down leaves.

    Runs two jobs on the id column, to find the patients at which val and test begin in the shuffled order. A row then
    needs only its own id, so the table itself is neither joined nor shuffled.
    """
    drawn = (
        _get_patient_ids(rows)
        .withColumn("draw", _seeded_hash(seed))
        .withColumn("block", F.shiftright("draw", 64 - _BLOCK_BITS))
    )
    block_sizes = dict(drawn.groupBy("block").count().collect())
    patients = sum(block_sizes.values())
    val_start = math.floor(patients * ratios.train)
    test_start = val_start + math.floor(patients * ratios.val)
    cuts = [
        _locate_block(val_start, block_sizes),
        _locate_block(test_start, block_sizes),
    ]

    at_cuts = (
        drawn.filter(F.col("block").isin([cut[0] for cut in cuts if cut]))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("block").orderBy("draw", "subject_id")
            ),
        )
        .filter(F.col("place").isin([cut[1] for cut in cuts if cut]))
    )
    patient_at = {(row.block, row.place): row for row in at_cuts.collect()}

    def before(cut: tuple[int, int] | None) -> Column:
        if cut is None:
            return F.lit(True)
        draw, first = _seeded_hash(seed), patient_at[cut]
        return (draw < first.draw) | (
            (draw == first.draw) & (F.col("subject_id") < first.subject_id)
        )

    return (
        F.when(before(cuts[0]), "train").when(before(cuts[1]), "val").otherwise("test")
    )


def split_by_patient(
    rows: DataFrame,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
    keep_rejected: bool = False,
) -> DataFrame:
    """The rows that name a patient, with the ``split`` that ``split_rule`` gives them.

    With ``keep_rejected``, here and in the other ways to split, the remaining rows stay too, with a null split.
    """
    is_known = F.isnotnull("subject_id")
    assigned = rows.withColumn(
        "split", F.when(is_known, build_split_expr(rows, ratios, seed))
    )
    return assigned if keep_rejected else assigned.filter(is_known)


def get_most_frequent_label(rows: DataFrame, label: Column, order: Column) -> DataFrame:
    """Each patient's most frequent ``label``, with its ``label_rows`` and ``all_rows``. Null counts as ``UNKNOWN``.

    A tie goes to the label with the least ``order``.
    """
    per_label = rows.groupBy("subject_id", fill_unknown(label).alias("label")).agg(
        F.count("*").alias("label_rows"), F.min(order).alias("first_seen")
    )
    with_total = per_label.withColumn(
        "all_rows", F.sum("label_rows").over(Window.partitionBy("subject_id"))
    )
    return first_per_key(
        with_total, "subject_id", [F.desc("label_rows"), "first_seen", "label"]
    ).drop("first_seen")


def resolve_label_column(features: DataFrame, column: str) -> Column | None:
    """A row's value in the column or, if one-hot encoding has replaced that, the name of its indicator; else None."""
    if column in features.columns:
        return named(column).cast("string")
    prefix = next(
        (f"{spec.prefix}_" for spec in ONE_HOT_COLUMNS if spec.column == column), None
    )
    if prefix and any(name.startswith(prefix) for name in features.columns):
        return decode(features, prefix)
    return None


def assign_stratified_splits(
    strata: DataFrame, ratios: SplitRatios = DEFAULT_RATIOS, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` to one row per patient and its ``stratum``. Train takes what rounding down leaves. Runs a job.

    Patients are lined up stratum by stratum, shuffled within each. Val takes evenly spaced places along the line, and
    test evenly spaced places among the rest. So the totals are exact, and each stratum is within two patients of its
    fair share of each split.
    """
    lined_up = with_positions(strata, ["stratum", _seeded_hash(seed), "subject_id"])

    def taken(places: str, quota: str, out_of: str) -> str:
        return f"(CAST({places} AS DECIMAL(19)) * {quota}) DIV ({out_of})"

    val_before, val_through = (
        taken(places, "val_quota", "total") for places in ("position", "position + 1")
    )
    test_before, test_through = (
        taken(f"{places} - {val_before}", "test_quota", "total - val_quota")
        for places in ("position", "position + 1")
    )
    return lined_up.withColumns(
        {
            "val_quota": F.floor(F.col("total") * ratios.val),
            "test_quota": F.floor(F.col("total") * ratios.test),
        }
    ).selectExpr(
        *strata.columns,
        f"""CASE WHEN {val_through} > {val_before} THEN 'val' WHEN {test_through} > {test_before} THEN 'test'
            ELSE 'train' END AS split""",
    )


def split_stratified(
    rows: DataFrame,
    label: Column,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
    keep_rejected: bool = False,
) -> DataFrame:
    """The rows that name a patient, with a ``split`` that balances ``stratum``, each patient's main ``label``."""
    known = rows.filter("subject_id IS NOT NULL")
    arrival = next(
        name for name in ("row_id", "hadm_id", "subject_id") if name in rows.columns
    )
    strata = get_most_frequent_label(known, label, F.col(arrival)).selectExpr(
        "subject_id", "label AS stratum"
    )
    assignment = assign_stratified_splits(strata, ratios, seed)
    return with_split(
        rows.drop("stratum", "split"), assignment, "left" if keep_rejected else "inner"
    )


def split_linked(
    rows: DataFrame,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
    keep_rejected: bool = False,
) -> DataFrame:
    """The rows that name a patient, with a ``split`` that is the same for all patients whom shared admissions link.

    Adds each patient's ``group_id`` and ``group_size``. The groups are shuffled and lined up, and each goes where its
    first patient falls, so a split misses its share by less than the largest group. Runs jobs to find the groups.
    """
    members = materialize(find_linked_patient_groups(rows))
    groups = members.filter("subject_id = group_id").drop("subject_id")
    lined_up = with_positions(
        groups, [_seeded_hash(seed, "group_id"), "group_id"], weight="group_size"
    )
    val_start = F.floor(F.col("total") * ratios.train)
    test_start = val_start + F.floor(F.col("total") * ratios.val)
    place = (
        F.when(F.col("position") < val_start, "train")
        .when(F.col("position") < test_start, "val")
        .otherwise("test")
    )
    assignment = materialize(
        join_lookup(
            members, lined_up.select("group_id", place.alias("split")), "group_id"
        )
    )
    return with_split(
        rows.drop("group_id", "group_size", "split"),
        assignment,
        "left" if keep_rejected else "inner",
    )


def validate_assignment(assignment: DataFrame) -> DataFrame:
    """Each ``subject_id`` once, with its ``split``. Runs jobs, and fails if a patient is in two splits.

    Repeated rows count once, so any table of split rows will do. Rows that lack either value are ignored.
    """
    require_columns(assignment, ["subject_id", "split"], "the assignment")
    pairs = materialize(assignment.select("subject_id", "split").dropna().distinct())
    if torn := find_duplicate_keys(pairs, ["subject_id"]).first():
        raise DuplicateKeyError(
            f"the assignment puts subject_id={torn.subject_id} in {torn['count']} splits"
        )
    return pairs


def with_split(rows: DataFrame, assignment: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of a per-patient assignment. With ``how="left"``, rows of unassigned patients are kept."""
    added = [name for name in assignment.columns if name != "subject_id"]
    return rows.join(assignment, "subject_id", how).selectExpr(
        *map(quoted, [*rows.columns, *added])
    )


def assign_new_patients(
    assignment: DataFrame,
    rows: DataFrame,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
) -> DataFrame:
    """A ``split`` for each patient in ``rows`` whom the assignment lacks. The ratios hold among these patients."""
    return split_by_patient(
        _get_patient_ids(rows).join(assignment, "subject_id", "left_anti"), ratios, seed
    )


def build_split_report(
    rows: DataFrame,
    assignment: DataFrame | None = None,
    prefix: str = ADMISSION_TYPE_PREFIX,
) -> DataFrame:
    """Rows, patients and the means of the ``prefix`` indicators to four places, for each split and for ``all``.

    Splits come from the ``assignment`` or, without one, from the rows' own ``split`` column.
    """
    indicators = dict(
        enumerate(quoted(name) for name in rows.columns if name.startswith(prefix))
    )
    per_patient = rows.groupBy(
        ["subject_id", "split"] if assignment is None else "subject_id"
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.expr(f"{total}({name}) AS {total}_{i}")
            for i, name in indicators.items()
            for total in ("sum", "count")
        ],
    )
    # Dividing decimals keeps an exact half exact, so that it goes to the even digit.
    means = [
        F.expr(
            f"double(bround(try_divide(try_cast(sum(sum_{i}) AS DECIMAL(24, 6)), sum(count_{i})), 4)) AS {name}"
        )
        for i, name in indicators.items()
    ]
    measured = (
        (per_patient if assignment is None else with_split(per_patient, assignment))
        .filter(F.col("split").isin(*SPLITS))
        .withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("split")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("subject_id").alias("patient_count"),
            *means,
        )
    )
    names = create_small_dataframe(
        rows.sparkSession, [(name,) for name in (*SPLITS, "all")], "split STRING"
    )
    return names.join(measured, "split", "left").fillna(
        {"row_count": 0, "patient_count": 0}
    )


def count_labels_by_split(rows: DataFrame, label: str = "admission_type") -> DataFrame:
    """The ``row_count`` of each non-null label in each split."""
    return (
        rows.dropna(subset=[label])
        .groupBy("split", label)
        .agg(F.count("*").alias("row_count"))
    )


def detect_leakage(rows: DataFrame, assignment: DataFrame) -> DataFrame:
    """For each admission on several rows: its patients, the ``splits`` that they reach and whether it ``leaks``."""
    per_patient = (
        rows.filter("hadm_id IS NOT NULL")
        .groupBy("hadm_id", "subject_id")
        .agg(F.count("*").alias("n"))
    )
    return (
        with_split(per_patient, assignment, "left")
        .groupBy("hadm_id")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("count(subject_id) AS patient_count"),
            F.expr("sum(if(split IS NULL, n, 0)) AS unassigned_rows"),
            F.expr("sort_array(collect_set(split)) AS splits"),
        )
        .filter("row_count > 1")
        .withColumn("leaks", F.expr("size(splits) > 1"))
    )
