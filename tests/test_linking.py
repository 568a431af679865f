import random

import pytest

from chartprep.operators import linking
from tests.helpers import collect_sorted_rows

PAIRS_SCHEMA = "subject_id BIGINT, hadm_id BIGINT"


def reference_patient_groups(pairs):
    groups = {patient: {patient} for patient, _ in pairs if patient is not None}
    for stay in {stay for _, stay in pairs} - {None}:
        merged = set().union(
            *[
                groups[patient]
                for patient, other_stay in pairs
                if other_stay == stay and patient is not None
            ]
        )
        groups |= dict.fromkeys(merged, merged)
    return sorted(
        (patient, min(group), len(group)) for patient, group in groups.items()
    )


@pytest.mark.parametrize("count", [0, 250])
def test_patient_groups_match_reference_with_nulls_and_duplicates(table, count):
    rng = random.Random(count)
    pairs = [
        (rng.choice([None, *range(-5, 200)]), rng.choice([None] * 9 + [*range(200)]))
        for _ in range(count)
    ] * 2
    assert collect_sorted_rows(
        linking.find_linked_patient_groups(table(PAIRS_SCHEMA, *pairs))
    ) == reference_patient_groups(pairs)


def test_long_chain_and_hot_admission_key_converge_in_few_iterations(
    table, monkeypatch
):
    convergence_checks, is_flat = [], linking._is_flat
    monkeypatch.setattr(
        linking,
        "_is_flat",
        lambda edges: convergence_checks.append(edges) or is_flat(edges),
    )
    chain = [(patient + offset, patient) for patient in range(200) for offset in (0, 1)]
    pairs = chain + [(patient, -1) for patient in range(1000, 1300)]
    assert collect_sorted_rows(
        linking.find_linked_patient_groups(table(PAIRS_SCHEMA, *pairs))
    ) == reference_patient_groups(pairs)
    assert len(convergence_checks) <= 10
