"""Small edge-case tables with nulls, ties, duplicates and malformed text. All records and notes are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartprep.queries.shared_sql import FEATURES, INDICATORS

TEXT_FRAGMENTS = (
    " ",
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\0",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
    "\u200b",
    ".",
    "!?",
    ",",
    "-",
    "_",
    ":",
    '"',
    "\\",
    "$1",
    "[**",
    "**]",
    "]",
    "*",
    "[**Name 1**]",
    "é",
    "\u0301",
    "²",
    "\U0001d400",
    "\U0001f912",
    "2.5",
    "no",
    "no",
    "not",
    "None",
    "denies",
    "pain",
    "Chest pain",
    "folic acid",
    "CHF",
    "insulin",
    "April",
    "statin",
    "urgent",
    "stat",
    "allergy",
    "medications",
    "Pt",
    "ivf",
    "nv",
    "usd",
    "x-ray",
    "b.i.d",
    "\nAllergies:",
    "\n \tCHIEF complaint:",
    "\nBrief Hospital Course:",
    "\nphysical  exam:",
    "Discharge Diagnosis:",
)
NUMERIC_STRINGS = (
    None,
    "",
    "0",
    "3",
    "12.0",
    " 45 ",
    "35.9",
    "1e2",
    "+7",
    "-1",
    "70",
    "85",
    "300",
    ">89",
    "NA",
    "1,204",
    ".5",
)
CATEGORIES = (
    None,
    "",
    "A",
    "A",
    "a",
    "A ",
    "B",
    "B",
    "OTHER",
    "UNKNOWN",
    "N.A.",
    "x/y, z",
    "É",
    "`q`",
    "C",
    "D",
)
BIRTH_DATES = (
    None,
    *[datetime(year, 12, 31) for year in (1820, 2035, 2060, 2090, 2123)],
)
TIMESTAMPS = (
    None,
    *[
        datetime(year, month, 1, 0, 0, 0, month - 1)
        for year in (2122, 2123, 2124)
        for month in (1, 7)
    ],
)

_ROW_COUNTS = {
    "patients": 24,
    "admissions": 50,
    "noteevents": 240,
    "labevents": 900,
    "d_labitems": 18,
    "diagnoses_icd": 300,
    "cohort_extract": 150,
    "feature_extract": 400,
    "frozen_splits": 20,
}
_TERMS = (
    "pain",
    "pain",
    "chest pain",
    "no no",
    "no",
    "x-ray",
    "b.i.d",
    "April",
    "",
    " ",
    "-",
    "*",
    "absent",
    "é",
)
_ABBREVIATIONS = {
    "pt": "patient",
    "ivf": "iv  fluids",
    "iv": "intravenous",
    "nv": "n\\v",
    "usd": "$",
    "-": "to",
    "CHF": "x",
}


def random_text(rng: random.Random, max_fragments: int = 60) -> str:
    """Generate random text. About half the results are pure ASCII, to exercise ASCII-only code paths."""
    fragments = rng.choice([TEXT_FRAGMENTS, list(filter(str.isascii, TEXT_FRAGMENTS))])
    return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))


def random_texts(count: int, seed: int = 0) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", *[random_text(rng) for _ in range(count)]]


def _random_value(rng: random.Random, table: str, field: pa.Field):
    name = field.name
    if name in ("subject_id", "hadm_id", "itemid"):
        key = rng.choice(
            [
                1,
                rng.randrange({"subject_id": 28, "hadm_id": 55, "itemid": 20}[name]),
                rng.randrange(55),
            ]
        )
        return (
            key
            if table in ("admissions", "diagnoses_icd") or rng.random() < 0.9
            else None
        )
    if name in ("text", "cleaned_text"):
        return rng.choice(
            [
                None,
                "",
                "same length 1",
                "same length 2",
                *[random_text(rng, 90) for _ in range(8)],
            ]
        )
    if pa.types.is_timestamp(field.type):
        return rng.choice(BIRTH_DATES if name == "dob" else TIMESTAMPS)
    if table == "feature_extract" and name in FEATURES and rng.random() < 0.97:
        if name in (*INDICATORS, "abnormal_lab_ratio"):
            return rng.randint(0, 1)
        return rng.randint(1, 2000 if name == "text_chars" else 20)
    if not pa.types.is_string(field.type):
        return rng.choice(
            [
                None,
                -1,
                0,
                1,
                2,
                3,
                float("nan") if pa.types.is_floating(field.type) else 100,
            ]
        )
    choices = {
        "category": ["Discharge summary"] * 6
        + ["discharge summary", "Nursing", "", None],
        "split": ["train", "train", "train", "val", "test", "later study"],
        "flag": [None, "abnormal", "abnormal", "ABNORMAL", "abnormal "],
        "gender": [None, "", "F", "F", "M", "M", "f"],
        "top_diagnoses": [None, "", "401, 250,,401 ", "\xa0v1,V1,\t"],
    }
    return rng.choice(
        choices.get(
            name, NUMERIC_STRINGS if name in (*FEATURES, "value") else CATEGORIES
        )
    )


def _corrections(rng: random.Random, table: str, schema: pa.Schema) -> list[dict]:
    rows = []
    for revision in range(20):
        revision_fields = {
            "revision": revision,
            schema.names[1]: _random_value(rng, table, schema[1]),
        }
        for _ in range(rng.randint(1, 7) if table == "diagnosis_corrections" else 1):
            values = {field.name: _random_value(rng, table, field) for field in schema}
            rows.append(
                values
                | revision_fields
                | {"withdrawn": rng.choice([None, None, False, True])}
            )
    return rng.sample(rows, len(rows))


def write_edge_case_tables(schema_dir: str, output_dir: Path, seed: int = 0) -> None:
    """Write one Parquet file per table, using the schema of the matching table in ``schema_dir``."""
    rng = random.Random(seed)
    tables = {
        "term_lexicon": [
            {"term": term, "family": rng.choice("ab")} for term in _TERMS * 2
        ],
        "abbreviations": [
            {"abbreviation": short, "expansion": long}
            for short, long in _ABBREVIATIONS.items()
        ],
    }
    for table, count in _ROW_COUNTS.items():
        schema = pq.read_schema(f"{schema_dir}/{table}.parquet")
        rows = [
            {field.name: _random_value(rng, table, field) for field in schema}
            for _ in range(count)
        ]
        rows += [dict(row) for row in rows[:3]]
        if table not in ("labevents", "diagnoses_icd"):
            rows = [{**row, schema.names[0]: key} for key, row in enumerate(rows)]
        tables[table] = rng.sample(rows, len(rows))

    subject_by_admission = {
        admission["hadm_id"]: admission["subject_id"]
        for admission in tables["admissions"]
    }
    for note in tables["noteevents"]:
        if rng.random() < 0.8:
            note["subject_id"] = subject_by_admission.get(note["hadm_id"])
    tables["noteevents"][0] |= {
        "category": "Discharge summary",
        "text": "".join(TEXT_FRAGMENTS) * 50,
    }
    # Raise symptom counts for emergency admissions so that a model has a signal to learn.
    for record in tables["feature_extract"]:
        if record["adm_emergency"] == 1 and record["kw_symptoms"]:
            record["kw_symptoms"] += 8
    for table in (
        "patient_corrections",
        "admission_corrections",
        "diagnosis_corrections",
    ):
        tables[table] = _corrections(
            rng, table, pq.read_schema(f"{schema_dir}/{table}.parquet")
        )
    for table, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
