"""Default lexicons, thresholds and column definitions. Operators take these as parameters."""

from typing import NamedTuple

DISCHARGE_CATEGORY = "Discharge summary"
ABNORMAL_FLAG = "abnormal"
UNKNOWN = "UNKNOWN"
OTHER = "OTHER"

# Identifier columns, never used as features. row_id reflects load order.
ID_COLUMNS = ("row_id", "subject_id", "hadm_id")

# Ages are capped at this value for privacy.
AGE_CAP = 89

# Age brackets for the demographic reports, mapping each label to its minimum age.
AGE_BRACKETS = {
    "0-17": 0,
    "18-35": 18,
    "36-50": 36,
    "51-65": 51,
    "66-80": 66,
    "over 80": 81,
}

STUDY_EXTRACT_ADMISSIONS = 5_000
LABS_IN_SUMMARY = 10
CODES_IN_SUMMARY = 5
MIN_NOTE_CHARS = 50
LONG_NOTE_TOKENS = 512

SPLITS = ("train", "val", "test")
SEED = 42

# Clinical terms counted in each note, keyed by the feature column that holds their total.
KEYWORD_LEXICONS = {
    "kw_chronic_disease": (
        "diabetes",
        "hypertension",
        "ckd",
        "chf",
        "cad",
        "copd",
        "asthma",
        "cirrhosis",
        "hepatitis",
        "hiv",
        "stroke",
        "afib",
        "atrial fibrillation",
        "hyperlipidemia",
        "hld",
        "hypothyroidism",
        "hyperthyroidism",
        "dementia",
        "alzheimer",
        "parkinson",
    ),
    "kw_symptoms": (
        "fever",
        "chills",
        "nausea",
        "vomiting",
        "diarrhea",
        "dyspnea",
        "sob",
        "cough",
        "chest pain",
        "fatigue",
        "dizziness",
        "syncope",
        "edema",
        "pain",
        "headache",
        "rash",
    ),
    "kw_medications": (
        "insulin",
        "metformin",
        "lisinopril",
        "losartan",
        "amlodipine",
        "metoprolol",
        "atorvastatin",
        "simvastatin",
        "warfarin",
        "heparin",
        "aspirin",
        "pantoprazole",
        "omeprazole",
        "gabapentin",
        "oxycodone",
        "duloxetine",
        "citalopram",
        "midodrine",
        "furosemide",
        "spironolactone",
        "lactulose",
        "thiamine",
        "folic acid",
        "acetaminophen",
        "naproxen",
    ),
}

# Common drug name suffixes.
DRUG_SUFFIXES = (
    "pril",
    "sartan",
    "olol",
    "dipine",
    "statin",
    "azole",
    "tidine",
    "caine",
    "cycline",
    "cillin",
    "mycin",
    "sone",
)

# Words that negate a finding.
NEGATION_CUES = ("no", "denies", "without", "not", "none")

# Words that signal urgency.
URGENCY_CUES = ("urgent", "emergent", "stat", "critical", "acute", "severe")

# Each flag is set if one of its keywords appears anywhere in a note.
SECTION_CUES = {
    "has_allergies_section": ("allergy", "allergies"),
    "has_medications_section": ("medication", "medications"),
    "has_brief_hospital_course": ("brief hospital course",),
}

# Headings of the key sections of a discharge summary.
SECTION_HEADINGS = (
    "allergies",
    "chief complaint",
    "history of present illness",
    "past medical history",
    "medications on admission",
    "physical exam",
    "brief hospital course",
    "discharge medications",
    "discharge diagnosis",
)


class OneHot(NamedTuple):
    """One-hot encoding spec: a ``<prefix>_<value>`` indicator for the ``top`` most frequent values of ``column``."""

    column: str
    top: int
    prefix: str


# Demographic columns that are one-hot encoded in the feature table.
ONE_HOT_COLUMNS = (
    OneHot("gender", 2, "gender"),
    OneHot("ethnicity", 6, "eth"),
    OneHot("insurance", 5, "ins"),
    OneHot("admission_type", 4, "adm"),
    OneHot("language", 4, "lang"),
)
INDICATOR_PREFIXES = tuple(f"{spec.prefix}_" for spec in ONE_HOT_COLUMNS)
ADMISSION_TYPE_PREFIX = "adm_"


class Bounds(NamedTuple):
    """The valid range of a column. Each bound is inclusive unless marked open."""

    low: float
    high: float
    low_open: bool = False
    high_open: bool = False


# Plausible value ranges for the features.
FEATURE_BOUNDS = {
    "text_chars": Bounds(1, 2_000_000),
    "text_tokens": Bounds(1, 300_000),
    "sentences": Bounds(0, 100_000),
    "chars_per_token": Bounds(0.5, 20),
    "abnormal_lab_ratio": Bounds(0, 1),
    "diagnosis_unique_count": Bounds(0, 10_000),
    "comorbidity_score": Bounds(0, 10_000),
}

# Required columns: a feature table is unusable without them.
CRITICAL_FEATURE_COLUMNS = (
    "subject_id",
    "hadm_id",
    *KEYWORD_LEXICONS,
    "kw_med_suffix_hits",
    *FEATURE_BOUNDS,
)
