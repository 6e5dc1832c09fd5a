"""Declared raw schemas and vocabularies of the six source tables.

The raw layer keeps every value as received (dates stay text) so that the
audit can report bad values. Typed views are derived from it with lenient
parsing. Column descriptions feed the data dictionary.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()

# (column, type, description) per table, in stored column order.
TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType, str]]] = {
    "families": [
        ("family_id", S, "Family key"),
        ("region_code", S, "Region of residence code"),
        ("area_context", S, "Metropolitan, regional or remote area type"),
        ("socioeconomic_quintile", L, "Area socioeconomic quintile, 1 (low) to 5 (high)"),
        ("protective_context_score", D, "Protective family context score, 0 to 10"),
        ("family_created_at", S, "Date the family record was created, as received"),
        ("record_created_at", TS, "When the source system stored the row"),
    ],
    "parents": [
        ("parent_id", S, "Parent key"),
        ("family_id", S, "Family of the parent"),
        ("parent_role", S, "Role in the family: mother or father"),
        ("birth_year", L, "Parent's year of birth"),
        ("baseline_age_at_first_child", L, "Parent's age at the family's first birth"),
        ("country_context", S, "Country of birth context code"),
        ("parent_record_created_at", S, "Date the parent record was created, as received"),
        ("record_created_at", TS, "When the source system stored the row"),
    ],
    "children_births": [
        ("child_id", S, "Child key; re-sent records repeat it"),
        ("family_id", S, "Family of the child"),
        ("mother_id", S, "Parent key of the mother"),
        ("father_id", S, "Parent key of the father"),
        ("birth_date", S, "Date of birth, as received"),
        ("conception_date", S, "Estimated date of conception, as received"),
        ("birth_order", L, "Order of birth in the family, 1 = first born"),
        ("child_sex_recorded", S, "Recorded sex of the child"),
        ("gestational_age_weeks", L, "Completed weeks of gestation at birth"),
        ("birthweight_g", L, "Birthweight in grams"),
        ("multiple_birth", B, "Twin or higher-order birth"),
        ("early_support_contact", B, "Early support service contact before age two"),
        ("record_created_at", TS, "When the source system stored the row"),
    ],
    "parental_mh_events": [
        ("event_id", S, "Parental hospital event key; corrections repeat it"),
        ("parent_id", S, "Parent with the event"),
        ("event_date", S, "Date of the event, as received"),
        ("event_type", S, "Type of hospital event"),
        ("severity_group", S, "Severity group of the event"),
        ("record_created_at", TS, "When the source system stored the row"),
    ],
    "education_assessments": [
        ("assessment_id", S, "Assessment sitting key"),
        ("child_id", S, "Child assessed"),
        ("assessment_age_years", L, "Scheduled assessment age: 8, 10, 12 or 14"),
        ("assessment_domain", S, "Literacy or numeracy"),
        ("standardised_score", D, "Standardised score; null when not sat"),
        ("assessment_date", S, "Date of the sitting, as received"),
        ("assessment_status", S, "Observed or missing"),
        ("record_created_at", TS, "When the source system stored the row"),
    ],
    "offspring_outcomes": [
        ("outcome_event_id", S, "Outcome record key"),
        ("child_id", S, "Child followed up"),
        ("outcome_type", S, "Type of outcome followed"),
        ("event_date", S, "Date of the first event, as received; null if none"),
        ("event_age_years", D, "Child's age at the first event"),
        ("event_observed", B, "Whether the event was observed during follow-up"),
        ("censor_age_years", D, "Age at the end of follow-up"),
        ("record_created_at", TS, "When the source system stored the row"),
    ],
}

SOURCE_TABLES: tuple[str, ...] = tuple(TABLE_COLUMNS)

# Text columns that hold a date.
DATE_COLUMNS = {"family_created_at", "parent_record_created_at", "birth_date", "conception_date", "event_date",
                "assessment_date"}

AUTHORED_FILES_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("file_id", L, "File key"),
    ("file_path", S, "Relative path of the file"),
    ("content", S, "Whole text of the file"),
    ("updated_at", TS, "Time of the last change"),
]


def raw_schema(table: str) -> T.StructType:
    """Declared raw schema of a source table."""
    cols = AUTHORED_FILES_COLUMNS if table == "authored_files" else TABLE_COLUMNS[table]
    return T.StructType([T.StructField(name, dtype, True) for name, dtype, _ in cols])


# Primary key (first column) and the sort order each table is written in.
TABLE_SORT_KEYS: dict[str, list[str]] = {
    "families": ["family_id"],
    "parents": ["family_id", "parent_role", "parent_id"],
    "children_births": ["family_id", "birth_order", "child_id"],
    "parental_mh_events": ["parent_id", "event_date", "event_id"],
    "education_assessments": ["child_id", "assessment_age_years", "assessment_domain", "assessment_id"],
    "offspring_outcomes": ["child_id", "outcome_type", "outcome_event_id"],
}

# Closed vocabularies of the source tables.
REGION_CODES = ("REGION_A", "REGION_B", "REGION_C")
AREA_CONTEXTS = ("metropolitan", "regional", "remote")
PARENT_ROLES = ("mother", "father")
COUNTRY_CONTEXTS = ("CONTEXT_A", "CONTEXT_B", "CONTEXT_C")
CHILD_SEXES = ("female", "male", "other_or_not_recorded")
EVENT_TYPES = ("psychiatric_hospitalisation",)
SEVERITY_GROUPS = ("severe",)
ASSESSMENT_AGES = (8, 10, 12, 14)
ASSESSMENT_DOMAINS = ("literacy", "numeracy")
ASSESSMENT_STATUSES = ("observed", "missing")
OUTCOME_TYPES = ("self_harm_related_hospital_presentation", "other_mental_health_presentation")
SELF_HARM_OUTCOME = "self_harm_related_hospital_presentation"

# Identifier formats: a prefix and ten ASCII digits.
ID_DIGITS = 10
ID_PATTERNS: dict[str, str] = {
    "family_id": r"FAM-[0-9]{10}",
    "mother_id": r"M-[0-9]{10}",
    "father_id": r"P-[0-9]{10}",
    "parent_id": r"(M|P)-[0-9]{10}",
    "child_id": r"CH-[0-9]{10}",
    "event_id": r"PMH-[0-9]{10}",
    "assessment_id": r"EDU-[0-9]{10}",
    "outcome_event_id": r"OUT-[0-9]{10}",
}
