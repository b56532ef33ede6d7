"""Declared schemas of the raw input tables.

Reading with a declared schema keeps types stable across files and lets a
missing or renamed column fail at planning time instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "TIMESTAMP": TimestampType(),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

POSTINGS = columns(
    "job_id BIGINT, company_id BIGINT, company_name STRING, title STRING, "
    "description STRING, skills_desc STRING, location STRING, "
    "formatted_experience_level STRING, min_salary DOUBLE, med_salary DOUBLE, "
    "max_salary DOUBLE, pay_period STRING, normalized_salary DOUBLE, "
    "remote_allowed DOUBLE, original_listed_time DOUBLE, listed_time DOUBLE, "
    "job_posting_url STRING"
)

COMPANIES = columns(
    "company_id BIGINT, name STRING, description STRING, company_size INT, "
    "state STRING, country STRING, city STRING, zip_code STRING, url STRING"
)

COMPANY_INDUSTRIES = columns("company_id BIGINT, industry STRING")
COMPANY_SPECIALITIES = columns("company_id BIGINT, speciality STRING")
JOB_SKILLS = columns("job_id BIGINT, skill_abr STRING")
SKILLS = columns("skill_abr STRING, skill_name STRING")
JOB_INDUSTRIES = columns("job_id BIGINT, industry_id BIGINT")
INDUSTRIES = columns("industry_id BIGINT, industry_name STRING")

LABELED_BATCHES = columns(
    "source_batch_file STRING, row_in_file INT, job_id BIGINT, agent_row_id BIGINT, "
    "ai_manual_label STRING, ai_role STRING, ai_confidence DOUBLE, labeled_at TIMESTAMP"
)

AGENT_REVIEWS = columns(
    "job_id BIGINT, title_for_agent STRING, description_for_agent STRING, "
    "company_name STRING, job_industry_names STRING, agent_loop_final_label STRING, "
    "agent_loop_final_intensity STRING, agent_loop_final_role STRING, "
    "qc_decision_reason STRING, agent_loop_confidence STRING, "
    "agent_loop_needs_human_review STRING, reviewed_at TIMESTAMP"
)

SCORING_REQUESTS = columns(
    "request_id BIGINT, sent_at TIMESTAMP, received_at TIMESTAMP, title STRING, "
    "description STRING"
)

BATCH_FILES = columns("file_name STRING, content STRING")

# Columns taken from the records of delivered batch files.
BATCH_FILE_RECORDS = columns(
    "job_id BIGINT, agent_row_id BIGINT, title STRING, ai_manual_label STRING, ai_role STRING, "
    "ai_reason STRING, ai_confidence DOUBLE"
)

RAW_TABLES: dict[str, StructType] = {
    "postings": POSTINGS,
    "companies": COMPANIES,
    "company_industries": COMPANY_INDUSTRIES,
    "company_specialities": COMPANY_SPECIALITIES,
    "job_skills": JOB_SKILLS,
    "skills": SKILLS,
    "job_industries": JOB_INDUSTRIES,
    "industries": INDUSTRIES,
    "labeled_batches": LABELED_BATCHES,
    "agent_reviews": AGENT_REVIEWS,
    "scoring_requests": SCORING_REQUESTS,
    "batch_files": BATCH_FILES,
}

# The eight raw tables the master table is built from.
MASTER_INPUTS = (
    "postings",
    "companies",
    "company_industries",
    "company_specialities",
    "job_skills",
    "skills",
    "job_industries",
    "industries",
)
