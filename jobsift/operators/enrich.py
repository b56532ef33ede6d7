"""Build the wide master table: postings with company fields and rolled-up
skill, industry and speciality names.

Shape of the plan: every many-valued attribute is aggregated to its own
grain first (one row per job, one row per company), so the postings table
is joined exactly twice -- once on ``job_id`` to a job-grain table and once
on ``company_id`` to a company-grain table -- and never fans out.  The
fixed lookups (skills, industries) are broadcast behind a row-count check.
Hot keys (a staffing company holding many postings, null company ids) are
left to adaptive skew-join splitting of the postings side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import lower_joined
from jobsift.operators.joins import sized_broadcast

# Lookup tables are small, fixed vocabularies; broadcast only up to this size.
LOOKUP_BROADCAST_MAX_ROWS = 1_000_000

NAME_SEPARATOR = "; "

COMPANY_RENAMES = {
    "name": "company_name_from_company_file",
    "description": "company_description",
    "city": "company_city",
    "state": "company_state",
    "country": "company_country",
}

# Text fields of the combined lower-case text, in order.
COMBINED_TEXT_FIELDS = (
    "title",
    "description",
    "skills_desc",
    "job_skill_names",
    "job_industry_names",
    "company_description",
    "company_industry_names",
    "company_specialities",
)


def rollup_names(df: DataFrame, key: str, value: str, alias: str, sep: str = NAME_SEPARATOR) -> DataFrame:
    """One row per non-null ``key``: its distinct non-null ``value``s sorted by
    code point and joined by ``sep``.

    A key whose values are all null gets ''.  ``collect_set`` aggregates
    partially on the map side, so a hot key only ships its distinct values.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.array_join(F.array_sort(F.collect_set(value)), sep).alias(alias))
    )


def resolve_names(bridge: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Attach lookup names to a bridge table; unmatched and null codes survive
    with a null name."""
    return bridge.join(sized_broadcast(lookup, LOOKUP_BROADCAST_MAX_ROWS), key, "left")


def job_attributes(job_skills: DataFrame, skills: DataFrame, job_industries: DataFrame, industries: DataFrame) -> DataFrame:
    """One row per job id with ``job_skill_names`` and ``job_industry_names``.

    A job present in only one bridge table has null for the other name list.
    """
    skill_names = rollup_names(
        resolve_names(job_skills.select("job_id", "skill_abr"), skills.select("skill_abr", "skill_name"), "skill_abr"),
        "job_id",
        "skill_name",
        "job_skill_names",
    )
    industry_names = rollup_names(
        resolve_names(
            job_industries.select("job_id", "industry_id"),
            industries.select("industry_id", "industry_name"),
            "industry_id",
        ),
        "job_id",
        "industry_name",
        "job_industry_names",
    )
    return skill_names.join(industry_names, "job_id", "full")


def company_attributes(companies: DataFrame, company_industries: DataFrame, company_specialities: DataFrame) -> DataFrame:
    """Company-grain table keyed by ``company_id``: the renamed company fields
    (one row per companies row, so a repeated id keeps both rows) and the
    rolled-up industry and speciality names.

    Roll-ups attach by id even when the companies table lacks that id, as a
    posting's company id reaches them directly.
    """
    fields = companies.where(F.col("company_id").isNotNull()).select(
        "company_id", *[F.col(src).alias(dst) for src, dst in COMPANY_RENAMES.items()]
    )
    industries = rollup_names(company_industries, "company_id", "industry", "company_industry_names")
    specialities = rollup_names(company_specialities, "company_id", "speciality", "company_specialities")
    return fields.join(industries, "company_id", "full").join(specialities, "company_id", "full")


def join_attributes(postings: DataFrame, jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Postings with their :func:`job_attributes` and :func:`company_attributes`,
    and the combined text."""
    # Names and company fields meet the narrow key pairs first, so the wide
    # postings are shuffled once, on a key that no company dominates.
    pairs = postings.select("job_id", "company_id").distinct()
    context = (
        pairs.join(companies, "company_id", "left")
        .join(jobs, "job_id", "left")
        .withColumnsRenamed({"job_id": "_job", "company_id": "_company"})
    )
    same = F.col("job_id").eqNullSafe(F.col("_job")) & F.col("company_id").eqNullSafe(F.col("_company"))
    joined = postings.join(context, same)
    columns = (
        postings.columns
        + list(COMPANY_RENAMES.values())
        + ["job_skill_names", "job_industry_names", "company_industry_names", "company_specialities"]
    )
    return joined.select(*columns, lower_joined(list(COMBINED_TEXT_FIELDS)).alias("combined_text_full"))


def build_master(
    postings: DataFrame,
    companies: DataFrame,
    company_industries: DataFrame,
    company_specialities: DataFrame,
    job_skills: DataFrame,
    skills: DataFrame,
    job_industries: DataFrame,
    industries: DataFrame,
) -> DataFrame:
    """One row per postings row and matching companies row; a posting with no
    company match appears once with null company fields.  Null keys match
    nothing.  Adds ``combined_text_full``: the eight text fields, nulls as '',
    joined by single spaces and lower-cased.
    """
    jobs = job_attributes(job_skills, skills, job_industries, industries)
    comps = company_attributes(companies, company_industries, company_specialities)
    return join_attributes(postings, jobs, comps)
