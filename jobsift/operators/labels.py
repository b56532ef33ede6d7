"""Label curation: merging labeled batches, auditing repeats, standardising
and correcting agent labels, and deriving the AI-integration level.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.functions.text import as_text, has_any, padded, strip_ws
from jobsift.operators.audit import distinct_with_null

LABEL_ALIASES = ("agent_loop_final_label", "agent_qc_final_label", "final_label", "qc_final_label")
INTENSITY_ALIASES = (
    "agent_loop_final_intensity", "agent_qc_final_intensity", "final_intensity", "qc_final_intensity",
)
ROLE_ALIASES = ("agent_loop_final_role", "agent_qc_final_role", "final_role", "qc_final_role")
REASON_ALIASES = (
    "qc_decision_reason", "agent_qc_notes", "agent_loop_notes", "qc_notes", "agent_qc_final_notes",
)

PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
BUSINESS_NOTE = "Rule correction: business, admin or operations title without strong Core evidence."
EXCLUDE_NOTE = "Rule correction: patient-care, service or technician title without strong Core evidence."


def keep_last(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per distinct ``key`` (null is one key): the row that comes last
    in ``order``.

    Planned as a hash aggregate of ``max_by`` over a struct of all columns,
    so each map task keeps only its latest row per key before the shuffle:
    a hot key (or the null key) costs one row per partition, not one task.
    Rows equal in the order keys must be copies.
    """
    cols = df.columns
    packed = df.select(F.col(key).alias("_key"), F.struct(*cols).alias("_row"), F.struct(*order).alias("_ord"))
    return packed.groupBy("_key").agg(F.max_by("_row", "_ord").alias("_row")).select("_row.*")


def merge_batches(batches: DataFrame, key: str = "job_id") -> DataFrame:
    """Keep the last label per posting: files ordered by name as text
    ('batch_10.csv' before 'batch_2.csv'), rows by position in the file."""
    return keep_last(batches, key, ["source_batch_file", "row_in_file"])


def duplicate_audit(batches: DataFrame) -> DataFrame:
    """One row: all rows, surplus rows per job id and per agent row id (null
    as one value), and the row count after keeping the last label per job."""
    audit = batches.agg(
        F.count(F.lit(1)).alias("rows_before"),
        distinct_with_null("job_id").alias("_jobs"),
        distinct_with_null("agent_row_id").alias("_agent_rows"),
    )
    return audit.select(
        "rows_before",
        (F.col("rows_before") - F.col("_jobs")).alias("surplus_job_id_rows"),
        (F.col("rows_before") - F.col("_agent_rows")).alias("surplus_agent_row_id_rows"),
        F.col("_jobs").alias("rows_after"),
    )


def pick_column(df: DataFrame, aliases: Sequence[str]) -> str | None:
    """The first alias that names a column of ``df``."""
    return next((a for a in aliases if a in df.columns), None)


@dataclass(frozen=True)
class QcRules:
    """Term lists of the Core label correction."""

    evidence: tuple[str, ...] = lx.STRONG_CORE_TERMS
    business_title: tuple[str, ...] = lx.BUSINESS_TITLE_TERMS
    exclude_title: tuple[str, ...] = lx.EXCLUDE_ROLE_TITLE_TERMS
    core_label: str = "Core"
    business_label: str = "Company-context only"
    exclude_label: str = "Exclude"


def standardize_labels(
    df: DataFrame,
    label_aliases: Sequence[str] = LABEL_ALIASES,
    intensity_aliases: Sequence[str] = INTENSITY_ALIASES,
    role_aliases: Sequence[str] = ROLE_ALIASES,
    reason_aliases: Sequence[str] = REASON_ALIASES,
) -> DataFrame:
    """Resolve the label, intensity, role and reason columns from alias lists
    (the first present alias wins, decided once per table), fill nulls with
    '' and seed the four clean columns.  The source columns stay as they are.

    Label, intensity and role are required; reason defaults to ''.  The
    intensity loses one trailing '.0' ('2.0' becomes '2', '1.05' stays).
    Adds ``_orig_label`` (the original label, null as '') for the rules.
    """
    label_col = pick_column(df, label_aliases)
    intensity_col = pick_column(df, intensity_aliases)
    role_col = pick_column(df, role_aliases)
    if label_col is None or intensity_col is None or role_col is None:
        raise ValueError(
            "could not find label, intensity and role columns among "
            f"{list(label_aliases)}, {list(intensity_aliases)}, {list(role_aliases)}"
        )
    reason_col = pick_column(df, reason_aliases)
    title_col = "title_for_agent" if "title_for_agent" in df.columns else "title"
    desc_col = "description_for_agent" if "description_for_agent" in df.columns else "description"
    reason = as_text(reason_col) if reason_col else F.lit("")
    return df.withColumns(
        {
            "_orig_label": as_text(label_col),
            "agent_loop_clean_label": as_text(label_col),
            "agent_loop_clean_intensity": F.regexp_replace(as_text(intensity_col), r"\.0\z", ""),
            "agent_loop_clean_role": as_text(role_col),
            "agent_loop_clean_notes": reason,
            "_qc_title": as_text(title_col) if title_col in df.columns else F.lit(""),
            "_qc_description": as_text(desc_col) if desc_col in df.columns else F.lit(""),
        }
    )


def qc_relabel(df: DataFrame, rules: QcRules = QcRules()) -> DataFrame:
    """Correct Core labels that lack strong evidence, by title.

    Views: title and title + ' ' + description, lower-cased and padded with
    a space each side.  A row whose original label is exactly Core and whose
    text has no evidence term becomes Company-context only on a business
    title and Exclude on a patient-care/service title; Exclude wins when both
    match.  Intensity becomes '0', the role the new label, and the note
    records the rule.  Adds the three rule flags.
    """
    title = padded(F.lower(F.col("_qc_title")))
    text = padded(F.lower(F.concat(F.col("_qc_title"), F.lit(" "), F.col("_qc_description"))))
    flagged = df.withColumns(
        {
            "has_strong_core_evidence": has_any(text, rules.evidence),
            "business_fp_title": has_any(title, rules.business_title),
            "exclude_fp_title": has_any(title, rules.exclude_title),
        }
    )
    eligible = (F.col("_orig_label") == rules.core_label) & ~F.col("has_strong_core_evidence")
    to_exclude = eligible & F.col("exclude_fp_title")
    to_business = eligible & F.col("business_fp_title")
    new_label = F.when(to_exclude, F.lit(rules.exclude_label)).when(to_business, F.lit(rules.business_label))
    return flagged.withColumns(
        {
            "business_rule_hit": to_business,
            "exclude_rule_hit": to_exclude,
            "agent_loop_clean_label": F.coalesce(new_label, F.col("agent_loop_clean_label")),
            "agent_loop_clean_role": F.coalesce(new_label, F.col("agent_loop_clean_role")),
            "agent_loop_clean_intensity": F.when(to_exclude | to_business, F.lit("0")).otherwise(
                F.col("agent_loop_clean_intensity")
            ),
            "agent_loop_clean_notes": F.when(to_exclude, F.lit(EXCLUDE_NOTE))
            .when(to_business, F.lit(BUSINESS_NOTE))
            .otherwise(F.col("agent_loop_clean_notes")),
        }
    ).drop("_qc_title", "_qc_description")


def clean_labels(reviews: DataFrame, rules: QcRules = QcRules()) -> DataFrame:
    """Standardise then correct agent labels; one row per input row, repeats
    kept, every input column kept."""
    return qc_relabel(standardize_labels(reviews), rules)


def qc_audit(cleaned: DataFrame) -> DataFrame:
    """Rows per (original label, clean label) pair and rows hit by each rule.
    A row hit by both rules counts in both."""
    return cleaned.groupBy(
        F.col("_orig_label").alias("original_label"), F.col("agent_loop_clean_label").alias("clean_label")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("business_rule_hit").alias("business_rule_rows"),
        F.count_if("exclude_rule_hit").alias("exclude_rule_rows"),
    )


def normalize_report_columns(cleaned: DataFrame) -> DataFrame:
    """Normalise the columns the label reports read: label, role, intensity,
    confidence and review flag with null as '' and outer white space
    stripped; intensity '0.0'..'3.0' read as '0'..'3'."""
    cols = {}
    for c in (
        "agent_loop_clean_label",
        "agent_loop_clean_role",
        "agent_loop_clean_intensity",
        "agent_loop_confidence",
        "agent_loop_needs_human_review",
    ):
        if c in cleaned.columns:
            cols[c] = strip_ws(as_text(c))
    out = cleaned.withColumns(cols)
    intensity = F.col("agent_loop_clean_intensity")
    return out.withColumn(
        "agent_loop_clean_intensity",
        F.when(intensity.isin("0.0", "1.0", "2.0", "3.0"), F.substring(intensity, 1, 1)).otherwise(intensity),
    )


def integration_level(label: Column, intensity: Column) -> Column:
    """Four-level AI-integration target from a relevance label and a 0-3
    intensity ('' or non-numeric reads as 0): None for Exclude and
    Company-context only; Adjacent Low up to 1, else Moderate; Core
    Moderate up to 1, else High; null for any other label."""
    number = strip_ws(intensity)
    level = F.when(number.rlike(PLAIN_NUMBER), number.try_cast("double")).otherwise(F.lit(0.0))
    return (
        F.when(label.isin("Exclude", "Company-context only"), F.lit("None"))
        .when(label == "Adjacent", F.when(level <= 1, F.lit("Low")).otherwise(F.lit("Moderate")))
        .when(label == "Core", F.when(level <= 1, F.lit("Moderate")).otherwise(F.lit("High")))
    )

