"""Each query with an exact definition equals its reference SQL (DuckDB)
on the small table copies, including the copy with nulls and repeats."""

import os

import pytest

import oracle
from jobsift.plans import curation, labeling, modeling, prefilter, review

CASES = [
    (curation.build_master_table, curation.MASTER_TABLE_SQL),
    (curation.score_candidate_pools, curation.SCORE_CANDIDATE_POOLS_SQL),
    (curation.pool_funnel, curation.POOL_FUNNEL_SQL),
    (curation.top_core_titles, curation.TOP_CORE_TITLES_SQL),
    (curation.top_core_job_industries, curation.TOP_CORE_JOB_INDUSTRIES_SQL),
    (curation.top_core_company_industries, curation.TOP_CORE_COMPANY_INDUSTRIES_SQL),
    (curation.prepare_labeling_batches, curation.PREPARE_LABELING_BATCHES_SQL),
    (curation.labeling_batch_files, curation.LABELING_BATCH_FILES_SQL),
    (curation.pool_tables, curation.POOL_TABLES_SQL),
    (review.labeling_gaps, review.LABELING_GAPS_SQL),
    (review.confidence_calibration, review.CONFIDENCE_CALIBRATION_SQL),
    (curation.posting_duplicate_audit, curation.POSTING_DUPLICATE_AUDIT_SQL),
    (curation.listing_time_coverage, curation.LISTING_TIME_COVERAGE_SQL),
    (prefilter.domain_prefilter, prefilter.DOMAIN_PREFILTER_SQL),
    (prefilter.ind_nda_count, prefilter.IND_NDA_COUNT_SQL),
    (labeling.merge_labeled_batches, labeling.MERGE_LABELED_BATCHES_SQL),
    (labeling.batch_duplicate_audit, labeling.BATCH_DUPLICATE_AUDIT_SQL),
    (labeling.raw_batch_label_counts, labeling.RAW_BATCH_LABEL_COUNTS_SQL),
    (labeling.batch_confidence_counts, labeling.BATCH_CONFIDENCE_COUNTS_SQL),
    (labeling.top_batch_roles, labeling.TOP_BATCH_ROLES_SQL),
    (labeling.clean_agent_labels, labeling.CLEAN_AGENT_LABELS_SQL),
    (labeling.qc_audit, labeling.QC_AUDIT_SQL),
    (labeling.top_clean_roles, labeling.TOP_CLEAN_ROLES_SQL),
    (labeling.integration_level, labeling.INTEGRATION_LEVEL_SQL),
    (labeling.core_export, labeling.CORE_EXPORT_SQL),
    (labeling.label_distribution, labeling.LABEL_DISTRIBUTION_SQL),
    (labeling.intensity_distribution, labeling.INTENSITY_DISTRIBUTION_SQL),
    (labeling.role_distribution, labeling.ROLE_DISTRIBUTION_SQL),
    (labeling.confidence_distribution, labeling.CONFIDENCE_DISTRIBUTION_SQL),
    (labeling.review_flag_distribution, labeling.REVIEW_FLAG_DISTRIBUTION_SQL),
    (labeling.core_role_distribution, labeling.CORE_ROLE_DISTRIBUTION_SQL),
    (labeling.adjacent_role_distribution, labeling.ADJACENT_ROLE_DISTRIBUTION_SQL),
    (labeling.core_company_distribution, labeling.CORE_COMPANY_DISTRIBUTION_SQL),
    (labeling.core_industry_distribution, labeling.CORE_INDUSTRY_DISTRIBUTION_SQL),
    (labeling.core_title_counts, labeling.CORE_TITLE_COUNTS_SQL),
    (labeling.label_by_confidence, labeling.LABEL_BY_CONFIDENCE_SQL),
    (labeling.label_by_intensity, labeling.LABEL_BY_INTENSITY_SQL),
    (labeling.core_role_by_intensity, labeling.CORE_ROLE_BY_INTENSITY_SQL),
    (labeling.write_summary_report, labeling.WRITE_SUMMARY_REPORT_SQL),
    (modeling.training_rows, modeling.TRAINING_ROWS_SQL),
    (modeling.training_label_counts, modeling.TRAINING_LABEL_COUNTS_SQL),
    (modeling.balanced_weights, modeling.BALANCED_WEIGHTS_SQL),
    (modeling.model_text, modeling.MODEL_TEXT_SQL),
    (modeling.structured_features, modeling.STRUCTURED_FEATURES_SQL),
    (modeling.ngram_terms, modeling.NGRAM_TERMS_SQL),
    (modeling.fit_vocabulary, modeling.FIT_VOCABULARY_SQL),
    (modeling.tfidf_weights, modeling.TFIDF_WEIGHTS_SQL),
    (modeling.assemble_features, modeling.ASSEMBLE_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    oracle.assert_same(query(spark, folder), oracle.duck(folder), sql)
