"""Hand-derived cases for the keyword, correction and derivation rules."""

from pyspark.sql import functions as F

from jobsift.ml.features import structured_features
from jobsift.operators import labels, triage
from jobsift.operators.enrich import build_master

MASTER_TEXT = (
    "title STRING, description STRING, skills_desc STRING, job_skill_names STRING, "
    "job_industry_names STRING, company_description STRING, company_industry_names STRING, "
    "company_specialities STRING"
)


def test_scores_and_pools(spark):
    rows = [
        ("Bioinformatics Scientist", "genomics and python", "Biotechnology Research", 12, 12, False, "core"),
        ("Analyst", "python modeling", "Medical Device", 3, 4, False, "computational"),
        # ' rn ' is only matched inside a title, so this one is not excluded.
        ("RN Case Manager", "oncology clinic", "Hospitals and Health Care", 3, 0, False, "broad"),
        ("Warehouse Lead", "gmp site", "Pharmaceutical Manufacturing", 5, 0, True, "none"),
        # 'sas' hits Kansas and 'llm' hits enrollment: substrings, not words.
        ("Clerk", "Kansas enrollment", None, 0, 4, False, "none"),
        (None, None, None, 0, 0, False, "none"),
    ]
    df = spark.createDataFrame(
        [(t, d, None, None, i, None, None, None) for t, d, i, *_ in rows], MASTER_TEXT
    )
    scored = triage.score_pools(df).collect()
    for got, (title, _, _, bio, comp, excl, pool) in zip(scored, rows):
        deepest = (
            "core" if got.in_core else "computational" if got.in_computational else "broad" if got.in_broad else "none"
        )
        assert (got.biotech_score, got.computational_score, got.exclude_title, deepest) == (bio, comp, excl, pool), title


def test_overlapping_terms_each_count(spark):
    df = spark.createDataFrame([("x", None, None, None, "Biotechnology Research", None, None, None)], MASTER_TEXT)
    row = triage.score_pools(df).first()
    assert row.strong_bio_industry_count == 2 and row.biotech_score == 6


def test_label_correction(spark):
    cases = [
        ("Core", "Finance Manager", "budgets", "Company-context only"),
        ("Core", "Medical Assistant", "clinic", "Exclude"),
        ("Core", "Program Manager", "machine learning", "Core"),
        ("Core", "Director, HR", "people", "Company-context only"),
        ("Core", "Tax Analyst", "economics degree", "Core"),
        ("Adjacent", "Nurse", "ward", "Adjacent"),
        (" Core", "Finance Manager", "budgets", " Core"),
        (None, None, None, ""),
    ]
    df = spark.createDataFrame(
        [(i, lab, t, d, "2.0", "role", None) for i, (lab, t, d, _) in enumerate(cases)],
        "job_id BIGINT, agent_loop_final_label STRING, title_for_agent STRING, description_for_agent STRING, "
        "agent_loop_final_intensity STRING, agent_loop_final_role STRING, qc_decision_reason STRING",
    )
    out = labels.clean_labels(df).orderBy("job_id").collect()
    assert [r.agent_loop_clean_label for r in out] == [c[3] for c in cases]
    both = out[1]
    assert both.business_rule_hit and both.exclude_rule_hit
    assert both.agent_loop_clean_role == "Exclude" and both.agent_loop_clean_intensity == "0"
    assert out[2].agent_loop_clean_intensity == "2"
    audit = {(r.original_label, r.clean_label): r for r in labels.qc_audit(labels.clean_labels(df)).collect()}
    assert audit[("Core", "Exclude")].business_rule_rows == 1
    assert audit[("Core", "Exclude")].exclude_rule_rows == 1


def test_only_a_trailing_decimal_zero_leaves_the_intensity(spark):
    given = ["2.0", "2.0\n", "1.05", "2.0.0", None]
    df = spark.createDataFrame(
        [(i, "Adjacent", v, "role") for i, v in enumerate(given)],
        "job_id BIGINT, agent_loop_final_label STRING, agent_loop_final_intensity STRING, agent_loop_final_role STRING",
    )
    got = [r.agent_loop_clean_intensity for r in labels.clean_labels(df).orderBy("job_id").collect()]
    assert got == ["2", "2.0\n", "1.05", "2.0", ""]


def test_label_aliases_required(spark):
    df = spark.createDataFrame([(1, "Core")], "job_id BIGINT, final_label STRING")
    try:
        labels.standardize_labels(df)
    except ValueError:
        return
    raise AssertionError("missing intensity and role columns must fail")


def test_intensity_trailing_zero(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["2.0", "1.05", " 2", "", None, "3"]], "agent_loop_final_intensity STRING"
    ).withColumns({"agent_loop_final_label": F.lit("Adjacent"), "agent_loop_final_role": F.lit("r")})
    got = [r.agent_loop_clean_intensity for r in labels.standardize_labels(df).collect()]
    assert got == ["2", "1.05", " 2", "", "", "3"]


def test_structured_features_example(spark):
    df = spark.createDataFrame([("Data Scientist | Leverage Python and NoSQL for clinical trial genomics",)], "t STRING")
    row = df.select(*[c.alias(n) for n, c in structured_features(F.col("t")).items()]).first()
    assert list(row) == [1.0, 1.0, 1.0, 1.0, 3.0, 6.0]


def test_integration_level(spark):
    cases = [("Core", "2", "High"), ("Core", "1", "Moderate"), ("Adjacent", "2", "Moderate"),
             ("Adjacent", "0", "Low"), ("Exclude", "3", "None"), ("Company-context only", "", "None"),
             ("Core", "x", "Moderate"), ("Unsure", "3", None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "label STRING, intensity STRING")
    got = [r[0] for r in df.select(labels.integration_level(F.col("label"), F.col("intensity"))).collect()]
    assert got == [c[2] for c in cases]


def test_name_rollups_and_master_grain(spark):
    postings = spark.createDataFrame(
        [(1, 10, "t1"), (2, 10, "t2"), (3, None, "t3"), (4, 99, "t4")],
        "job_id BIGINT, company_id BIGINT, title STRING",
    ).withColumns({c: F.lit(None).cast("string") for c in ("description", "skills_desc")})
    # Company 10 appears twice, so its postings appear twice.
    companies = spark.createDataFrame(
        [(10, "Acme", "old"), (10, "Acme", "new")], "company_id BIGINT, name STRING, description STRING"
    ).withColumns({c: F.lit(None).cast("string") for c in ("city", "state", "country")})
    job_skills = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, "zz"), (2, None)], "job_id BIGINT, skill_abr STRING")
    skills = spark.createDataFrame([("a", "Alpha"), ("b", "Beta")], "skill_abr STRING, skill_name STRING")
    job_ind = spark.createDataFrame([], "job_id BIGINT, industry_id BIGINT")
    ind = spark.createDataFrame([], "industry_id BIGINT, industry_name STRING")
    ci = spark.createDataFrame([(99, "Genomics"), (99, "genomics"), (99, None)], "company_id BIGINT, industry STRING")
    cs = spark.createDataFrame([], "company_id BIGINT, speciality STRING")
    master = build_master(postings, companies, ci, cs, job_skills, skills, job_ind, ind)
    rows = master.collect()
    assert len(rows) == 6
    by_job = {}
    for r in rows:
        by_job.setdefault(r.job_id, []).append(r)
    assert by_job[1][0].job_skill_names == "Alpha; Beta"
    assert by_job[2][0].job_skill_names == ""
    assert by_job[3][0].job_skill_names is None and by_job[3][0].company_name_from_company_file is None
    assert by_job[4][0].company_industry_names == "Genomics; genomics"
    assert by_job[4][0].company_name_from_company_file is None
    assert sorted(r.company_description for r in by_job[1]) == ["new", "old"]


def test_ind_nda_and_mentions(spark):
    from jobsift.functions.text import IND_NDA_PATTERN, count_occurrences
    from jobsift.plans.prefilter import AI_ML_MENTION, PYTHON_MENTION, SAS_MENTION

    cases = [
        ("IND-enabling studies; file the IND and NDA", 3),
        ("Indiana ind INDIANA", 0),
        ("IND_x NDA2 xIND", 0),
        ("(IND) NDA.", 2),
        (None, 0),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t STRING")
    got = [r[0] for r in df.select(count_occurrences(F.coalesce("t", F.lit("")), IND_NDA_PATTERN)).collect()]
    assert got == [n for _, n in cases]
    flags = spark.createDataFrame(
        [("Kansas office, SAS and Python", ), ("Pythonic machine learning",), ("NLP",)], "t STRING"
    ).select(F.col("t").rlike(SAS_MENTION), F.col("t").rlike(PYTHON_MENTION), F.col("t").rlike(AI_ML_MENTION)).collect()
    assert [tuple(r) for r in flags] == [(True, True, False), (False, False, True), (False, False, True)]
