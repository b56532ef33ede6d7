"""Training, evaluation and scoring queries for the two classifiers.

The relevance model classifies cleaned, reviewed postings into Core,
Adjacent, Company-context only and Exclude from TF-IDF of the model text.
The AI-integration model predicts None / Low / Moderate / High (derived from
the relevance label and the 0-3 intensity) from TF-IDF plus six keyword
counts.  Scoring runs requests through both as a gate: Exclude stops at
stage one.

Cross-validated fits are memoised per session and input folder, so the
metric, top-term and scoring queries over the same data train once.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.functions.text import as_text, english_stop_words
from jobsift.ml import evaluation, features, models
from jobsift.ml.features import VocabularyParams
from jobsift.ml.models import TrainParams
from jobsift.operators import approx
from jobsift.operators.labels import clean_labels, integration_level as level_of
from jobsift.plans.curation import master_table
from jobsift.plans.sql_terms import quote
from jobsift.session import work_path
from jobsift.sources.tables import read_table, write_csv, write_single_csv, write_table

TRAIN_PARAMS = TrainParams()
FOREST_PARAMS = TrainParams(kind="forest", num_trees=40, max_depth=10)

# Text columns of the classifier that also sees skills and company context.
FULL_CONTEXT_COLUMNS = (
    "title_for_agent", "job_skill_names", "description_for_agent",
    "company_industry_names", "company_specialities", "company_description",
)

# ---------------------------------------------------------------------------
# Inputs


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean_labels(read_table(spark, root, "agent_reviews"))


def relevance_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows: valid stripped clean label, no review pending."""
    return features.training_rows(cleaned(spark, root))


def integration_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with the AI-integration level as their label."""
    rows = relevance_rows(spark, root)
    return rows.withColumn("label", level_of(F.col("label"), F.col("intensity"))).where(F.col("label").isNotNull())


def training_texts(spark: SparkSession, root: str) -> DataFrame:
    return features.with_model_text(relevance_rows(spark, root))


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scoring_requests")


# ---------------------------------------------------------------------------
# Feature queries


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows usable for training."""
    return relevance_rows(spark, root)


def training_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per relevance label among training rows."""
    return relevance_rows(spark, root).groupBy("label").agg(F.count(F.lit(1)).alias("count"))


def model_text(spark: SparkSession, root: str) -> DataFrame:
    """The classifier text of every training row and every request."""
    train = features.with_model_text(relevance_rows(spark, root)).select(
        F.lit("training").alias("source"), F.col("job_id").alias("id"), "model_text"
    )
    req = features.with_model_text(requests(spark, root), features.REQUEST_TEXT_COLUMNS).select(
        F.lit("request").alias("source"), F.col("request_id").alias("id"), "model_text"
    )
    return train.unionByName(req)


def structured_features(spark: SparkSession, root: str) -> DataFrame:
    """Six keyword counts per request, as the integration model sees them."""
    req = features.with_model_text(requests(spark, root), features.REQUEST_TEXT_COLUMNS)
    return req.select("request_id", *[c.alias(n) for n, c in features.structured_features(F.col("model_text")).items()])


def ngram_terms(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and bigram counts per distinct training document."""
    return features.ngram_terms(training_texts(spark, root))


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The capped vocabulary with document frequencies and idf."""
    return features.fit_vocabulary(training_texts(spark, root))


def tfidf_weights(spark: SparkSession, root: str, params: VocabularyParams = VocabularyParams()) -> DataFrame:
    """TF-IDF weight of every vocabulary term in every training document."""
    texts = training_texts(spark, root)
    vocab = features.fit_vocabulary(texts, params)
    docs = features.distinct_documents(texts, ["job_id", "text_md5"])
    weights = features.text_weights(docs, vocab, params, ["job_id", "text_md5"])
    # at most max_features terms, so the vocabulary can go to every task
    return weights.join(F.broadcast(vocab.select("index", "term")), "index").select("job_id", "text_md5", "term", "weight")


def assemble_features(spark: SparkSession, root: str, params: VocabularyParams = VocabularyParams()) -> DataFrame:
    """Integration-model features in long form: TF-IDF positions by
    vocabulary index, then the six keyword counts after the vocabulary."""
    texts = training_texts(spark, root)
    vocab = features.fit_vocabulary(texts, params)
    size = vocab.select(F.count(F.lit(1))).scalar()
    docs = features.distinct_documents(texts, ["job_id", "text_md5"])
    tfidf = features.text_weights(docs, vocab, params, ["job_id", "text_md5"]).select(
        "job_id", "text_md5", F.col("index").alias("position"), F.col("weight").alias("value")
    )
    counts = features.structured_features(F.col("model_text"))
    stacked = docs.select(
        "job_id",
        "text_md5",
        F.explode(F.array(*[F.struct(F.lit(i).alias("p"), c.alias("v")) for i, c in enumerate(counts.values())])).alias("s"),
    )
    structured = stacked.where(F.col("s.v") != 0).select(
        "job_id", "text_md5", (size + F.col("s.p")).cast("int").alias("position"), F.col("s.v").alias("value")
    )
    return tfidf.unionByName(structured)


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the relevance labels."""
    return features.balanced_weights(relevance_rows(spark, root))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validation fold of every training row."""
    texts = training_texts(spark, root)
    counts = evaluation.class_counts(texts)
    k = evaluation.fold_count(counts, TRAIN_PARAMS.folds)
    if k < 2:
        return spark.createDataFrame([], "job_id BIGINT, label STRING, fold INT")
    return evaluation.stratified_folds(texts, k, counts).select("job_id", "label", "fold")


def approx_term_document_frequency(spark: SparkSession, root: str, eps: float = 0.0001) -> DataFrame:
    """Approximate document frequency of every term, for vocabulary pruning
    on very large training sets: lossy counting per partition.  A term is
    listed once two of its documents have been counted for certain."""
    texts = features.document_tokens(training_texts(spark, root).select("model_text"), english_stop_words())
    terms = F.array_distinct(F.col("_terms"))
    est = approx.lossy_document_frequency(texts.select(terms.alias("terms")), "terms", eps)
    upper = F.col("n") * F.lit(0.9) + F.col("n") * F.lit(eps)
    return est.where((F.col("counted_df") >= 2) & (F.col("est_df") <= upper)).select("term", "est_df")


# ---------------------------------------------------------------------------
# Training and evaluation

_CACHE: dict[tuple, models.CvResult] = {}
_FINAL: dict[tuple, models.Bundle] = {}


def input_version(spark: SparkSession, root: str) -> tuple:
    """Changes whenever a file of the review table is added, removed or rewritten."""
    files = read_table(spark, root, "agent_reviews").select("_metadata.*").select(
        "file_path", "file_size", "file_modification_time"
    ).distinct()
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def _training_key(spark: SparkSession, root: str, kind: str) -> tuple:
    folder = os.path.abspath(root) if "://" not in root else root
    return (spark.sparkContext.applicationId, folder, input_version(spark, root), kind)


def _train(spark: SparkSession, root: str, kind: str, folds: int) -> models.CvResult:
    if kind == "relevance":
        return models.train_with_cv(relevance_rows(spark, root), lx.RELEVANCE_LABELS, replace(TRAIN_PARAMS, folds=folds))
    if kind == "relevance_refit":
        params = replace(TRAIN_PARAMS, folds=folds)
        return models.train_with_cv(relevance_rows(spark, root), lx.RELEVANCE_LABELS, params, refit_per_fold=True)
    params = {"integration": TRAIN_PARAMS, "forest": FOREST_PARAMS}[kind]
    return models.train_with_cv(
        integration_rows(spark, root), lx.INTEGRATION_LEVELS, replace(params, folds=folds), structured=True
    )


def cross_validated(spark: SparkSession, root: str, kind: str) -> models.CvResult:
    """Out-of-fold predictions and the final model of one classifier."""
    key = _training_key(spark, root, kind)
    if key not in _CACHE:
        _CACHE[key] = _train(spark, root, kind, TRAIN_PARAMS.folds)
    return _CACHE[key]


def final_model(spark: SparkSession, root: str, kind: str) -> models.Bundle:
    """The classifier fitted on all training rows: one fit, or none when
    cross-validation has fitted it in this session."""
    key = _training_key(spark, root, kind)
    if key in _CACHE:
        return _CACHE[key].final
    if key not in _FINAL:
        _FINAL[key] = _train(spark, root, kind, 1).final
    return _FINAL[key]


def _oof(result: models.CvResult, truth: str, pred: str, with_title: bool) -> DataFrame:
    cols = ["job_id"] + (["title_for_agent"] if with_title else [])
    if result.oof is None:
        return None
    return result.oof.select(*cols, F.col("label").alias(truth), F.col("predicted_label").alias(pred))


def train_relevance_model(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold relevance predictions, one per training row."""
    result = cross_validated(spark, root, "relevance")
    if result.oof is None:
        return relevance_rows(spark, root).select(
            "job_id", "title_for_agent", F.col("label").alias("true_label"), F.lit(None).cast("string").alias("predicted_label")
        )
    return _oof(result, "true_label", "predicted_label", True)


def relevance_predictions_export(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold relevance predictions beside the clean label, exported as
    headed CSV to a fresh working folder and returned."""
    rows = exported_predictions(train_relevance_model(spark, root))
    write_csv(rows, work_path(spark, "relevance-predictions"))
    return rows


def exported_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "job_id", as_text("title_for_agent").alias("title_for_agent"),
        F.col("true_label").alias("agent_loop_clean_label"), "true_label", "predicted_label",
    )


def full_context_rows(spark: SparkSession, root: str) -> DataFrame:
    """All validly labeled rows, those under review included, with the skill
    and company texts of their postings: per job the distinct values, sorted
    and joined by '; '."""
    rows = features.training_rows(cleaned(spark, root), under_review=True)
    extra = [c for c in FULL_CONTEXT_COLUMNS if c not in features.TRAINING_TEXT_COLUMNS]
    wanted = rows.select("job_id").distinct()
    context = (
        master_table(spark, root)
        .select("job_id", *extra)
        .join(wanted, "job_id", "left_semi")
        .groupBy("job_id")
        .agg(*[F.array_join(F.array_sort(F.collect_set(c)), "; ").alias(c) for c in extra])
    )
    return rows.join(context, "job_id", "left")


def run_full_context_training(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: cross-validate and fit the relevance classifier on
    :func:`full_context_rows`; writes predictions, metrics and the bundle."""
    rows = full_context_rows(spark, root)
    result = models.train_with_cv(rows, lx.RELEVANCE_LABELS, TRAIN_PARAMS, text_columns=FULL_CONTEXT_COLUMNS)
    predictions = rows.withColumn("predicted_label", F.lit(None).cast("string")) if result.oof is None else result.oof
    paths = {n: f"{out.rstrip('/')}/{n}" for n in ("predictions", "model")}
    write_table(
        features.with_model_text(predictions, FULL_CONTEXT_COLUMNS).select(
            "job_id", F.col("label").alias("true_label"), "predicted_label", "model_text"
        ),
        paths["predictions"], mode=mode,
    )
    models.save_bundle(result.final, paths["model"])
    return paths | write_metrics(result.oof, lx.RELEVANCE_LABELS, out, "relevance", mode)


def train_relevance_full_context(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold predictions of the relevance classifier trained on all
    labeled rows, with skill and company context in the text."""
    paths = run_full_context_training(spark, root, work_path(spark, "full-context-training"))
    return spark.read.parquet(paths["predictions"])


def _relevance_oof(spark, root):
    return cross_validated(spark, root, "relevance").oof


def _empty_metrics(spark):
    return spark.createDataFrame([], "fold STRING, f1_macro DOUBLE, f1_weighted DOUBLE, n_train BIGINT, n_test BIGINT")


def relevance_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold macro and weighted F1 of relevance cross-validation."""
    oof = _relevance_oof(spark, root)
    if oof is None:
        return _empty_metrics(spark)
    return evaluation.fold_metrics(oof, lx.RELEVANCE_LABELS, "label", "predicted_label")


REPORT_SCHEMA = "row STRING, precision DOUBLE, recall DOUBLE, f1 DOUBLE, support BIGINT"
MATRIX_SCHEMA = "truth STRING, prediction STRING, count BIGINT"
GATE_SCHEMA = (
    "excluded_rows BIGINT, leaked_rows BIGINT, leak_share DOUBLE, rejected_rows BIGINT, "
    "wrong_rejections BIGINT, wrong_reject_share DOUBLE"
)


def _or_empty(spark: SparkSession, oof: DataFrame | None, schema: str, build) -> DataFrame:
    """Metrics of out-of-fold predictions; empty when cross-validation was
    skipped because the smallest class has fewer than two rows."""
    return spark.createDataFrame([], schema) if oof is None else build(oof)


def relevance_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Pooled per-class precision, recall, F1 and support with averages."""
    return _or_empty(spark, _relevance_oof(spark, root), REPORT_SCHEMA, lambda o: evaluation.classification_report(
        o, lx.RELEVANCE_LABELS, "label", "predicted_label"))


def relevance_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True-by-predicted counts of relevance predictions."""
    return _or_empty(spark, _relevance_oof(spark, root), MATRIX_SCHEMA, lambda o: evaluation.confusion_matrix(
        o, lx.RELEVANCE_LABELS, "label", "predicted_label"))


def relevance_gate_errors(spark: SparkSession, root: str) -> DataFrame:
    """How often the gate lets out-of-scope postings through, and how often
    its rejections were in scope."""
    return _or_empty(spark, _relevance_oof(spark, root), GATE_SCHEMA, lambda o: evaluation.gate_errors(
        o, "Exclude", "label", "predicted_label"))


def relevance_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 40 highest-coefficient terms per class of the final model."""
    return models.top_terms(final_model(spark, root, "relevance"), 40)


def relevance_cv_refit_per_fold(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free cross-validation: vocabulary, idf and weights refit per fold."""
    result = cross_validated(spark, root, "relevance_refit")
    if result.oof is None:
        return relevance_rows(spark, root).select(
            "job_id", F.col("label").alias("true_label"), F.lit(None).cast("string").alias("predicted_label")
        )
    return _oof(result, "true_label", "predicted_label", False)


def _oof_or_null(spark: SparkSession, root: str, kind: str, rows: DataFrame) -> DataFrame:
    result = cross_validated(spark, root, kind)
    if result.oof is None:
        return rows.select("job_id", F.col("label").alias("true_level"), F.lit(None).cast("string").alias("predicted_level"))
    return _oof(result, "true_level", "predicted_level", False)


def train_integration_model(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold AI-integration predictions, one per training row."""
    return _oof_or_null(spark, root, "integration", integration_rows(spark, root))


def _integration_oof(spark, root):
    return cross_validated(spark, root, "integration").oof


def integration_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold macro and weighted F1 of integration cross-validation."""
    oof = _integration_oof(spark, root)
    if oof is None:
        return _empty_metrics(spark)
    return evaluation.fold_metrics(oof, lx.INTEGRATION_LEVELS, "label", "predicted_label")


def integration_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Pooled per-level precision, recall, F1 and support with averages."""
    return _or_empty(spark, _integration_oof(spark, root), REPORT_SCHEMA, lambda o: evaluation.classification_report(
        o, lx.INTEGRATION_LEVELS, "label", "predicted_label"))


def integration_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True-by-predicted counts of integration predictions."""
    return _or_empty(spark, _integration_oof(spark, root), MATRIX_SCHEMA, lambda o: evaluation.confusion_matrix(
        o, lx.INTEGRATION_LEVELS, "label", "predicted_label"))


def integration_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most positive and twenty most negative terms per level."""
    bundle = final_model(spark, root, "integration")
    pos = models.top_terms(bundle, 20).withColumn("direction", F.lit("positive"))
    neg = models.top_terms(bundle, 20, negative=True).withColumn("direction", F.lit("negative"))
    return pos.unionByName(neg).select("class", "direction", "rank", "term", "coefficient")


def train_integration_forest(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold predictions of a class-weighted random forest on the same
    features, for comparison with the logistic model."""
    return _oof_or_null(spark, root, "forest", integration_rows(spark, root))


def integration_forest_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold F1 of the random-forest variant."""
    oof = cross_validated(spark, root, "forest").oof
    if oof is None:
        return _empty_metrics(spark)
    return evaluation.fold_metrics(oof, lx.INTEGRATION_LEVELS, "label", "predicted_label")


# ---------------------------------------------------------------------------
# Scoring


def predict_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Relevance class and probabilities for every scoring request."""
    bundle = final_model(spark, root, "relevance")
    return models.predict_texts(bundle, requests(spark, root), "request_id")


def gated_scoring_batch(spark: SparkSession, root: str) -> DataFrame:
    """Two-stage gate over every scoring request."""
    rel = final_model(spark, root, "relevance")
    integ = final_model(spark, root, "integration")
    return models.gated_predict(rel, integ, requests(spark, root))


def ranked_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Classes of each scored request from most to least likely, as percents,
    for both gate stages."""
    return ranked_from_scores(gated_scoring_batch(spark, root))


def ranked_from_scores(scored: DataFrame) -> DataFrame:
    stages = F.array(
        F.struct(F.lit("relevance").alias("stage"), F.col("relevance_probabilities").alias("probs")),
        F.struct(F.lit("integration").alias("stage"), F.col("probabilities").alias("probs")),
    )
    per_stage = scored.select("request_id", F.explode(stages).alias("s")).where(F.col("s.probs").isNotNull())
    entries = per_stage.select(
        "request_id",
        F.col("s.stage").alias("stage"),
        F.map_entries("s.probs").alias("e"),
    )
    ordered = entries.select(
        "request_id",
        "stage",
        F.array_sort(
            "e",
            lambda a, b: F.when(a["value"] > b["value"], -1)
            .when(a["value"] < b["value"], 1)
            .when(a["key"] < b["key"], -1)
            .when(a["key"] > b["key"], 1)
            .otherwise(0),
        ).alias("e"),
    )
    return ordered.select("request_id", "stage", F.posexplode("e").alias("pos", "kv")).select(
        "request_id",
        "stage",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("kv.key").alias("class"),
        (F.col("kv.value") * 100.0).alias("percent"),
    )


def save_models(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Save both final bundles under ``out``."""
    paths = {"relevance": f"{out}/relevance", "integration": f"{out}/integration"}
    models.save_bundle(final_model(spark, root, "relevance"), paths["relevance"])
    models.save_bundle(final_model(spark, root, "integration"), paths["integration"])
    return paths


def load_models(spark: SparkSession, paths: dict[str, str]) -> tuple[models.Bundle, models.Bundle]:
    """Load both bundles once; the integration bundle must record the six
    structured features in the expected order."""
    rel = models.load_bundle(spark, paths["relevance"])
    integ = models.load_bundle(spark, paths["integration"], expect_structured=lx.STRUCTURED_FEATURE_NAMES)
    return rel, integ


def model_save_load_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save both bundles to a fresh folder, load them back and score the
    requests with the loaded models."""
    paths = save_models(spark, root, work_path(spark, "model-bundles"))
    rel, integ = load_models(spark, paths)
    return models.gated_predict(rel, integ, requests(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_LABELS_SQL = "(" + ", ".join(quote(l) for l in lx.RELEVANCE_LABELS) + ")"
_NO_REVIEW_SQL = "(" + ", ".join(quote(v) for v in lx.NO_REVIEW_FLAGS) + ")"


def _strip(expr: str) -> str:
    from jobsift.functions.text import OUTER_WHITESPACE

    return f"regexp_replace({expr}, '{OUTER_WHITESPACE}', '', 'g')"


def model_text_sql(a: str, b: str) -> str:
    from jobsift.functions.text import WHITESPACE_RUN

    joined = f"coalesce({a}, '') || ' | ' || coalesce({b}, '')"
    return f"trim(regexp_replace({joined}, '{WHITESPACE_RUN}', ' ', 'g'))"


def _clean_sql() -> str:
    from jobsift.plans.labeling import CLEANED_SQL

    return CLEANED_SQL


TRAINING_ROWS_SQL = f"""
SELECT job_id, title_for_agent, description_for_agent, lbl AS label, agent_loop_clean_intensity AS intensity
FROM (SELECT *, {_strip('agent_loop_clean_label')} AS lbl FROM ({_clean_sql()}))
WHERE lbl IN {_LABELS_SQL}
  AND (agent_loop_needs_human_review IS NULL OR lower({_strip('agent_loop_needs_human_review')}) IN {_NO_REVIEW_SQL})
"""

TRAINING_LABEL_COUNTS_SQL = f"SELECT label, count(*) AS count FROM ({TRAINING_ROWS_SQL}) GROUP BY 1"

BALANCED_WEIGHTS_SQL = f"""
SELECT label, count(*) AS rows,
       (SELECT count(*) FROM ({TRAINING_ROWS_SQL})) / ((SELECT count(DISTINCT label) FROM ({TRAINING_ROWS_SQL})) * count(*)) AS weight
FROM ({TRAINING_ROWS_SQL}) GROUP BY 1
"""

MODEL_TEXT_SQL = f"""
SELECT 'training' AS source, job_id AS id, {model_text_sql('title_for_agent', 'description_for_agent')} AS model_text
FROM ({TRAINING_ROWS_SQL})
UNION ALL
SELECT 'request', request_id, {model_text_sql('title', 'description')} FROM scoring_requests
"""


def _sql_count_list(view: str, terms) -> str:
    return "(" + " + ".join(f"CASE WHEN contains({view}, {quote(t)}) THEN 1 ELSE 0 END" for t in terms) + ")"


_PAD = f"(' ' || lower({model_text_sql('title', 'description')}) || ' ')"

STRUCTURED_FEATURES_SQL = f"""
SELECT request_id,
  CAST(a AS DOUBLE) AS ai_ml_term_count, CAST(d AS DOUBLE) AS data_science_term_count,
  CAST(c AS DOUBLE) AS comp_bio_term_count, CAST(b AS DOUBLE) AS biotech_domain_term_count,
  CAST(t AS DOUBLE) AS tools_framework_count, CAST(a + d + c + t AS DOUBLE) AS total_computational_signals
FROM (SELECT request_id,
  {_sql_count_list('v', lx.AI_ML_TERMS)} AS a, {_sql_count_list('v', lx.DATA_SCIENCE_TERMS)} AS d,
  {_sql_count_list('v', lx.COMPUTATIONAL_BIO_TERMS)} AS c, {_sql_count_list('v', lx.BIOTECH_DOMAIN_TERMS)} AS b,
  {_sql_count_list('v', lx.TOOLS_FRAMEWORK_TERMS)} AS t
  FROM (SELECT request_id, {_PAD} AS v FROM scoring_requests))
"""

_STOPS_SQL = "[" + ", ".join(quote(w) for w in english_stop_words()) + "]"

TRAIN_TEXTS_SQL = f"""
SELECT job_id, model_text, md5(model_text) AS text_md5 FROM (
  SELECT job_id, {model_text_sql('title_for_agent', 'description_for_agent')} AS model_text FROM ({TRAINING_ROWS_SQL}))
"""

_TOKENS_SQL = (
    "list_filter(regexp_extract_all(lower(model_text), '[\\p{L}\\p{N}_]{2,}'), "
    f"lambda x: NOT list_contains({_STOPS_SQL}, x))"
)

DOC_TERMS_SQL = f"""
SELECT job_id, text_md5, term, CAST(count(*) AS INTEGER) AS count FROM (
  SELECT job_id, text_md5, unnest(tk || list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) AS term
  FROM (SELECT DISTINCT job_id, text_md5, {_TOKENS_SQL} AS tk FROM ({TRAIN_TEXTS_SQL})))
GROUP BY 1, 2, 3
"""

NGRAM_TERMS_SQL = DOC_TERMS_SQL

FIT_VOCABULARY_SQL = f"""
WITH texts AS (SELECT text_md5, any_value(model_text) AS model_text, count(*) AS m FROM ({TRAIN_TEXTS_SQL}) GROUP BY 1),
tc AS (SELECT text_md5, m, unnest(tk || list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) AS term
       FROM (SELECT text_md5, m, {_TOKENS_SQL} AS tk FROM texts)),
per_doc AS (SELECT text_md5, term, any_value(m) AS m, count(*) AS c FROM tc GROUP BY 1, 2),
stats AS (SELECT term, sum(m) AS df, sum(m * c) AS total FROM per_doc GROUP BY 1),
n AS (SELECT count(*) AS n FROM ({TRAINING_ROWS_SQL})),
kept AS (SELECT * FROM stats WHERE df >= 2 AND df <= 0.9 * (SELECT n FROM n) ORDER BY total DESC, term LIMIT 30000)
SELECT term, CAST(df AS BIGINT) AS df, CAST(total AS BIGINT) AS total,
       ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf,
       CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS index
FROM kept
"""

TFIDF_WEIGHTS_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
w AS (SELECT d.job_id, d.text_md5, d.term, (1 + ln(d.count)) * v.idf AS w
      FROM ({DOC_TERMS_SQL}) d JOIN v ON d.term = v.term)
SELECT job_id, text_md5, term, w / sqrt(sum(w * w) OVER (PARTITION BY job_id, text_md5)) AS weight FROM w
"""


def write_metrics(oof: DataFrame | None, labels, out: str, prefix: str, mode: str = "errorifexists") -> dict[str, str]:
    """Fold metrics, classification report and confusion matrix of out-of-fold
    predictions; nothing when cross-validation was skipped."""
    if oof is None:
        return {}
    tables = {
        "fold_metrics": evaluation.fold_metrics, "classification_report": evaluation.classification_report,
        "confusion_matrix": evaluation.confusion_matrix,
    }
    paths = {f"{prefix}_{name}": f"{out.rstrip('/')}/{prefix}_{name}" for name in tables}
    for name, table in tables.items():
        write_single_csv(table(oof, labels, "label", "predicted_label"), paths[f"{prefix}_{name}"], mode)
    return paths


def run_training(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: train both models with cross-validation and write, per
    model, the fold metrics, classification report, confusion matrix,
    out-of-fold predictions, top terms and the saved bundle under ``out``;
    the random-forest variant writes its fold metrics."""
    paths: dict[str, str] = {}

    def put(name: str, df: DataFrame, write=write_single_csv) -> None:
        paths[name] = f"{out.rstrip('/')}/{name}"
        write(df, paths[name], mode=mode)

    rel = cross_validated(spark, root, "relevance")
    paths |= write_metrics(rel.oof, lx.RELEVANCE_LABELS, out, "relevance", mode)
    put("relevance_predictions", exported_predictions(train_relevance_model(spark, root)), write_csv)
    put("relevance_top_terms", models.top_terms(rel.final, 40))
    integ = cross_validated(spark, root, "integration")
    paths |= write_metrics(integ.oof, lx.INTEGRATION_LEVELS, out, "integration", mode)
    put("integration_predictions", train_integration_model(spark, root), write_table)
    put("integration_top_terms", integration_top_terms(spark, root))
    put("integration_forest_fold_metrics", integration_forest_fold_metrics(spark, root))
    paths.update({f"{k}_model": v for k, v in save_models(spark, root, f"{out.rstrip('/')}/models").items()})
    return paths


_STRUCT_VIEW = "(' ' || lower(model_text) || ' ')"

ASSEMBLE_FEATURES_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
n AS (SELECT count(*) AS size FROM v),
w AS (SELECT d.job_id, d.text_md5, v.index, (1 + ln(d.count)) * v.idf AS w
      FROM ({DOC_TERMS_SQL}) d JOIN v ON d.term = v.term),
tfidf AS (SELECT job_id, text_md5, CAST(index AS INTEGER) AS position,
                 w / sqrt(sum(w * w) OVER (PARTITION BY job_id, text_md5)) AS value FROM w),
docs AS (SELECT DISTINCT job_id, text_md5, model_text FROM ({TRAIN_TEXTS_SQL})),
counts AS (
  SELECT job_id, text_md5,
    {_sql_count_list(_STRUCT_VIEW, lx.AI_ML_TERMS)} AS a, {_sql_count_list(_STRUCT_VIEW, lx.DATA_SCIENCE_TERMS)} AS d,
    {_sql_count_list(_STRUCT_VIEW, lx.COMPUTATIONAL_BIO_TERMS)} AS c, {_sql_count_list(_STRUCT_VIEW, lx.BIOTECH_DOMAIN_TERMS)} AS b,
    {_sql_count_list(_STRUCT_VIEW, lx.TOOLS_FRAMEWORK_TERMS)} AS t
  FROM docs),
structured AS (
  SELECT job_id, text_md5, CAST((SELECT size FROM n) + p AS INTEGER) AS position, CAST(v AS DOUBLE) AS value
  FROM counts, (SELECT unnest([0, 1, 2, 3, 4, 5]) AS p) ps,
       LATERAL (SELECT CASE p WHEN 0 THEN a WHEN 1 THEN d WHEN 2 THEN c WHEN 3 THEN b WHEN 4 THEN t ELSE a + d + c + t END AS v)
  WHERE v <> 0)
SELECT * FROM tfidf UNION ALL SELECT * FROM structured
"""
