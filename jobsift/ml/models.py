"""Classifiers: training, cross-validated predictions, top terms, bundles
and the two-stage relevance gate.

Models are MLlib multinomial logistic regressions (or random forests) over
sparse TF-IDF vectors.  The logistic objective matches class-balanced L2
regression with C = 1: per-row weights ``n / (k * n_class)``, no feature
standardisation, no elastic net and ``regParam = 1 / sum(weights)``.
Classes are indexed in ascending name order.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel

from jobsift.functions import lexicons as lx
from jobsift.session import checkpoint_root
from jobsift.ml import evaluation
from jobsift.ml.features import (
    VocabularyParams,
    choose_vocabulary,
    class_weight_map,
    fit_vocabulary,
    spread,
    structured_features,
    term_statistics,
    text_vectors,
    weight_column,
    with_model_text,
)

# Below this many rows, sending the coefficients costs a task more than its sums.
MIN_ROWS_PER_PARTITION = 4_000

REJECT_MESSAGE = (
    "Not a relevant posting: the relevance model classified it as '{label}', "
    "so no AI-integration level is given for it."
)


@dataclass(frozen=True)
class TrainParams:
    """Optimiser settings and the classifier family."""

    max_iter: int = 3000
    tol: float = 1e-4
    kind: str = "logistic"
    num_trees: int = 100
    max_depth: int = 10
    seed: int = 42
    folds: int = 5
    parallelism: int = 6
    rows_per_partition: int = 20_000
    vocabulary: VocabularyParams = field(default_factory=VocabularyParams)


@dataclass
class Bundle:
    """A fitted classifier with everything needed to score new text."""

    vocabulary: DataFrame
    model: object
    classes: list[str]
    text_columns: list[str]
    structured: list[str] | None
    vocab_size: int
    kind: str = "logistic"


def _class_index(classes: Sequence[str]):
    return (F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label")) - 1).cast("double")


def feature_table(rows: DataFrame, vocabulary: DataFrame, size: int, params: VocabularyParams, structured: bool) -> DataFrame:
    """``rows`` (with model_text and text_md5) plus a ``features`` vector:
    TF-IDF, followed by the six unscaled keyword counts when ``structured``."""
    vec = text_vectors(rows, vocabulary, size, params)
    if not structured:
        return vec.withColumnRenamed("tfidf", "features")
    vec = vec.withColumns(structured_features(F.col("model_text")))
    assembler = VectorAssembler(
        inputCols=["tfidf", *lx.STRUCTURED_FEATURE_NAMES], outputCol="features", handleInvalid="error"
    )
    return assembler.transform(vec).drop("tfidf", *lx.STRUCTURED_FEATURE_NAMES)


def _estimator(params: TrainParams, reg: float):
    if params.kind == "forest":
        return RandomForestClassifier(
            featuresCol="features", labelCol="label_idx", weightCol="w",
            numTrees=params.num_trees, maxDepth=params.max_depth, seed=params.seed,
        )
    return LogisticRegression(
        featuresCol="features", labelCol="label_idx", weightCol="w", family="multinomial",
        standardization=False, elasticNetParam=0.0, regParam=reg, maxIter=params.max_iter, tol=params.tol,
    )


def fit(train: DataFrame, classes: Sequence[str], params: TrainParams, counts: dict[str, int] | None = None):
    """Fit on rows with ``features`` and ``label``; balanced weights come from
    the class counts of these rows."""
    counts = counts or evaluation.class_counts(train)
    weights = class_weight_map(counts)
    data = train.withColumns({"label_idx": _class_index(classes), "w": weight_column(F.col("label"), weights)})
    reg = 1.0 / float(sum(counts.values()))
    model = _estimator(params, reg).fit(data)
    if params.kind == "logistic" and model.summary.totalIterations >= params.max_iter:
        raise RuntimeError(f"the classifier did not converge in {params.max_iter} iterations")
    return model


def predict_with(model, data: DataFrame, classes: Sequence[str], pred_col: str = "prediction_label", prob_col: str = "probabilities") -> DataFrame:
    """Most likely class and class-to-probability map for each row."""
    out = model.transform(data)
    names = F.array(*[F.lit(c) for c in classes])
    return out.withColumns(
        {
            pred_col: F.element_at(names, F.col("prediction").cast("int") + 1),
            prob_col: F.map_from_arrays(names, vector_to_array(F.col("probability"))),
        }
    ).drop("rawPrediction", "probability", "prediction")


@dataclass
class CvResult:
    oof: DataFrame | None
    folds: int
    final: Bundle | None
    counts: dict[str, int]


def train_with_cv(
    rows: DataFrame,
    classes_declared: Sequence[str],
    params: TrainParams = TrainParams(),
    structured: bool = False,
    refit_per_fold: bool = False,
    text_columns: Sequence[str] = ("title_for_agent", "description_for_agent"),
) -> CvResult:
    """Stratified k-fold out-of-fold predictions and a final model on all rows.

    ``rows`` has job_id, the text columns and ``label``.  The vocabulary and
    idf are fit once on all rows (``refit_per_fold`` fits them on each
    training split instead, and fits no final model).  ``oof`` has one row per
    input row with ``fold``, ``predicted_label``, ``label_probability`` (the
    probability given to the row's own label) and ``top_probability`` (that of
    the prediction); it is None when the smallest
    class is too small for two folds.
    """
    spark = rows.sparkSession
    texts = with_model_text(rows, text_columns)
    counts = evaluation.class_counts(texts)
    classes = sorted(counts)
    k = evaluation.fold_count(counts, params.folds)
    n = sum(counts.values())
    # Each optimiser iteration is one job over the training rows, so a fit reads
    # them in few partitions, a whole number for each core unless they get tiny;
    # the features are made in smaller tasks.
    cores = spark.sparkContext.defaultParallelism
    parts = max(1, min(cores * math.ceil(n / params.rows_per_partition / cores), n // MIN_ROWS_PER_PARTITION))
    if k >= 2:
        checkpoint_root(spark)
        texts = evaluation.stratified_folds(texts, k, counts)
    else:
        texts = spread(texts, (), n).persist(StorageLevel.DISK_ONLY)

    def features_of(vocabulary: DataFrame, size: int) -> DataFrame:
        """The cached training table.  On disk, as each fit keeps its own rows in memory."""
        made = feature_table(texts, vocabulary, size, params.vocabulary, structured).drop("model_text", "text_md5")
        made = made.persist(StorageLevel.DISK_ONLY)
        made.count()
        return made

    if refit_per_fold:
        stats = term_statistics(texts, params.vocabulary.stops(), ["fold"]).persist(StorageLevel.DISK_ONLY)
        sizes = evaluation.class_counts(texts, "fold")
    else:
        vocab = fit_vocabulary(texts, params.vocabulary).persist(StorageLevel.MEMORY_AND_DISK)
        size = vocab.count()
        data = features_of(vocab, size)

    def fold_job(i: int) -> DataFrame:
        if refit_per_fold:
            others = stats.where(F.col("fold") != i).groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total"))
            fold_vocab = choose_vocabulary(others, n - sizes[i], params.vocabulary).persist(StorageLevel.MEMORY_AND_DISK)
            table = features_of(fold_vocab, fold_vocab.count())
        else:
            table = data
        train, test = table.where(F.col("fold") != i), table.where(F.col("fold") == i)
        model = fit(train.coalesce(parts), classes, params, evaluation.class_counts(train))
        pred = predict_with(model, test, classes, "predicted_label", "_p").withColumns({
            "label_probability": F.element_at("_p", F.col("label")),
            "top_probability": F.element_at("_p", F.col("predicted_label")),
        })
        # Materialise this fold's predictions in the shared checkpoint folder
        # while the other folds are still fitting, so the cached training
        # tables can be released afterwards.
        done = pred.select(
            "job_id", *text_columns, "label", "fold", "predicted_label", "label_probability", "top_probability"
        ).checkpoint(eager=True)
        if refit_per_fold:
            table.unpersist()
            fold_vocab.unpersist()
        return done

    # The fold models and the final model are independent fits and run as
    # concurrent Spark jobs, as cross-validation with parallelism does.  Even one
    # with tasks for every core leaves the cluster idle between its iterations, so
    # two run at once; each more would keep another copy of the rows.
    together = min(params.parallelism, max(2, math.ceil(2 * cores / parts)))
    with ThreadPoolExecutor(max_workers=together) as pool:
        folds = [pool.submit(fold_job, i) for i in range(1, k + 1)] if k >= 2 else []
        last = None if refit_per_fold else pool.submit(fit, data.coalesce(parts), classes, params, counts)
        pieces = [f.result() for f in folds]
        model = last and last.result()
    (stats if refit_per_fold else data).unpersist()
    texts.unpersist()
    oof = reduce(DataFrame.unionByName, pieces) if pieces else None
    final = None if refit_per_fold else Bundle(
        vocab, model, classes, list(text_columns), list(lx.STRUCTURED_FEATURE_NAMES) if structured else None, size, params.kind
    )
    return CvResult(oof, k, final, counts)


def top_terms(bundle: Bundle, n: int = 40, negative: bool = False) -> DataFrame:
    """(class, rank, term, coefficient): for each class the ``n`` vocabulary
    terms with the highest (or, with ``negative``, lowest) coefficient, ties
    by term.  Structured features after the vocabulary are not terms."""
    spark = bundle.vocabulary.sparkSession
    coef = bundle.model.coefficientMatrix.toArray()[:, : bundle.vocab_size]
    classes = bundle.classes
    frame = pd.DataFrame(
        {
            "class": np.repeat(np.array(classes, dtype=object), coef.shape[1]),
            "index": np.tile(np.arange(coef.shape[1], dtype=np.int32), coef.shape[0]),
            "coefficient": coef.reshape(-1).astype(np.float64),
        }
    )
    table = spark.createDataFrame(frame, "class STRING, index INT, coefficient DOUBLE")
    joined = table.join(F.broadcast(bundle.vocabulary.select("index", "term")), "index")
    order = F.asc("coefficient") if negative else F.desc("coefficient")
    w = Window.partitionBy("class").orderBy(order, F.asc("term"))
    return (
        joined.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("class", "rank", "term", "coefficient")
    )


# ---------------------------------------------------------------------------
# Bundles


def save_bundle(bundle: Bundle, path: str) -> None:
    """Save vocabulary (Parquet), classifier (MLlib format) and metadata
    under ``path``, which must not exist yet."""
    spark = bundle.vocabulary.sparkSession
    bundle.vocabulary.write.parquet(f"{path}/vocabulary")
    bundle.model.write().save(f"{path}/classifier")
    meta = {
        "classes": bundle.classes,
        "text_columns": bundle.text_columns,
        "structured_feature_names": bundle.structured,
        "vocab_size": bundle.vocab_size,
        "kind": bundle.kind,
    }
    spark.createDataFrame([(json.dumps(meta),)], "value STRING").coalesce(1).write.text(f"{path}/metadata")


def load_bundle(spark: SparkSession, path: str, expect_structured: Sequence[str] | None = None) -> Bundle:
    """Load a saved bundle; fails when the recorded structured feature names
    differ from ``expect_structured``."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    if expect_structured is not None and meta["structured_feature_names"] != list(expect_structured):
        raise ValueError(
            f"saved structured feature order {meta['structured_feature_names']} differs from "
            f"the expected {list(expect_structured)}"
        )
    loader = RandomForestClassificationModel if meta.get("kind") == "forest" else LogisticRegressionModel
    return Bundle(
        spark.read.parquet(f"{path}/vocabulary"),
        loader.load(f"{path}/classifier"),
        meta["classes"],
        meta["text_columns"],
        meta["structured_feature_names"],
        int(meta["vocab_size"]),
        meta.get("kind", "logistic"),
    )


# ---------------------------------------------------------------------------
# Scoring


def score_texts(texts: DataFrame, *bundles: Bundle, params: VocabularyParams = VocabularyParams()) -> DataFrame:
    """Score rows with a ``model_text`` with each bundle and replace the text by
    label_0, probabilities_0, label_1, ...  Terms unseen in training are
    ignored.  Rows are scored one by one, so equal texts give equal results."""
    out = texts
    for i, b in enumerate(bundles):
        vectors = feature_table(out, b.vocabulary, b.vocab_size, params, b.structured is not None)
        out = predict_with(b.model, vectors, b.classes, f"label_{i}", f"probabilities_{i}").drop("features")
    return out.drop("model_text")


def _request_texts(requests: DataFrame, keys: list[str], text_columns: Sequence[str]) -> DataFrame:
    """The keys and model text of each request, dealt evenly to all tasks."""
    texts = with_model_text(requests.select(*keys, *text_columns), text_columns).select(*keys, "model_text")
    return texts.repartition(int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def predict_texts(bundle: Bundle, requests: DataFrame, *keys: str, text_columns=("title", "description")) -> DataFrame:
    """Score request rows: (keys, prediction, probabilities)."""
    return score_texts(_request_texts(requests, list(keys), text_columns), bundle).select(
        *keys, F.col("label_0").alias("prediction"), F.col("probabilities_0").alias("probabilities")
    )


def gated_predict(
    relevance: Bundle,
    integration: Bundle,
    requests: DataFrame,
    key: str = "request_id",
    text_columns=("title", "description"),
    reject: Sequence[str] = ("Exclude",),
) -> DataFrame:
    """Two-stage scoring.  Stage 1 gives every row a relevance label and
    probabilities; rows labeled with a ``reject`` class get ``relevant``
    false, a message and null stage-2 fields, and only the other rows
    (Company-context only included) get the integration model's result.
    Both models are worked out in the same pass over the rows."""
    relevant = ~F.col("label_0").isin(list(reject))
    return score_texts(_request_texts(requests, [key], text_columns), relevance, integration).select(
        key,
        relevant.alias("relevant"),
        F.col("label_0").alias("relevance_prediction"),
        F.col("probabilities_0").alias("relevance_probabilities"),
        F.when(~relevant, F.format_string(REJECT_MESSAGE.replace("{label}", "%s"), F.col("label_0"))).alias("message"),
        F.when(relevant, F.col("label_1")).alias("prediction"),
        F.when(relevant, F.col("probabilities_1")).alias("probabilities"),
    )
