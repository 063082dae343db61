"""Classifiers for "will this customer buy next week", on Spark MLlib.

The training rows are a feature table with a 0/1 ``purchase_next_week`` label.
Customers are split into train and validation parts, and the train part into
cross-validation folds, by salted hashes of their keys, so assignments do not
depend on partitioning and reruns agree. The customer key is never a model
input, and neither is ``next_purchase_day``, which would leak the label.

Three models are compared, each with its standard textbook settings:

* ``logistic_regression``: L2 penalty of strength 1 against the summed log
  loss, on unscaled inputs. MLlib averages the loss over rows, so its
  ``regParam`` is ``1 / n_rows``.
* ``naive_bayes``: Gaussian naive Bayes.
* ``random_forest``: 100 bootstrapped Gini trees considering the square root
  of the feature count at each split; MLlib caps depth, 10 by default here.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import config
from repurchase.functions.hashing import fold_number, split_label
from repurchase.operators.features import documented_training_table, training_table
from repurchase.operators.ranking import global_positions
from repurchase.session import materialized
from repurchase.sources.transactions import read_log

MODEL_ORDER = ("logistic_regression", "naive_bayes", "random_forest")
LABEL = "purchase_next_week"


class SingleClassError(ValueError):
    """The training rows hold one class only, so no classifier can be fitted."""


def with_split(
    table: DataFrame, salt: str = config.SPLIT_SALT, validation_ratio: float = config.VALIDATION_RATIO
) -> DataFrame:
    """Adds ``split``: 'validation' for about ``validation_ratio`` of customers."""
    return table.withColumn("split", split_label(F.col("contact_key"), salt, validation_ratio))


def with_folds(train: DataFrame, salt: str = config.FOLD_SALT, n_folds: int = config.N_FOLDS) -> DataFrame:
    """Adds ``fold`` 0..n_folds-1 from a hash salted differently from the split's."""
    return train.withColumn("fold", fold_number(F.col("contact_key"), salt, n_folds))


def train_validation_split(table: DataFrame, salt: str = config.SPLIT_SALT) -> DataFrame:
    return with_split(table, salt).select("contact_key", "split")


def kfold_assign(
    table: DataFrame, split_salt: str = config.SPLIT_SALT, fold_salt: str = config.FOLD_SALT, n_folds: int = config.N_FOLDS
) -> DataFrame:
    # Stored first: else the filter, and with it the hash, would move below the aggregate to every log row.
    train = with_split(materialized(table.select("contact_key")), split_salt).where(F.col("split") == "train")
    return with_folds(train, fold_salt, n_folds).select("contact_key", "fold")


def class_counts(rows: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class; a two-row result at most."""
    return {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def require_two_classes(rows: DataFrame, what: str, label: str = LABEL) -> dict[int, int]:
    counts = class_counts(rows, label)
    if len(counts) < 2:
        raise SingleClassError(f"{what} holds a single class: {counts}")
    return counts


def estimator(name: str, n_rows: int | None = None, max_iter: int = 100, max_depth: int = 10, seed: int = config.SEED):
    """The MLlib estimator for one of the three model names."""
    if name == "random_forest":
        return RandomForestClassifier(
            labelCol=LABEL,
            numTrees=100,
            featureSubsetStrategy="sqrt",
            impurity="gini",
            bootstrap=True,
            maxDepth=max_depth,
            seed=seed,
            # Else every level walks each row down all trees from their roots again. The lineage has
            # a step for each level only, so that it needs no checkpoints.
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
    if name == "logistic_regression":
        if not n_rows:
            raise ValueError("logistic regression needs the training row count for its penalty")
        return LogisticRegression(
            labelCol=LABEL,
            regParam=1.0 / n_rows,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=1e-10,
        )
    if name == "naive_bayes":
        return NaiveBayes(labelCol=LABEL, modelType="gaussian")
    raise KeyError(f"unknown model {name!r}; expected one of {MODEL_ORDER}")


def balanced(rows: DataFrame, partitions: int = config.FIT_PARTITIONS, order: Sequence[str] = ()) -> DataFrame:
    """Rows spread over ``partitions`` by customer key, sorted inside each by ``order``, then by the key.

    Adaptive execution may pack a small training table into one partition,
    which would run every iteration of an MLlib fit as a single task. A seeded
    sampler draws by partition, so the number is fixed rather than taken from
    the cluster: the same seed gives the same model on any number of cores.
    """
    if "contact_key" not in rows.columns:
        return rows
    return rows.repartition(partitions, "contact_key").sortWithinPartitions(*order, "contact_key")


def fit(name: str, train: DataFrame, features: Sequence[str], **kwargs) -> PipelineModel:
    """Assemble ``features`` and fit the named model on ``train``.

    A forest gets customers with like features one after another: they reach the same nodes of its
    trees, whose statistics are then still in the processor's cache.
    """
    train = balanced(train, order=features if name == "random_forest" else ()).persist()
    try:
        counts = require_two_classes(train, "training part")
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        est = estimator(name, n_rows=sum(counts.values()), **kwargs)
        typed = train.withColumn(LABEL, F.col(LABEL).cast("double"))
        return Pipeline(stages=[assembler, est]).fit(typed)
    finally:
        train.unpersist()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds a 0/1 ``predicted`` column."""
    return model.transform(rows).withColumn("predicted", F.col("prediction").cast("int"))


def accuracy(model: PipelineModel, rows: DataFrame) -> float | None:
    """Share of ``rows`` whose prediction equals the label; None for no rows."""
    scored = predict(model, rows)
    return scored.agg(F.avg((F.col("predicted") == F.col(LABEL)).cast("double"))).collect()[0][0]


def holdout(table: DataFrame, features: Sequence[str], name: str = "random_forest", **kwargs):
    """Fit on the train part, score the validation part; returns (model, validation predictions)."""
    split = with_split(table).cache()
    model = fit(name, split.where(F.col("split") == "train"), features, **kwargs)
    scored = predict(model, split.where(F.col("split") == "validation"))
    return model, split, scored


def holdout_accuracy(table: DataFrame, features: Sequence[str] = config.COMPAT_FEATURES, **kwargs) -> DataFrame:
    """One row: model, train and validation sizes and the validation accuracy."""
    _, split, scored = holdout(table, features, **kwargs)
    sizes = split.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "validation", 1)).alias("n_validation"),
    ).collect()[0]
    acc = scored.agg(F.avg((F.col("predicted") == F.col(LABEL)).cast("double"))).collect()[0][0]
    split.unpersist()
    return table.sparkSession.createDataFrame(
        [("random_forest", sizes["n_train"], sizes["n_validation"], acc)],
        "model string, n_train bigint, n_validation bigint, accuracy double",
    )


def holdout_confusion(table: DataFrame, features: Sequence[str] = config.COMPAT_FEATURES, **kwargs) -> DataFrame:
    """Validation counts of every (actual, predicted) pair, zero counts included."""
    _, split, scored = holdout(table, features, **kwargs)
    counts = {
        (r["actual"], r["predicted"]): r["n"]
        for r in scored.groupBy(F.col(LABEL).cast("int").alias("actual"), F.col("predicted").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    split.unpersist()
    cells = [(a, p, int(counts.get((a, p), 0))) for a in (0, 1) for p in (0, 1)]
    return table.sparkSession.createDataFrame(cells, "actual int, predicted int, n bigint")


def targeting_lift(table: DataFrame, features: Sequence[str] = config.DOCUMENTED_FEATURES, groups: int = 10, **kwargs) -> DataFrame:
    """Buyers among held-out customers in ``groups`` equal parts of the forest's ranking, likeliest first.

    ``lift`` is a part's share of buyers against that of all held-out customers.
    """
    _, split, scored = holdout(table, features, **kwargs)
    likeliest = scored.select("contact_key", F.col(LABEL).alias("bought"), vector_to_array("probability")[1].alias("chance"))
    ranked = global_positions(likeliest, [F.desc("chance"), F.asc("contact_key")])
    split.unpersist()
    n, buyers = ranked.agg(F.count("*"), F.sum("bought")).first()
    small, larger = divmod(n, groups)
    ahead = larger * (small + 1)  # customers in the groups that have one more
    position = F.col("position")
    number = F.when(position <= ahead, F.ceil(position / (small + 1))).otherwise(larger + F.ceil((position - ahead) / max(small, 1)))
    parts = ranked.groupBy(number.cast("int").alias("group_no")).agg(F.count("*").alias("n_customers"), F.sum("bought").cast("bigint").alias("n_buyers"))
    rate = F.col("n_buyers") / F.col("n_customers")
    return parts.withColumn("buyer_rate", rate).withColumn("lift", rate / F.lit(buyers / n if buyers else None).cast("double"))


def cross_validate(
    table: DataFrame,
    features: Sequence[str] = config.COMPAT_FEATURES,
    models: Sequence[str] = MODEL_ORDER,
    n_folds: int = config.N_FOLDS,
    parallel_fits: int = 4,
    **kwargs,
) -> DataFrame:
    """Accuracy of each model on each held-out fold of the train part.

    The fits don't depend on each other, so ``parallel_fits`` run at once. Returns one row per model and fold with the fold accuracy, the model's
    mean over folds and ``best`` on the model with the highest mean (a tie
    goes to the earlier model in ``models``).
    """
    spark = table.sparkSession
    train = with_folds(with_split(materialized(table)).where(F.col("split") == "train"), n_folds=n_folds).cache()
    sizes = {r["fold"]: r["n"] for r in train.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    for fold in range(n_folds):
        if not sizes.get(fold):
            raise ValueError(f"fold {fold} is empty")
        require_two_classes(train.where(F.col("fold") == fold), f"fold {fold}")

    def fold_accuracy(name: str, fold: int) -> tuple[str, int, float]:
        model = fit(name, train.where(F.col("fold") != fold), features, **kwargs)
        return name, fold, float(accuracy(model, train.where(F.col("fold") == fold)))

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        results = list(pool.map(fold_accuracy, *zip(*[(name, fold) for name in models for fold in range(n_folds)])))
    train.unpersist()
    means = {name: sum(a for m, _, a in results if m == name) / n_folds for name in models}
    best = max(models, key=lambda m: (means[m], -list(models).index(m)))
    rows = [(m, f, a, means[m], m == best) for m, f, a in results]
    return spark.createDataFrame(
        rows, "model string, fold int, accuracy double, mean_accuracy double, best boolean"
    )


def naive_bayes_parameters(table: DataFrame, features: Sequence[str] = config.COMPAT_FEATURES) -> DataFrame:
    """Gaussian naive Bayes fitted on all rows: prior, mean and variance per class and feature."""
    table = table.persist()
    stats = table.agg(*[F.var_pop(c).alias(c) for c in features]).collect()[0]
    if all((stats[c] or 0.0) == 0.0 for c in features):
        raise ValueError("every feature is constant; Gaussian naive Bayes is undefined")
    model = fit("naive_bayes", table, features)
    nb = model.stages[-1]
    priors = nb.pi.toArray()
    theta = nb.theta.toArray()
    sigma = nb.sigma.toArray()
    present = sorted(class_counts(table))
    table.unpersist()
    rows = []
    for i, label in enumerate(present):
        for j, name in enumerate(features):
            rows.append((int(label), name, float(math.exp(priors[i])), float(theta[i][j]), float(sigma[i][j])))
    return table.sparkSession.createDataFrame(
        rows, "label int, feature string, prior double, mean double, variance double"
    )


def logistic_coefficients(
    table: DataFrame, features: Sequence[str] = config.COMPAT_FEATURES, max_iter: int = 1000
) -> DataFrame:
    """The penalised logistic regression fitted on all rows: intercept and weights."""
    table = table.persist()
    model = fit("logistic_regression", table, features, max_iter=max_iter)
    table.unpersist()
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [
        (name, float(w)) for name, w in zip(features, lr.coefficients.toArray())
    ]
    return table.sparkSession.createDataFrame(rows, "term string, coefficient double")


def forest_summary(
    spark: SparkSession, model: PipelineModel, features: Sequence[str], path: str | None = None
) -> DataFrame:
    """One row per feature: its importance in the forest, the tree count and where the model is saved."""
    rf = model.stages[-1]
    importances = rf.featureImportances.toArray()
    rows = [
        (name, float(imp), int(rf.getNumTrees), int(rf.totalNumNodes), path)
        for name, imp in zip(features, importances)
    ]
    return spark.createDataFrame(
        rows, "feature string, importance double, n_trees int, total_nodes int, model_path string"
    )


def _table(spark: SparkSession, data_dir: str, cutoff: dt.date) -> DataFrame:
    return training_table(read_log(spark, data_dir), cutoff)


def run_train_validation_split(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return train_validation_split(_table(spark, data_dir, cutoff))


def run_kfold_assign(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return kfold_assign(_table(spark, data_dir, cutoff))


def run_holdout_accuracy(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return holdout_accuracy(_table(spark, data_dir, cutoff))


def run_holdout_confusion(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return holdout_confusion(_table(spark, data_dir, cutoff))


def run_targeting_lift(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return targeting_lift(documented_training_table(read_log(spark, data_dir), cutoff))


def run_model_selection(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return cross_validate(_table(spark, data_dir, cutoff))


def run_train_naive_bayes(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return naive_bayes_parameters(_table(spark, data_dir, cutoff))


def run_train_logistic_regression(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return logistic_coefficients(_table(spark, data_dir, cutoff))
