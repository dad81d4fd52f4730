"""Jobs over LibSVM example lines (table ``svm_lines``): parse, profile, scale, train, evaluate.

The LibSVM examples carry 12 features. Every job parses the raw lines with the same rules,
so a repeated line counts each time and only well-formed lines are used.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import classifiers, linear, metrics, stats
from churnkit.operators.calibration import calibration_steps
from churnkit.operators.scaling import Standardizer, fit_standardizer
from churnkit.functions.hashing import unit_hash
from churnkit.functions.vectors import sigmoid, to_vector
from churnkit.operators.split import split_column
from churnkit.operators.subsets import Subset, fold_scalings, holdout_quality, train_subsets
from churnkit.operators.tree_rules import leaf_id, leaf_rules
from churnkit.session import read_table, small_result, work_dir
from churnkit.sources import libsvm

WIDTH = 12
SEED = 11


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "svm_lines")


def valid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, label, features (12 values) of every valid line."""
    return libsvm.parse_libsvm_lines(_lines(spark, data_dir), WIDTH)


def parse_libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_examples(spark, data_dir)


def libsvm_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return libsvm.libsvm_quarantine(_lines(spark, data_dir), WIDTH)


def train_test_split(spark: SparkSession, data_dir: str, train_weight: float = 0.7,
                     seed: int = SEED) -> DataFrame:
    """line_id, label, split ('train' or 'test') by the keyed hash of the line id."""
    ex = valid_examples(spark, data_dir)
    return ex.select("line_id", "label",
                     split_column(F.col("line_id"), train_weight, seed).alias("split"))


def svm_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.column_stats(valid_examples(spark, data_dir), "features", WIDTH)


def svm_feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = valid_examples(spark, data_dir).persist()
    pear = stats.feature_label_pearson(ex, "features", "label", WIDTH)
    spear = stats.feature_label_spearman(ex, "features", "label", WIDTH)
    return small_result(pear.join(spear, "feature_index").orderBy("feature_index"), ex)


def fitted_scaling(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Standardizer]:
    ex = valid_examples(spark, data_dir)
    return ex, fit_standardizer(ex, "features", WIDTH)


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dimension centred and scaled by the mean and sample deviation over all rows."""
    ex, scaler = fitted_scaling(spark, data_dir)
    return scaler.transform(ex)


def _standardized(spark: SparkSession, data_dir: str):
    ex, scaler = fitted_scaling(spark, data_dir)
    return scaler.transform(ex), scaler


def logistic_model(spark: SparkSession, data_dir: str, with_trace: bool = False):
    data, scaler = _standardized(spark, data_dir)
    model = linear.train_gradient_descent(data, linear.LOGISTIC, steps=20, width=WIDTH,
                                          with_trace=with_trace)
    return data, scaler, model


def logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of 20 full-batch logistic steps on the standardized examples."""
    _, _, model = logistic_model(spark, data_dir)
    return linear.weights_frame(spark, model)


def logistic_gd_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, model = logistic_model(spark, data_dir, with_trace=True)
    return linear.trace_frame(spark, model)


def svm_model(spark: SparkSession, data_dir: str):
    data, _ = _standardized(spark, data_dir)
    model = linear.train_gradient_descent(data, linear.HINGE, steps=20, width=WIDTH)
    return data, model


def svm_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = svm_model(spark, data_dir)
    return linear.weights_frame(spark, model)


def svm_gd_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and exact areas of the 20-step SVM, scored by its margins."""
    data, model = svm_model(spark, data_dir)
    scored = model.transform(data).persist()
    acc = metrics.accuracy_and_error(scored).select("n_rows", "accuracy")
    areas = metrics.curve_areas(scored, (), "label", "margin").select(
        F.col("area_under_roc").alias("roc_score"), F.col("area_under_pr").alias("pr_score")
    )
    row_a, row_b = acc.first(), areas.first()
    scored.unpersist()
    return spark.createDataFrame(
        [(row_a["n_rows"], row_a["accuracy"], row_b["roc_score"], row_b["pr_score"])],
        "n_rows bigint, accuracy double, roc_score double, pr_score double",
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, label, probability, prediction of the 20-step logistic model."""
    data, _, model = logistic_model(spark, data_dir)
    return model.transform(data).select("line_id", "label", "probability", "prediction")


def accuracy_and_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy_and_error(batch_predict(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(batch_predict(spark, data_dir))


def _two_areas(scored: DataFrame):
    """Areas with probability and with the 0/1 prediction as score, in one pass."""
    long = scored.select(
        "label",
        F.explode(F.array(
            F.struct(F.lit("score").alias("by"), F.col("probability").alias("s")),
            F.struct(F.lit("prediction").alias("by"), F.col("prediction").alias("s")),
        )).alias("e"),
    ).select("label", "e.by", "e.s")
    rows = {r["by"]: r for r in metrics.curve_areas(long, ["by"], "label", "s").collect()}

    def get(by: str, col: str):
        return rows[by][col] if by in rows else None

    return get


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    get = _two_areas(batch_predict(spark, data_dir))
    return spark.createDataFrame(
        [(get("score", "area_under_roc"), get("prediction", "area_under_roc"))],
        "roc_score double, roc_prediction double",
    )


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    get = _two_areas(batch_predict(spark, data_dir))
    return spark.createDataFrame(
        [(get("score", "area_under_pr"), get("prediction", "area_under_pr"))],
        "pr_score double, pr_prediction double",
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(batch_predict(spark, data_dir), "label", "probability")


def approx_area_under_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binned_roc(batch_predict(spark, data_dir), "label", "probability", 1000)


def logistic_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized logistic weights without intercept at the likelihood optimum."""
    data, _ = _standardized(spark, data_dir)
    model = classifiers.fit_logistic_lbfgs(data)
    w = model.coefficients.toArray().tolist()
    return spark.createDataFrame([(j + 1, float(v)) for j, v in enumerate(w)],
                                 "feature_index int, weight double")


def _split(ex: DataFrame, train_weight: float) -> tuple[DataFrame, DataFrame]:
    tagged = ex.withColumn("split", split_column(F.col("line_id"), train_weight, SEED))
    return (tagged.filter(F.col("split") == "train"), tagged.filter(F.col("split") == "test"))


def holdout_model(spark: SparkSession, data_dir: str):
    """The 50-step unscaled logistic model on the 60/40 split, with its split rows."""
    ex = valid_examples(spark, data_dir)
    train, test = _split(ex, 0.6)
    model = linear.train_gradient_descent(train, linear.LOGISTIC, steps=50, width=WIDTH)
    return ex, train, test, model


def holdout_metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and accuracy of the 50-step model on its 'train' and 'test' rows."""
    ex, _, _, model = holdout_model(spark, data_dir)
    return holdout_metrics_by_split_from(ex, model)


def logistic_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, test error and test accuracy of the 50-step unscaled model (60/40 split)."""
    ex, train, test, model = holdout_model(spark, data_dir)
    by_split = {r["split"]: r for r in holdout_metrics_by_split_from(ex, model).collect()}
    tr, te = by_split.get("train"), by_split.get("test")
    return spark.createDataFrame(
        [(tr["n_rows"] if tr else 0, te["n_rows"] if te else 0, model.steps_run,
          [float(w) for w in model.weights],
          te["error_rate"] if te else None, te["accuracy"] if te else None)],
        "n_train bigint, n_test bigint, steps_run int, weights array<double>, "
        "test_error double, test_accuracy double",
    )


def holdout_metrics_by_split_from(ex: DataFrame, model: linear.LinearModel) -> DataFrame:
    tagged = ex.withColumn("split", split_column(F.col("line_id"), 0.6, SEED))
    return model.transform(tagged).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("error_rate"),
    ).withColumn("accuracy", F.lit(1.0) - F.col("error_rate"))


def logistic_lbfgs_job(spark: SparkSession, data_dir: str,
                       model_dir: str | None = None) -> DataFrame:
    """Fit on the 60/40 training rows, save, reload, and score the test rows with the reload."""
    from pyspark.ml.classification import LogisticRegressionModel

    ex = valid_examples(spark, data_dir)
    train, test = _split(ex, 0.6)
    fitted = classifiers.fit_logistic_lbfgs(train)
    path = model_dir or work_dir(spark, "lbfgs-model")
    fitted.write().save(path)
    reloaded = LogisticRegressionModel.load(path)
    scored = classifiers.score_with_ml_model(reloaded, test)
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("err"),
    ).first()
    w = [float(v) for v in reloaded.coefficients.toArray()]
    return spark.createDataFrame([(row["n"], w, row["err"])],
                                 "n_test bigint, weights array<double>, test_error double")


def save_scoring_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the scaling and the 20-step logistic model and save both under ``path``."""
    _, scaler, model = logistic_model(spark, data_dir)
    scaler.save(spark, f"{path}/scaling")
    model.save(spark, f"{path}/logistic")


def score_with_saved_model(spark: SparkSession, examples: DataFrame, path: str) -> DataFrame:
    """Scale raw features and score them with a saved model; reads only the model folder."""
    scaler = Standardizer.load(spark, f"{path}/scaling")
    model = linear.LinearModel.load(spark, f"{path}/logistic")
    return model.transform(scaler.transform(examples))


def model_save_reload_score(spark: SparkSession, data_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    path = model_dir or work_dir(spark, "scoring-model")
    save_scoring_model(spark, data_dir, path)
    scored = score_with_saved_model(spark, valid_examples(spark, data_dir), path)
    return scored.select("line_id", "probability", "prediction")


def naive_bayes_model(spark: SparkSession, data_dir: str):
    ex = valid_examples(spark, data_dir)
    return ex, classifiers.fit_naive_bayes(ex, WIDTH)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = naive_bayes_model(spark, data_dir)
    return classifiers.naive_bayes_frame(spark, model)


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    ex, model = naive_bayes_model(spark, data_dir)
    return model.transform(ex).select("line_id", "label", "score_1", "prediction")


def _holdout_report(scored: DataFrame, models_col: str, score_col: str) -> DataFrame:
    """Per model: n_test, accuracy, 0/1-prediction areas and raw-score areas (fractions).

    The scored test rows are persisted, so every model scores them once and all metrics read
    the same rows.
    """
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    long = scored.select(
        models_col, "label", "prediction",
        F.explode(F.array(
            F.struct(F.lit("prediction").alias("by"), F.col("prediction").alias("s")),
            F.struct(F.lit("score").alias("by"), F.col(score_col).alias("s")),
        )).alias("e"),
    ).select(models_col, "label", "prediction", "e.by", "e.s")
    areas = metrics.curve_areas(long, [models_col, "by"], "label", "s")
    pivoted = areas.groupBy(models_col).agg(
        F.max(F.when(F.col("by") == "prediction", F.col("area_under_pr"))).alias("area_under_pr"),
        F.max(F.when(F.col("by") == "prediction", F.col("area_under_roc"))).alias("area_under_roc"),
        F.max(F.when(F.col("by") == "score", F.col("area_under_pr"))).alias("pr_score"),
        F.max(F.when(F.col("by") == "score", F.col("area_under_roc"))).alias("roc_score"),
    )
    acc = scored.groupBy(models_col).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    return small_result(acc.join(pivoted, models_col), scored)


def naive_bayes_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = valid_examples(spark, data_dir)
    train, test = _split(ex, 0.7)
    model = classifiers.fit_naive_bayes(train, WIDTH)
    scored = model.transform(test).withColumn("model", F.lit("naive_bayes"))
    rep = _holdout_report(scored, "model", "score_1")
    return rep.select(
        "n_test", "accuracy",
        metrics.as_percent("area_under_pr").alias("area_under_pr"),
        metrics.as_percent("area_under_roc").alias("area_under_roc"),
        metrics.as_percent("roc_score").alias("roc_score"),
    )


def compare_linear_models(train: DataFrame, test: DataFrame, width: int,
                          key_col: str) -> DataFrame:
    """Train the two 20-step models and the converged logistic model; evaluate on test rows.

    ``train`` and ``test`` are already standardized. Test rows are scored once for all three
    models; one row per model with n_test, accuracy, 0/1-prediction areas and raw-score areas
    as percentages rounded to 4 decimals.
    """
    train = train.persist()
    sgd, svm = linear.train_gradient_descent_many(train, [linear.LOGISTIC, linear.HINGE],
                                                  steps=20, width=width)
    lbfgs = classifiers.fit_logistic_lbfgs(train)
    train.unpersist()
    f = F.col("features")
    lb_prob = classifiers.logistic_probability(lbfgs, f)
    scored = test.select(
        key_col, "label",
        F.explode(F.array(
            F.struct(F.lit("logistic_sgd").alias("model"), sgd.score(f).alias("s"),
                     sgd.predict(f).alias("p")),
            F.struct(F.lit("svm_sgd").alias("model"), svm.score(f).alias("s"),
                     svm.predict(f).alias("p")),
            F.struct(F.lit("logistic_lbfgs").alias("model"), lb_prob.alias("s"),
                     F.when(lb_prob > 0.5, 1.0).otherwise(0.0).alias("p")),
        )).alias("e"),
    ).select(key_col, "label", "e.model", F.col("e.s").alias("score"),
             F.col("e.p").alias("prediction"))
    rep = _holdout_report(scored, "model", "score")
    return rep.select(
        "model", "n_test", "accuracy",
        metrics.as_percent("area_under_pr").alias("area_under_pr"),
        metrics.as_percent("area_under_roc").alias("area_under_roc"),
        metrics.as_percent("pr_score").alias("pr_score"),
        metrics.as_percent("roc_score").alias("roc_score"),
    )


def _report_variances(examples: DataFrame, path: str) -> None:
    """Write the variance of every dimension to the ``variances`` folder of ``path``."""
    stats.vector_variance(examples, "features", WIDTH).write.parquet(f"{path}/variances")


def linear_model_comparison_job(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Standardize with training statistics, split 70/30, compare three linear models."""
    ex = valid_examples(spark, data_dir)
    _report_variances(ex, out_dir or work_dir(spark, "training-report"))
    train, test = _split(ex, 0.7)
    scaler = fit_standardizer(train, "features", WIDTH)
    return compare_linear_models(scaler.transform(train), scaler.transform(test), WIDTH,
                                 "line_id")


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rates by predicted probability: the best fit that never falls.

    Uses the 20-step logistic model of the comparison job and its test rows.
    """
    train, test = _split(valid_examples(spark, data_dir), 0.7)
    scaler = fit_standardizer(train, "features", WIDTH)
    model = linear.train_gradient_descent(scaler.transform(train), linear.LOGISTIC, 20, WIDTH)
    scored = scaler.transform(test).select("label", model.margin(F.col("features")).alias("margin"))
    return calibration_steps(scored, "margin", "label").select(
        "step", sigmoid(F.col("min_score")).alias("min_probability"), sigmoid(F.col("max_score")).alias("max_probability"),
        "n_rows", F.col("n_positive").alias("n_churned"), F.col("rate").alias("churn_rate"))


def decision_tree_model(spark: SparkSession, data_dir: str):
    ex = valid_examples(spark, data_dir)
    train, test = _split(ex, 0.7)
    scaler = fit_standardizer(train, "features", WIDTH)
    train_s, test_s = scaler.transform(train), scaler.transform(test)
    return ex, classifiers.fit_decision_tree(train_s), test_s


def decision_tree_job(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Entropy tree of depth 4 on standardized rows; holdout accuracy and 0/1 areas."""
    ex, model, test = decision_tree_model(spark, data_dir)
    _report_variances(ex, out_dir or work_dir(spark, "training-report"))
    scored = classifiers.score_with_ml_model(model, test).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)
    ).withColumn("model", F.lit("decision_tree"))
    rep = _holdout_report(scored, "model", "probability")
    return rep.select(
        "model", "n_test", "accuracy",
        metrics.as_percent("area_under_pr").alias("area_under_pr"),
        metrics.as_percent("area_under_roc").alias("area_under_roc"),
    )


def decision_tree_structure(spark: SparkSession, data_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    """The fitted tree as rules, read back from the saved model's node table."""
    _, model, _ = decision_tree_model(spark, data_dir)
    path = model_dir or work_dir(spark, "tree-model")
    model.write().save(path)
    return classifiers.tree_nodes(spark, path)


def logistic_cross_validation_job(spark: SparkSession, data_dir: str, folds: int = 5,
                                  steps: tuple[int, ...] = (20, 50)) -> DataFrame:
    """Held-out quality of every number of training steps in every fold, and the one to choose.

    Each fold is scaled and trained on the other folds only. The number of steps with the least
    mean log loss over the folds is chosen, the smaller one in a tie.
    """
    fold = F.floor(unit_hash(F.col("line_id"), SEED) * folds).cast("int") + 1
    ex = valid_examples(spark, data_dir).select("label", "features", fold.alias("fold")).persist()
    scalings = fold_scalings(ex, "features", "fold", WIDTH)
    subsets = {k: Subset(F.col("fold") != k, scaling) for k, scaling in scalings.items()}
    if not subsets:
        return spark.createDataFrame([], _CROSS_VALIDATION)
    models = dict(zip(subsets, train_subsets(ex, list(subsets.values()), steps)))
    y = F.col("label")
    margin = lambda k, n: F.when(F.col("fold") == k, subsets[k].margin(F.col("features"), models[k][n].weights))
    quality = ex.agg(*[holdout_quality(margin(k, n), y).alias(f"{n}_{k}") for n in steps for k in subsets]).first()
    ex.unpersist()
    loss = {n: sum(quality[f"{n}_{k}"]["log_loss"] for k in subsets) for n in steps}
    chosen = min(steps, key=lambda n: (loss[n], n))
    rows = [(n, k, models[k][n].steps_run, *quality[f"{n}_{k}"], n == chosen) for n in steps for k in subsets]
    return spark.createDataFrame(rows, _CROSS_VALIDATION)


_CROSS_VALIDATION = ("max_steps int, fold int, steps_run int, n_test bigint, accuracy double, "
                     "log_loss double, chosen boolean")


def tree_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule of every leaf of the decision tree, and how it does on the held-out examples."""
    train, test = _split(valid_examples(spark, data_dir), 0.7)
    scaler = fit_standardizer(train, "features", WIDTH)
    leaves = leaf_rules(classifiers.fit_decision_tree(scaler.transform(train)), scaler)
    found = test.groupBy(leaf_id(leaves, F.col("features")).alias("leaf_id")).agg(
        F.count(F.lit(1)).alias("n_test"), F.sum("label").alias("positive"))
    rules = spark.createDataFrame(
        [(k, leaf.lower, leaf.upper, leaf.prediction) for k, leaf in enumerate(leaves)],
        "leaf_id int, lower array<double>, upper array<double>, prediction double")
    right = F.when(F.col("prediction") == 1, F.col("positive")).otherwise(F.col("n_test") - F.col("positive"))
    return rules.join(F.broadcast(found), "leaf_id", "left").select(
        *rules.columns, F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        (right / F.col("n_test")).alias("accuracy"))


def pipeline_save_reload_score(spark: SparkSession, data_dir: str,
                               model_dir: str | None = None) -> DataFrame:
    """Fit scaling and the 20-step logistic model as one Spark ML pipeline, save and reload it,
    and score every example with the reloaded pipeline: line_id, label, probability, prediction."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import StandardScaler

    from churnkit.operators.estimators import GradientDescentClassifier

    ex = valid_examples(spark, data_dir).select("line_id", "label", to_vector(F.col("features")).alias("vector")).persist()
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="vector", outputCol="scaled")
    classifier = GradientDescentClassifier(featuresCol="scaled", scoreCol="probability")
    path = model_dir or work_dir(spark, "pipeline-model")
    Pipeline(stages=[scaler, classifier]).fit(ex).write().save(path)
    ex.unpersist()
    scored = PipelineModel.load(path).transform(ex)
    return scored.select("line_id", "label", "probability", "prediction")
