"""Jobs over the two customer exports: validation, profiling, LibSVM export and training.

``cust_churn`` (first layout, 20 columns, label ``target``) and ``cust_monthly`` (second layout,
25 columns, label ``target2``; ``target1`` is another flag, not a feature) arrive with every
value as text. The jobs name columns by position, keep rows whose label is exactly '0' or '1',
parse features strictly, and quarantine the rest.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.operators import classifiers, linear, metrics, prepare, selection, stats
from churnkit.operators.scaling import fit_standardizer
from churnkit.operators.split import split_column
from churnkit.plans.libsvm_jobs import compare_linear_models
from churnkit.session import checkpoint_root, read_table, small_result, work_dir
from churnkit.sources import libsvm
from churnkit.sources.csv import read_export_csv, write_export_csv

# Column names of the first export, in file order.
CHURN_COLUMNS = (
    "uid", "recentdate", "dealpercent", "transoutpercent", "age", "rank", "creditcard",
    "paycredit", "cashhold", "salary", "channel", "licai", "fund", "security", "gold", "sex",
    "caifuchanpin", "qianli", "historicalarriverate", "target",
)
CHURN_LABEL = "target"
CHURN_FEATURES = tuple(c for c in CHURN_COLUMNS if c not in ("uid", CHURN_LABEL))

# Column names of the second export, in file order.
MONTHLY_COLUMNS = (
    "uid", "aum1806", "avg1", "re", "target1", "sig", "alert_flag", "target2", "achive_rate",
    "redate", "trx_percent", "zzbl", "zzh", "channel", "licai", "foundation", "baoxian", "gold",
    "cunkuan", "cash", "credit", "credit_pay", "qianli", "sex", "daifa",
)
MONTHLY_LABEL = "target2"
MONTHLY_FEATURES = tuple(c for c in MONTHLY_COLUMNS if c not in ("uid", "target1", MONTHLY_LABEL))

EXPORTS = {
    "cust_churn": (CHURN_COLUMNS, CHURN_LABEL, CHURN_FEATURES),
    "cust_monthly": (MONTHLY_COLUMNS, MONTHLY_LABEL, MONTHLY_FEATURES),
}


def raw_export(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    columns, _, _ = EXPORTS[source]
    return prepare.apply_schema(read_table(spark, data_dir, source), columns)


def export_vectors(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    _, label, features = EXPORTS[source]
    return prepare.labeled_vectors(raw_export(spark, data_dir, source), label, features)


def churn_labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_vectors(spark, data_dir, "cust_churn")


def monthly_labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_vectors(spark, data_dir, "cust_monthly")


def csv_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the monthly export as headered CSV files and write its labeled vectors as LibSVM.

    Returns uid, label and features of every usable record, read from the CSV folder.
    """
    folder = work_dir(spark, "csv-export")
    write_export_csv(read_table(spark, data_dir, "cust_monthly"), folder)
    raw = read_export_csv(spark, folder, MONTHLY_COLUMNS, line_breaks=True)
    vectors = prepare.labeled_vectors(raw, MONTHLY_LABEL, MONTHLY_FEATURES)
    libsvm.write_libsvm(vectors, work_dir(spark, "csv-vectors"))
    return vectors


def churn_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for source, (_, label, features) in EXPORTS.items():
        parts.append(prepare.row_failures(raw_export(spark, data_dir, source), source, label,
                                          features))
    return parts[0].unionByName(parts[1])


def target_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    churn = prepare.target_value_profile(raw_export(spark, data_dir, "cust_churn"),
                                         "cust_churn", [CHURN_LABEL])
    monthly = prepare.target_value_profile(raw_export(spark, data_dir, "cust_monthly"),
                                           "cust_monthly", ["target1", MONTHLY_LABEL])
    return churn.unionByName(monthly)


def column_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        prepare.column_parse_profile(raw_export(spark, data_dir, s), s, cols[1:])
        for s, (cols, _, _) in EXPORTS.items()
    ]
    return parts[0].unionByName(parts[1])


def customer_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [prepare.duplicate_report(raw_export(spark, data_dir, s), s) for s in EXPORTS]
    return parts[0].unionByName(parts[1])


def approx_distinct_feature_values(spark: SparkSession, data_dir: str,
                                   lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct raw values per column from mergeable HLL sketches, one pass per table.

    In its exact (coupon) mode for small cardinalities the sketch counts distinct hashes, so
    small counts come out exact.
    """
    parts = []
    for source, (columns, _, _) in EXPORTS.items():
        raw = raw_export(spark, data_dir, source)
        # the sketch skips empty strings, which are values of their own here
        est = raw.agg(F.array(*[
            F.struct(F.lit(c).alias("column"),
                     (F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k))
                      + F.max(F.when(F.col(c) == "", 1).otherwise(0))).alias("n_distinct_approx"))
            for c in columns
        ]).alias("s")).select(F.inline("s"))
        parts.append(est.select(F.lit(source).alias("source"), "column",
                                F.col("n_distinct_approx").cast("bigint")))
    return parts[0].unionByName(parts[1])


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of every monthly feature in one pass (rank error about 1e-4 n)."""
    vecs = monthly_labeled_vectors(spark, data_dir)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    f = F.col("features")
    cells = [
        F.struct(F.lit(name).alias("feature"),
                 F.percentile_approx(f[j], probs, accuracy).alias("q"))
        for j, name in enumerate(MONTHLY_FEATURES)
    ]
    per_feature = vecs.agg(F.array(*cells).alias("s")).select(F.inline("s"))
    return per_feature.select(
        "feature", F.posexplode("q").alias("i", "value")
    ).select("feature", F.round((F.col("i") + 1) / 10.0, 1).alias("p"), "value")


def _feature_names(width_names) -> F.Column:
    return F.create_map(*[v for j, n in enumerate(width_names) for v in (F.lit(j + 1), F.lit(n))])


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman of each monthly feature with the label, ranked by |pearson|."""
    vecs = monthly_labeled_vectors(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    width = len(MONTHLY_FEATURES)
    pear = stats.feature_label_pearson(vecs, "features", "label", width)
    spear = stats.feature_label_spearman(vecs, "features", "label", width)
    names = _feature_names(MONTHLY_FEATURES)
    both = pear.join(spear, "feature_index")
    # 22 rows: a tiny unpartitioned window
    order = Window.orderBy(F.col("pearson").isNull(), F.abs("pearson").desc(), "feature_index")
    return small_result(both.select(
        names[F.col("feature_index")].alias("feature"), "pearson", "spearman",
        F.row_number().over(order).cast("int").alias("strength_rank"),
    ), vecs)


def pearson_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    vecs = monthly_labeled_vectors(spark, data_dir)
    return stats.correlation_matrix(vecs, "features", MONTHLY_FEATURES, "pearson")


def ranked_monthly_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """label and features of the monthly vectors, each value replaced by its mean rank."""
    checkpoint_root(spark)
    # row ids are materialised once so every use of a row (exploded, ranked, reassembled)
    # sees the same id even if a task is retried
    vecs = monthly_labeled_vectors(spark, data_dir).select(
        F.struct(F.monotonically_increasing_id().alias("id"), "label").alias("_row"), "features"
    ).checkpoint(eager=True)
    return stats.rank_features(vecs, "_row", "features").select("_row.label", "features")


def spearman_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of mean ranks for every pair of monthly features."""
    # the matrix takes two passes; ranking takes far longer than reading ranks from disk
    ranked = ranked_monthly_vectors(spark, data_dir).persist(StorageLevel.DISK_ONLY)
    matrix = stats.correlation_matrix(ranked, "features", MONTHLY_FEATURES, "spearman")
    ranked.unpersist()
    return matrix


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares of every labeled input."""
    from churnkit.plans.libsvm_jobs import valid_examples

    sources = [
        valid_examples(spark, data_dir).select(F.lit("svm_lines").alias("source"), "label"),
        churn_labeled_vectors(spark, data_dir).select(F.lit("cust_churn").alias("source"), "label"),
        monthly_labeled_vectors(spark, data_dir).select(F.lit("cust_monthly").alias("source"),
                                                        "label"),
        read_table(spark, data_dir, "click_log").filter(F.col("clicked").isNotNull()).select(
            F.lit("click_log").alias("source"), F.col("clicked").alias("label")),
    ]
    union = sources[0]
    for s in sources[1:]:
        union = union.unionByName(s)
    counts = union.groupBy("source", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source"))
    )


def _profile_export(spark: SparkSession, data_dir: str, source: str, correlation: str,
                    out_dir: str | None, reports: dict | None) -> DataFrame:
    columns, label, features = EXPORTS[source]
    raw = raw_export(spark, data_dir, source)
    path = out_dir or work_dir(spark, f"{source}-export")
    kept = prepare.binary_target_rows(raw, label, f"{source}_export")
    failures = prepare.row_failures(kept, source, label, features)
    failures.write.mode("errorifexists").parquet(f"{path}/quarantine")
    vecs = prepare.labeled_vectors(raw, label, features).persist(StorageLevel.MEMORY_AND_DISK)
    libsvm.write_libsvm(vecs, f"{path}/libsvm")
    dropped = raw.filter(~prepare.binary_target(label) | F.col(label).isNull())
    dropped.agg(F.count("*").alias("n_rows")).write.parquet(f"{path}/dropped_for_target")
    if reports is not None:
        reports["export_dir"] = path
        reports["quarantine"] = spark.read.parquet(f"{path}/quarantine")
        reports["dropped_for_target"] = spark.read.parquet(f"{path}/dropped_for_target").first()[0]
    width = len(features)
    profile = stats.column_stats(vecs, "features", width, features)
    if correlation == "pearson":
        corr = stats.feature_label_pearson(vecs, "features", "label", width)
    else:
        corr = stats.feature_label_spearman(vecs, "features", "label", width)
    return small_result(profile.join(corr, "feature_index").select(
        "feature", F.col("feature_index").alias("position"), "n_rows", "mean", "variance",
        "num_nonzeros", "norm_l2", "max", correlation,
    ), vecs)


def churn_profile_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             reports: dict | None = None) -> DataFrame:
    """First export to LibSVM, with per-feature statistics and Pearson to the label."""
    return _profile_export(spark, data_dir, "cust_churn", "pearson", out_dir, reports)


def churn_monthly_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             reports: dict | None = None) -> DataFrame:
    """Second export to LibSVM, with per-feature statistics and Spearman to the label."""
    return _profile_export(spark, data_dir, "cust_monthly", "spearman", out_dir, reports)


def libsvm_export_roundtrip(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the monthly vectors as LibSVM and read the folder back with all 22 features."""
    path = out_dir or work_dir(spark, "monthly-libsvm")
    libsvm.write_libsvm(monthly_labeled_vectors(spark, data_dir), path)
    return libsvm.read_libsvm(spark, path, len(MONTHLY_FEATURES))


def _uid_split(vecs: DataFrame) -> DataFrame:
    return vecs.withColumn("split", split_column(F.col("uid"), 0.7, 11))


def monthly_logistic_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with intercept on the monthly vectors, split by customer."""
    # the fit keeps its own copy of the training rows in memory, so the parsed rows wait on disk
    vecs = _uid_split(monthly_labeled_vectors(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    train = vecs.filter(F.col("split") == "train")
    test = vecs.filter(F.col("split") == "test")
    width = len(MONTHLY_FEATURES)
    scaler = fit_standardizer(train, "features", width)
    train_s, test_s = scaler.transform(train), scaler.transform(test)
    model = classifiers.fit_logistic_lbfgs(train_s, fit_intercept=True)
    prob = classifiers.logistic_probability(model, F.col("features"))
    scored = test_s.select("label", prob.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    acc = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")
                     ).first()
    roc = metrics.curve_areas(scored, (), "label", "probability").first()
    n_train = train.count()
    vecs.unpersist()
    return spark.createDataFrame(
        [(n_train, acc["n"], float(model.intercept),
          [float(w) for w in model.coefficients.toArray()], acc["acc"],
          roc["area_under_roc"] if roc else None)],
        "n_train bigint, n_test bigint, intercept double, weights array<double>, "
        "accuracy double, roc_score double",
    )


def monthly_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-model linear comparison on the monthly vectors, split by customer."""
    vecs = _uid_split(monthly_labeled_vectors(spark, data_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    train = vecs.filter(F.col("split") == "train")
    test = vecs.filter(F.col("split") == "test")
    width = len(MONTHLY_FEATURES)
    scaler = fit_standardizer(train, "features", width)
    return small_result(compare_linear_models(scaler.transform(train), scaler.transform(test), width, "uid"), vecs)


def churn_end_to_end_training(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              reports: dict | None = None) -> DataFrame:
    """Raw first export to four models compared on held-out customers.

    Quarantines unusable rows, writes the labeled vectors as LibSVM, splits by uid, fits the
    scaling on training rows only, then trains two 20-step models, the converged logistic model
    and an entropy tree of depth 4. One row per model: n_test, accuracy, roc_score (fraction,
    from the raw scores).
    """
    columns, label, features = EXPORTS["cust_churn"]
    width = len(features)
    raw = raw_export(spark, data_dir, "cust_churn")
    path = out_dir or work_dir(spark, "churn-training")
    prepare.row_failures(raw, "cust_churn", label, features).write.parquet(f"{path}/quarantine")
    vecs = prepare.labeled_vectors(raw, label, features)
    libsvm.write_libsvm(vecs, f"{path}/libsvm")
    if reports is not None:
        reports["export_dir"] = path
    tagged = _uid_split(vecs).persist(StorageLevel.MEMORY_AND_DISK)
    train = tagged.filter(F.col("split") == "train")
    test = tagged.filter(F.col("split") == "test")
    scaler = fit_standardizer(train, "features", width)
    train_s = scaler.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    test_s = scaler.transform(test)
    sgd, svm = linear.train_gradient_descent_many(train_s, [linear.LOGISTIC, linear.HINGE],
                                                  steps=20, width=width)
    lbfgs = classifiers.fit_logistic_lbfgs(train_s)
    tree = classifiers.fit_decision_tree(train_s)
    train_s.unpersist()
    f = F.col("features")
    lb = classifiers.logistic_probability(lbfgs, f)
    tree_scored = classifiers.score_with_ml_model(tree, test_s).select(
        "uid", "label", F.col("probability").alias("s"),
        F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("p"),
    )
    linear_scored = test_s.select(
        "uid", "label",
        F.explode(F.array(
            F.struct(F.lit("logistic_sgd").alias("model"), sgd.score(f).alias("s"),
                     sgd.predict(f).alias("p")),
            F.struct(F.lit("svm_sgd").alias("model"), svm.score(f).alias("s"),
                     svm.predict(f).alias("p")),
            F.struct(F.lit("logistic_lbfgs").alias("model"), lb.alias("s"),
                     F.when(lb > 0.5, 1.0).otherwise(0.0).alias("p")),
        )).alias("e"),
    ).select("uid", "label", "e.model", "e.s", "e.p")
    scored = linear_scored.unionByName(
        tree_scored.withColumn("model", F.lit("decision_tree"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    acc = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("p") == F.col("label")).cast("double")).alias("accuracy"),
    )
    areas = metrics.curve_areas(scored, ["model"], "label", "s").select(
        "model", F.col("area_under_roc").alias("roc_score"))
    return small_result(acc.join(areas, "model"), scored, tagged)


def churn_feature_selection(spark: SparkSession, data_dir: str, k: int = 5,
                            buckets: int = 10) -> DataFrame:
    """Bucket the churn features by deciles, then chi-square-select the k most label-bound.

    One row per feature: feature, position (1-based), statistic, dof, p_value, selected.
    """
    vecs = churn_labeled_vectors(spark, data_dir)
    width = len(CHURN_FEATURES)
    bucketed = selection.bucketize(vecs, "features", width, buckets)
    scores = selection.chisq_scores(bucketed, "features", "label", k)
    names = _feature_names(CHURN_FEATURES)
    return scores.select(
        names[F.col("position") + 1].alias("feature"),
        (F.col("position") + 1).alias("position"), "statistic", "dof", "p_value", "selected",
    )
