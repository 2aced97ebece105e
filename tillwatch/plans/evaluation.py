"""Model evaluation and threshold selection reports, computed from stored hold-out scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators import curves, metrics, tiers
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.metrics import STANDARD_THRESHOLDS, is_probability
from tillwatch.operators.tiers import DEPLOYED_CASCADE, TIER1, TIER2
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.literals import create_literal_df

MODEL_SCORES = {"tier1": TIER1, "tier2": TIER2}
REPORT_THRESHOLDS = (0.5, 0.8, 0.9)
PRECISION_TARGETS = (0.90, 0.95, 0.98, 0.99, 0.995, 0.999)
RECALL_TARGETS = (tiers.CHALLENGE_RECALL, tiers.HIGH_RECALL)
SCORE_QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99, "q999": 0.999}

_OPERATING_POINT_COLUMNS = ("threshold", "tp", "fp", "precision", "recall")


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = Dataset(spark, data_dir).holdout_scores()
    return scores_df.filter(F.col("true_label").isin(0, 1)).withColumnRenamed(
        "true_label", LABEL
    )


def _load_model_scores(spark: SparkSession, data_dir: str, score: str) -> DataFrame:
    return (
        _load_labelled_scores(spark, data_dir)
        .filter(is_probability(F.col(score)))
        .select(LABEL, F.col(score).alias("score"))
    )


def _unpivot_model_scores(df: DataFrame, id_cols: list[str]) -> DataFrame:
    score_cols = [F.col(score).alias(model) for model, score in MODEL_SCORES.items()]
    return df.unpivot(id_cols, score_cols, "model", "score").filter(
        is_probability(F.col("score"))
    )


def _load_complete_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_labelled_scores(spark, data_dir).filter(
        is_probability(F.col(TIER1)) & is_probability(F.col(TIER2))
    )


def _load_trial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = (
        Dataset(spark, data_dir).trial_scores().filter(is_probability(F.col("score")))
    )
    return scores_df.join(_load_labelled_scores(spark, data_dir), "id").select(
        "trial", "score", LABEL
    )


def _fill_missing_models(
    report: DataFrame, zero_if_absent: tuple[str, ...] = ()
) -> DataFrame:
    """Ensure the report has a row for every model, including those with no valid scores."""
    models_df = create_literal_df(
        report.sparkSession, [(model,) for model in MODEL_SCORES], "model string"
    )
    return models_df.join(report, "model", "left").fillna(0, zero_if_absent)


def _aggregate_to_rows(
    df: DataFrame,
    name: str,
    aggregates: Mapping[object, Column],
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Compute struct-valued aggregates in one pass and explode them into rows, labelled in column ``name``."""
    row_structs = F.array(
        *[
            F.struct(F.lit(label).alias(name), expr.alias("pick"))
            for label, expr in aggregates.items()
        ]
    )
    return (
        df.groupBy(*keys)
        .agg(row_structs.alias("lines"))
        .select(*keys, F.inline("lines"))
        .select(name, *keys, "pick.*")
    )


def _cast_to_threshold_type(report: DataFrame, column: str) -> DataFrame:
    return report.withColumn(column, F.col(column).cast(metrics.THRESHOLD_TYPE))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its deployed threshold."""
    deployed_thresholds = {"tier1": DEPLOYED_CASCADE.th1, "tier2": DEPLOYED_CASCADE.th2}
    confusion_df = metrics.compute_confusion_matrix(
        _unpivot_model_scores(_load_labelled_scores(spark, data_dir), [LABEL]),
        list(deployed_thresholds.values()),
        ["model"],
    )
    thresholds_df = create_literal_df(
        spark, deployed_thresholds.items(), "model string, threshold double"
    )
    return (
        thresholds_df.join(confusion_df, thresholds_df.columns, "left")
        .select(*thresholds_df.columns, "tn", "fp", "fn", "tp")
        .fillna(0)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the blocking model's per-class and average precision, recall and F1, plus accuracy, at three thresholds."""
    confusion_df = metrics.compute_confusion_matrix(
        _load_model_scores(spark, data_dir, TIER1), REPORT_THRESHOLDS
    )
    return _cast_to_threshold_type(
        metrics.build_classification_report(confusion_df), "threshold"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blocking model's confusion counts, precision, recall and F1 at each standard threshold."""
    sweep_df = metrics.compute_confusion_matrix(
        _load_model_scores(spark, data_dir, TIER1), STANDARD_THRESHOLDS
    )
    return _cast_to_threshold_type(sweep_df, "threshold").select(
        "threshold", "tp", "fp", "fn", "precision", "recall", "f1"
    )


def first_threshold_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's lowest standard threshold that meets the block precision target, or nulls if none does."""
    sweep_df = metrics.compute_confusion_matrix(
        _unpivot_model_scores(_load_labelled_scores(spark, data_dir), [LABEL]),
        STANDARD_THRESHOLDS,
        ["model"],
    )
    operating_points_df = sweep_df.groupBy("model").agg(
        metrics.lowest_threshold_at_precision(tiers.BLOCK_PRECISION).alias("pick")
    )
    return _cast_to_threshold_type(
        _fill_missing_models(operating_points_df.select("model", "pick.*")), "threshold"
    ).select("model", *_OPERATING_POINT_COLUMNS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blocking model's exact precision-recall curve, with a point at every distinct score."""
    return curves.compute_exact_curve(
        _load_model_scores(spark, data_dir, TIER1)
    ).select(*_OPERATING_POINT_COLUMNS, "f1")


def pr_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the blocking model's precision-recall curve at 100 roughly even recall steps, for plotting."""
    curve_df = curves.compute_approx_curve(
        _load_model_scores(spark, data_dir, TIER1), steps=100
    )
    return curve_df.select(
        F.col("step").alias("recall_percent"), *_OPERATING_POINT_COLUMNS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, the step-wise area under its precision-recall curve."""
    curve_df = curves.compute_exact_curve(
        _unpivot_model_scores(_load_labelled_scores(spark, data_dir), [LABEL]),
        ["model"],
    )
    report_df = curve_df.groupBy("model").agg(
        F.sum(F.col("frauds") + F.col("innocents")).alias("row_cnt"),
        F.sum("frauds").alias("fraud_cnt"),
        curves.mean_precision().alias("average_precision"),
    )
    return _fill_missing_models(
        report_df, zero_if_absent=("row_cnt", "fraud_cnt", "average_precision")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve; null if either class is missing."""
    curve_df = curves.compute_exact_curve(
        _unpivot_model_scores(_load_labelled_scores(spark, data_dir), [LABEL]),
        ["model"],
    )
    report_df = curve_df.groupBy("model").agg(
        F.sum("frauds").alias("fraud_cnt"),
        F.sum("innocents").alias("innocent_cnt"),
        curves.area_under_roc().alias("roc_auc"),
    )
    return _fill_missing_models(report_df, zero_if_absent=("fraud_cnt", "innocent_cnt"))


def top_suspicious(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the blocking model's highest-scoring transactions with their true labels. Ties are broken by lowest id."""
    sort_order = [F.desc(TIER1), F.asc("id")]
    top_df = (
        Dataset(spark, data_dir)
        .holdout_scores()
        .filter(is_probability(F.col(TIER1)))
        .orderBy(*sort_order)
        .limit(places)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "id",
        TIER1,
        "true_label",
    )


def recall_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocking model's best recall and corresponding threshold at each precision target."""
    operating_points = {
        target: curves.best_recall_point(target) for target in PRECISION_TARGETS
    }
    report_df = _aggregate_to_rows(
        curves.compute_exact_curve(_load_model_scores(spark, data_dir, TIER1)),
        "target_precision",
        operating_points,
    )
    return _cast_to_threshold_type(report_df, "target_precision").select(
        "target_precision", *_OPERATING_POINT_COLUMNS
    )


def precision_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the challenge model's best precision and corresponding threshold at each recall target."""
    operating_points = {
        target: curves.best_precision_point(target) for target in RECALL_TARGETS
    }
    report_df = _aggregate_to_rows(
        curves.compute_exact_curve(_load_model_scores(spark, data_dir, TIER2)),
        "target_recall",
        operating_points,
    )
    return _cast_to_threshold_type(report_df, "target_recall").select(
        "target_recall", *_OPERATING_POINT_COLUMNS
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blocking model's threshold with the highest F1, both overall and strictly below the deployed threshold."""
    operating_points = {
        "all": curves.best_f1(),
        "below_tier1": curves.best_f1(below=DEPLOYED_CASCADE.th1),
    }
    return _aggregate_to_rows(
        curves.compute_exact_curve(_load_model_scores(spark, data_dir, TIER1)),
        "scope",
        operating_points,
    ).select("scope", *_OPERATING_POINT_COLUMNS, "f1")


def tier_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block, challenge or pass decision for every transaction at the deployed thresholds."""
    scores_df = Dataset(spark, data_dir).holdout_scores()
    return scores_df.select(
        "id",
        DEPLOYED_CASCADE.is_severe_fraud().alias("is_severe_fraud"),
        DEPLOYED_CASCADE.is_fraud().alias("is_fraud"),
        DEPLOYED_CASCADE.decision().alias("decision"),
    )


def tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detection and false positive metrics for each tier at the deployed thresholds."""
    return tiers.build_operating_report(
        _load_complete_scores(spark, data_dir), DEPLOYED_CASCADE
    )


def calibrate_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate both thresholds under two policies and compare the resulting tiers.

    Both use the same block threshold. ``recall_90`` challenges on the tier 2 model at its recall target.
    ``best_f1`` needs no second model: it challenges on the tier 1 model at its best F1 below the block threshold.
    """
    scores_df = _load_complete_scores(spark, data_dir)
    curves_df = tiers.compute_tier_curves(scores_df)
    recall_cascade = tiers.calibrate(curves_df)
    f1_threshold_df = curves_df.filter(F.col("model") == TIER1).agg(
        curves.best_f1(below=recall_cascade.th1)["threshold"]
    )
    f1_cascade = tiers.Cascade(
        recall_cascade.th1, f1_threshold_df.first()[0], second_score=TIER1
    )

    def build_policy_report(policy: str, cascade: tiers.Cascade) -> DataFrame:
        return tiers.build_operating_report(scores_df, cascade).select(
            F.lit(policy).alias("policy"),
            "tier",
            *cascade.thresholds(),
            "txn_cnt",
            "fraud_cnt",
            "precision",
            "recall",
        )

    return build_policy_report("recall_90", recall_cascade).union(
        build_policy_report("best_f1", f1_cascade)
    )


def score_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model's scores: count, mean, maximum and approximate quantiles with rank error within 0.0001."""
    quantiles = F.percentile_approx(
        "score", list(SCORE_QUANTILES.values()), accuracy=20_000
    )
    scores_df = _unpivot_model_scores(Dataset(spark, data_dir).holdout_scores(), [])
    report_df = scores_df.groupBy("model").agg(
        F.count("*").alias("score_cnt"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        *[quantiles[index].alias(name) for index, name in enumerate(SCORE_QUANTILES)],
    )
    return _fill_missing_models(report_df, zero_if_absent=("score_cnt",))


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tuning trial's ROC AUC to within 0.002 and its average precision to within 0.01."""
    return curves.estimate_ranking_metrics(_load_trial_scores(spark, data_dir), "trial")


def trial_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top tuning trials on three leaderboards, with metrics rounded to four decimal places.

    ``block`` and ``challenge`` rank by precision and then recall at a strict threshold. ``f1``
    ranks by F1 at 0.9 and then at 0.95. Remaining ties are broken by ascending trial name.
    """
    leaderboard_thresholds = {"block": 0.995, "challenge": 0.99, "f1": 0.9}
    tie_breaking_threshold = 0.95
    metric_names = ("precision", "recall", "f1")
    confusion_df = metrics.compute_confusion_matrix(
        _load_trial_scores(spark, data_dir),
        [*leaderboard_thresholds.values(), tie_breaking_threshold],
        ["trial"],
    )
    tie_breaking_f1 = F.max(
        F.when(F.col("threshold") == tie_breaking_threshold, F.col("f1"))
    )
    entries_df = (
        confusion_df.withColumns(
            {metric: metrics.rounded_rate(metric) for metric in metric_names}
        )
        .withColumn("second_f1", tie_breaking_f1.over(Window.partitionBy("trial")))
        .join(
            create_literal_df(
                spark, leaderboard_thresholds.items(), "board string, threshold double"
            ),
            "threshold",
        )
    )
    is_f1_leaderboard = F.col("board") == "f1"
    ranking_window = Window.partitionBy("board").orderBy(
        F.when(is_f1_leaderboard, F.col("f1")).otherwise(F.col("precision")).desc(),
        F.when(is_f1_leaderboard, F.col("second_f1")).otherwise(F.col("recall")).desc(),
        "trial",
    )
    ranked_df = entries_df.select(
        "board",
        F.row_number().over(ranking_window).alias("place"),
        "trial",
        "tp",
        "fp",
        *metric_names,
    )
    return ranked_df.filter(F.col("place") <= places)


def select_best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each tuning trial at its optimal threshold under three objectives, and flag the best trial per objective."""

    def extract_metric_and_threshold(point: Column, metric: str) -> Column:
        return F.struct(
            point[metric].alias("metric"), point["threshold"].alias("threshold")
        )

    objectives = {
        "recall_at_precision": extract_metric_and_threshold(
            curves.best_recall_point(tiers.BLOCK_PRECISION), "recall"
        ),
        "precision_at_recall": extract_metric_and_threshold(
            curves.best_precision_point(tiers.HIGH_RECALL), "precision"
        ),
        "f1": extract_metric_and_threshold(curves.best_f1(), "f1"),
    }
    curve_df = curves.compute_exact_curve(
        _load_trial_scores(spark, data_dir), ["trial"]
    ).filter(F.col("fraud_cnt") > 0)
    rank = F.row_number().over(
        Window.partitionBy("objective").orderBy(F.desc("metric"), "trial")
    )
    return _aggregate_to_rows(
        curve_df, "objective", objectives, keys=("trial",)
    ).withColumn("chosen", (rank == 1) & F.col("metric").isNotNull())
