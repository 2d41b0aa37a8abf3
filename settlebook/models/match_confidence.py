"""Estimate the probability that a proposed match is correct, using manual reviews as labels."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.text import words
from settlebook.models.training import report_metrics, save_model, split_role
from settlebook.operators.payouts import expected_payouts
from settlebook.session import run_concurrently
from settlebook.sources.sinks import write_table
from settlebook.sources.storage import materialize, resolve_output_folder
from settlebook.sources.tables import read_tables


def pair_features(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Add the amount difference `gap` and feature array `inputs` to bank movement/batch pairs."""
    feature_exprs = [
        "gap is null",
        f"gap < {settings.ok_tolerance}",
        "gap < 1",
        f"abs(gap - {settings.fee}) <= {settings.fee_tolerance}",
        f"abs(gap - {settings.fee}) < {settings.ok_tolerance}",
        f"gap > {settings.max_diff}",
        "log1p(gap)",
        "double(gap) / (abs(total) + abs(expected_amount) + 1)",
        "total < expected_amount",
        "total < 0",
        "posted_on < pay_date",
        "posted_on > pay_date",
        f"posted_on > pay_date and gap < {settings.ok_tolerance}",
        "classification = platform",
        "size(array_intersect(memo_words, branch_words)) / (size(branch_words) + 1)",
        "if(arrays_overlap(memo_words, branch_words), 0, log1p(size(memo_words)))",
    ]
    enriched = pairs.withColumns(
        {
            "gap": F.expr("cast(abs(total - expected_amount) as decimal(18,4))"),
            "memo_words": words(col("memo")),
            "branch_words": words(col("branch")),
        }
    )
    features_sql = ", ".join(f"coalesce(double({expr}), 0)" for expr in feature_exprs)
    return enriched.withColumn("inputs", F.expr(f"array({features_sql})"))


def _area_under_curve(tested: DataFrame, score: str) -> float:
    predictions = tested.selectExpr(
        "double(confirmed) as label", f"double({score}) as rawPrediction"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)


def match_confidence_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Score each reviewed deposit/batch pair with its probability of being confirmed.

    Fits a logistic regression on the amounts, the dates and whether the memo mentions the branch.
    All reviews are assumed to belong to the first platform in `settings`. Writes `model`, `scores`
    and `metrics` under `match_confidence`.
    """
    folder = f"{resolve_output_folder(spark, output, 'models')}/match_confidence"
    reviews, bank, orders, calendar = read_tables(
        spark,
        data_dir,
        "match_reviews",
        "bank_movements",
        "platform_orders",
        "treasury_calendar",
    )
    batches = expected_payouts(orders, calendar, settings)
    batches = batches.filter(col("platform") == settings.platforms[0]).selectExpr(
        "branch as seller",
        "batch_date as sold_on",
        "platform",
        "pay_date",
        "expected_amount",
    )
    pairs = reviews.join(
        bank.withColumnRenamed("platform", "classification"), "bank_id", "left"
    ).join(batches, F.expr("branch <=> seller and batch_date = sold_on"), "left")
    split_sql = split_role("confirmed in (0, 1)", "bank_id", "undecided")
    pairs = pair_features(pairs, settings).selectExpr(
        "review_id", split_sql, "gap", "confirmed", "inputs"
    )
    pairs = materialize(pairs, "reviewed").withColumn(
        "features", array_to_vector(col("inputs"))
    )

    training = pairs.filter("role = 'train'")
    if training.isEmpty():
        scored = pairs.withColumn("score", lit(0.5))
    else:
        estimator = LogisticRegression(
            labelCol="confirmed", regParam=0.003, maxIter=25, tol=1e-4
        )
        save_model(spark, estimator.fit(training), f"{folder}/model")
        scored = LogisticRegressionModel.load(f"{folder}/model").transform(pairs)
        scored = scored.withColumn("score", vector_to_array(col("probability"))[1])
    scored = write_table(
        scored.select("review_id", "role", "gap", "score", "confirmed"),
        f"{folder}/scores",
    )

    compute_auc = partial(_area_under_curve, scored.filter("role = 'test'"))
    model_auc, baseline_auc = run_concurrently(
        spark,
        partial(compute_auc, "score"),
        partial(compute_auc, "coalesce(-gap, double('-inf'))"),
    )
    report_metrics(spark, folder, test_auc=model_auc, gap_alone_auc=baseline_auc)
    return scored.drop("confirmed")
