"""Early warning models that predict a student's course outcome from activity up to mid-term."""

from uuid import uuid4

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from semestra.functions.arithmetic import positive, sum_or_zero
from semestra.functions.labels import EXCELLENT, FAIL
from semestra.functions.weeks import (
    BLOCK_WEEKS,
    SPRING_2025,
    Term,
    week_to_block,
    build_week_mask,
)
from semestra.models.holdout import get_latest_model_path, held_out, report
from semestra.plans.enrolments import ENROLMENT_KEY, aggregate_enrolments
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import COUNTER_COLUMNS
from semestra.sources.scratch import materialise
from semestra.sources.tables import create_small_df

RISK_MODEL = "failure_risk"
GRADE_MODEL = "final_grade"
RECENT_WEEKS = 4
REG_PARAM = 1e-3

# One total per counter, plus recent events, logged weeks and active weeks.
FEATURE_COUNT = len(COUNTER_COLUMNS) + 3


def build_midterm_examples(logs: DataFrame, term: Term = SPRING_2025) -> DataFrame:
    """Build the model input: ``features`` and a nullable ``final_grade`` for each enrolment."""
    enrolments = aggregate_enrolments(
        logs, array(*build_midterm_features(term)).alias("early")
    )
    examples = materialise(
        enrolments.select(*ENROLMENT_KEY, held_out("userid"), "final_grade", "early")
    )
    return examples.withColumn("features", array_to_vector(col("early")))


def failure_risk(examples: DataFrame, target: Namespace) -> DataFrame:
    """Train the risk model and predict the probability of failing for each graded enrolment."""
    examples = examples.dropna(subset=["final_grade"])
    failed = col("final_grade") == FAIL
    estimator = LogisticRegression(regParam=REG_PARAM, maxIter=40, tol=1e-4)
    model_path = _train_and_save(estimator, examples, failed, target)
    scored = _with_risk(examples, model_path).withColumn("failed", failed)

    test_df = scored.filter("held_out").select(
        "risk", failed.cast("double").alias("label")
    )
    has_both_classes = test_df.select("label").distinct().count() == 2
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(test_df) if has_both_classes else None
    report(target, RISK_MODEL, {"area_under_roc": auc}, model_path)
    return scored.select(*ENROLMENT_KEY, "held_out", "failed", "risk")


def predicted_grades(examples: DataFrame, target: Namespace) -> DataFrame:
    """Train the grade model and predict a final grade for every enrolment, graded or not."""
    final_grade = col("final_grade")
    estimator = LinearRegression(regParam=REG_PARAM, solver="normal")
    model_path = _train_and_save(estimator, examples, final_grade, target)
    scored = _with_predicted_grade(examples, model_path)

    rmse = sqrt(avg((col("predicted_grade") - final_grade) ** 2))
    metrics = scored.filter("held_out").agg(rmse.alias("root_mean_squared_error"))
    report(target, GRADE_MODEL, metrics.first().asDict(), model_path)
    return scored.select(*ENROLMENT_KEY, "held_out", "final_grade", "predicted_grade")


def early_warnings(examples: DataFrame, model_namespace: Namespace) -> DataFrame:
    """Predict failure risk and final grade for ungraded enrolments using the saved models.

    This only runs inference, so it works on a term in progress that has no grades yet.
    """
    ungraded = examples.filter(isnull("final_grade"))
    scored = _with_risk(ungraded, get_latest_model_path(model_namespace, RISK_MODEL))
    scored = _with_predicted_grade(
        scored, get_latest_model_path(model_namespace, GRADE_MODEL)
    )
    return scored.select(*ENROLMENT_KEY, "risk", "predicted_grade")


def build_midterm_features(term: Term) -> list[Column]:
    """Build per-enrolment aggregates of activity volume, recency and consistency up to mid-term."""
    week = col("num_week")

    def log1p_sum(counter: str, condition: Column) -> Column:
        return log1p(sum_or_zero(when(condition, positive(counter))))

    def in_last_weeks(num_weeks: int) -> Column:
        return week.between(term.middle_week - num_weeks + 1, term.middle_week)

    def count_distinct_weeks(condition: Column) -> Column:
        is_included = condition & (week <= term.middle_week)
        blocks = range(term.middle_week // BLOCK_WEEKS + 1)
        masks = (
            build_week_mask(when(is_included & (week_to_block(week) == block), week))
            for block in blocks
        )
        return sum(coalesce(bit_count(mask), lit(0)) for mask in masks)

    return [
        *(log1p_sum(counter, week <= term.middle_week) for counter in COUNTER_COLUMNS),
        log1p_sum("s_all", in_last_weeks(RECENT_WEEKS)),
        count_distinct_weeks(lit(True)),
        count_distinct_weeks(col("s_all") > 0),
    ]


def _train_and_save(
    estimator: Estimator, examples: DataFrame, label: Column, target: Namespace
) -> str:
    """Fit a model on the graded training examples, save it and return its path.

    Early in the term there may be fewer than two distinct labels. Only in that case, a synthetic
    zero-activity example is added at each end of the grade scale, which gives a neutral model.
    """
    graded = examples.filter("NOT held_out").select("final_grade", "early").dropna()
    if not graded.agg(F.min(label) != F.max(label)).first()[0]:
        synthetic_rows = [[grade, [0.0] * FEATURE_COUNT] for grade in (FAIL, EXCELLENT)]
        graded = graded.union(
            create_small_df(
                target.spark, synthetic_rows, "grade int, early array<double>"
            )
        )
    training_df = graded.select(
        label.cast("double").alias("label"),
        array_to_vector(col("early")).alias("features"),
    )
    model_path = f"{target.location}/saved_models/{uuid4().hex}"
    estimator.fit(training_df).save(model_path)
    return model_path


def _with_risk(examples: DataFrame, model_path: str) -> DataFrame:
    scored = LogisticRegressionModel.load(model_path).transform(examples)
    return scored.select(
        *examples.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def _with_predicted_grade(examples: DataFrame, model_path: str) -> DataFrame:
    scored = LinearRegressionModel.load(model_path).transform(examples)
    clipped_grade = least(greatest("prediction", lit(FAIL)), lit(EXCELLENT))
    return scored.select(*examples.columns, clipped_grade.alias("predicted_grade"))
