"""Tests comparing each model with a simple baseline on held-out data and checking for leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from semestra.functions.weeks import Term
from semestra.models import forecast, outcomes, queries, recommendations, study_patterns
from semestra.models.outcomes import build_midterm_examples
from semestra.plans.sql import ENROLMENTS_CTE
from semestra.skills.graph import SkillGraph
from semestra.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    fetch_sql_rows,
    make_log_record,
    make_logs_df,
)

KEY_COLUMNS = ["userid", "courseid"]


def fetch_pandas_df(data_dir, statement):
    with connect_duckdb(data_dir) as conn:
        result = conn.sql(statement)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def enrolments(data_dir):
    return fetch_pandas_df(
        data_dir,
        f"""WITH {ENROLMENTS_CTE}
            SELECT userid, courseid, final_grade AS truth,
                   coalesce(sum(s_all) FILTER (s_all > 0 AND num_week <= 17), 0)::DOUBLE AS early
            FROM enrolments JOIN enrolled USING (userid, courseid) GROUP BY ALL""",
    )


def read_quality_metrics(namespace, model_name):
    return dict(
        namespace.read(f"{model_name}_quality").select("figure", "value").collect()
    )


def area_under_roc(score, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (score.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


def test_failure_risk_auc_is_comparable_to_early_activity_baseline(
    spark, large_dir, namespace
):
    logs_df = read_table(spark, large_dir, "user_logs")
    graded_pdf = enrolments(large_dir).dropna()
    scored_pdf = outcomes.failure_risk(
        build_midterm_examples(logs_df), namespace
    ).toPandas()
    joined_pdf = scored_pdf.merge(graded_pdf, on=KEY_COLUMNS, validate="1:1")
    assert len(joined_pdf) == len(scored_pdf) == len(graded_pdf)
    assert joined_pdf.risk.between(0, 1).all() and joined_pdf.failed.equals(
        joined_pdf.truth == 2
    )

    test_pdf = joined_pdf[joined_pdf.userid % 5 == 0]
    auc = area_under_roc(test_pdf.risk, test_pdf.failed)
    assert auc >= area_under_roc(-test_pdf.early, test_pdf.failed) - 0.02
    assert read_quality_metrics(namespace, "failure_risk")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)


def test_predicted_grade_rmse_is_comparable_to_linear_baseline(
    spark, large_dir, namespace
):
    logs_df = read_table(spark, large_dir, "user_logs")
    enrolments_pdf = enrolments(large_dir)
    scored_pdf = outcomes.predicted_grades(
        build_midterm_examples(logs_df), namespace
    ).toPandas()
    joined_pdf = scored_pdf.merge(enrolments_pdf, on=KEY_COLUMNS, validate="1:1")
    assert (
        len(joined_pdf) == len(enrolments_pdf)
        and joined_pdf.predicted_grade.between(2, 5).all()
    )

    graded_pdf = joined_pdf.dropna()
    train_pdf = graded_pdf[~graded_pdf.held_out]
    test_pdf = graded_pdf[graded_pdf.held_out]
    linear_model = np.poly1d(
        np.polyfit(np.log1p(train_pdf.early), train_pdf.truth, deg=1)
    )
    rmse, baseline_rmse = (
        np.sqrt(((predictions - test_pdf.truth) ** 2).mean())
        for predictions in (
            test_pdf.predicted_grade,
            linear_model(np.log1p(test_pdf.early)),
        )
    )
    assert rmse <= 1.02 * baseline_rmse
    assert read_quality_metrics(namespace, "final_grade")[
        "root_mean_squared_error"
    ] == pytest.approx(rmse)


def test_predictions_ignore_held_out_grades_and_post_midterm_weeks(
    spark, sample_dir, namespace
):
    logs_df = read_table(spark, sample_dir, "user_logs")
    grade_col = col("namer_level")
    altered_df = logs_df.withColumns(
        {
            "namer_level": when(col("userid") % 5 == 0, "2").otherwise(grade_col),
            "s_all": when(col("num_week") <= 17, col("s_all")).otherwise(1000),
        }
    )
    before, after = (
        outcomes.predicted_grades(build_midterm_examples(df), namespace)
        .drop("final_grade")
        .collect()
        for df in (logs_df, altered_df)
    )
    assert_same_rows(after, before)


def test_saved_models_produce_early_warnings_for_ungraded_term(
    spark, sample_dir, namespace
):
    logs_df = read_table(spark, sample_dir, "user_logs")
    examples_df = build_midterm_examples(logs_df)
    risks_df = outcomes.failure_risk(examples_df, namespace).select(
        *KEY_COLUMNS, "risk"
    )
    grades_df = outcomes.predicted_grades(examples_df, namespace).select(
        *KEY_COLUMNS, "predicted_grade"
    )
    ungraded_df = build_midterm_examples(logs_df.withColumn("namer_level", lit("")))
    warnings_df = outcomes.early_warnings(ungraded_df, namespace)
    assert_same_rows(warnings_df.drop("risk").collect(), grades_df.collect())
    assert risks_df.exceptAll(warnings_df.drop("predicted_grade")).isEmpty()


def test_early_warnings_list_exactly_the_ungraded_enrolments(spark, sample_dir):
    ungraded_sql = f"WITH {ENROLMENTS_CTE} SELECT userid, courseid FROM enrolments WHERE final_grade IS NULL"
    warnings = queries.early_warning_list(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in warnings], fetch_sql_rows(sample_dir, ungraded_sql)
    )
    assert warnings and all(
        0 < row.risk < 1 and 2 <= row.predicted_grade <= 5 for row in warnings
    )


def test_observed_grades_are_not_blended_with_prior(spark, namespace):
    logs_df = make_logs_df(
        spark,
        make_log_record(userid=1, namer_level="4"),
        make_log_record(userid=2, namer_level="5"),
    )
    predictions = outcomes.predicted_grades(
        build_midterm_examples(logs_df), namespace
    ).collect()
    assert [row.predicted_grade for row in predictions] == pytest.approx([4.5, 4.5])


def test_features_include_all_weeks_up_to_late_midterm(spark):
    logs_df = make_logs_df(
        spark,
        *(make_log_record(num_week=week, s_all=week % 2) for week in range(1, 50)),
    )
    (example,) = build_midterm_examples(logs_df, Term(2025, 1, 44, 50)).collect()
    assert example.early[-2:] == [44, 22]


def test_clustering_logs_warning_when_worse_than_baseline(
    spark, namespace, monkeypatch, caplog
):
    monkeypatch.setattr(study_patterns, "MAX_STARTS", 1)
    monkeypatch.setattr(study_patterns, "_cost_by_peak_week", lambda *_: -1)
    logs_df = make_logs_df(
        spark,
        *(make_log_record(userid=week, num_week=week, s_all=1) for week in (6, 7)),
    )
    study_patterns.study_patterns(logs_df, namespace)
    assert "more than grouping by peak week" in caplog.text


def test_published_recommendations_exclude_known_items(spark, sample_dir, namespace):
    recommended_rows = recommendations.recommend(
        SkillGraph.open(spark, sample_dir), namespace
    ).collect()
    known_pairs = set(
        fetch_sql_rows(sample_dir, "SELECT employee_id, knowledge_id FROM employees")
    )
    assert recommended_rows and known_pairs.isdisjoint(
        (row.employee_id, row.knowledge_id) for row in recommended_rows
    )


def test_forecast_beats_previous_week_baseline(spark, large_dir, namespace):
    statement = "SELECT courseid, num_week, sum(s_all) FROM user_logs WHERE s_all > 0 GROUP BY ALL"
    event_counts = Counter(
        {row[:2]: row[2] for row in fetch_sql_rows(large_dir, statement)}
    )
    ((course_count,),) = fetch_sql_rows(
        large_dir, "SELECT count(DISTINCT courseid) FROM user_logs"
    )
    rows = forecast.course_forecast(
        read_table(spark, large_dir, "user_logs"), namespace
    ).collect()
    assert Counter(row.num_week for row in rows) == dict.fromkeys(
        range(10, 30), course_count
    )
    assert all(
        row.actual_events == event_counts[row[:2]] and row.forecast_events >= 0
        for row in rows
    )

    test_rows = [row for row in rows if row.courseid % 5 == 0]
    error = sum(abs(row.forecast_events - row.actual_events) for row in test_rows)
    baseline_error = sum(
        abs(event_counts[row.courseid, row.num_week - 1] - row.actual_events)
        for row in test_rows
    )
    metrics = read_quality_metrics(namespace, "course_forecast")
    assert metrics["absolute_error"] == pytest.approx(error)
    assert error < baseline_error == metrics["absolute_error_of_previous_week"]


def test_forecast_has_no_leakage_from_target_week(spark, sample_dir, namespace):
    logs_df = read_table(spark, sample_dir, "user_logs")
    is_unseen = (col("courseid") % 5 == 0) & (col("num_week") >= 20)
    altered_df = logs_df.withColumn(
        "s_all", when(is_unseen, 1000).otherwise(col("s_all"))
    )
    before_df, after_df = (
        forecast.course_forecast(df, namespace)
        .where("num_week <= 20")
        .drop("actual_events")
        for df in (logs_df, altered_df)
    )
    assert_same_rows(after_df.collect(), before_df.collect())


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_study_pattern_clusters_are_tighter_than_peak_week_baseline(
    spark, namespace, request, folder
):
    data_dir = request.getfixturevalue(folder)
    events_pdf = fetch_pandas_df(
        data_dir,
        """SELECT userid, courseid, num_week, sum(s_all)::DOUBLE AS events FROM user_logs
           WHERE num_week BETWEEN 6 AND 29 AND s_all > 0 AND userid + courseid IS NOT NULL
           GROUP BY ALL""",
    ).pivot_table("events", KEY_COLUMNS, "num_week", fill_value=0)
    profiles_pdf = events_pdf.div(events_pdf.sum(axis=1), axis=0)
    logs_df = read_table(spark, data_dir, "user_logs")
    actual_pdf = (
        study_patterns.study_patterns(logs_df, namespace)
        .toPandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
    )

    def compute_squared_distances(groups):
        return (
            (profiles_pdf - profiles_pdf.groupby(groups).transform("mean")) ** 2
        ).sum(axis=1)

    assert actual_pdf.index.equals(profiles_pdf.index) and set(
        actual_pdf.cluster
    ) == set(range(5))
    assert np.allclose(
        actual_pdf.distance**2, compute_squared_distances(actual_pdf.cluster)
    )
    assert (actual_pdf.distance**2).sum() <= compute_squared_distances(
        (profiles_pdf.idxmax(axis=1) - 6) // 5
    ).sum()

    centroid_rows = (
        namespace.read(study_patterns.MEAN_PROFILES).orderBy("cluster").collect()
    )
    centroids = np.array([row.mean_profile for row in centroid_rows])
    assert np.allclose(centroids, profiles_pdf.groupby(actual_pdf.cluster).mean())
    nearest_cluster = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_cluster == actual_pdf.cluster).mean() >= 0.95


def test_single_profile_is_its_own_centroid(spark, namespace):
    (row,) = study_patterns.study_patterns(
        make_logs_df(spark, make_log_record(s_all=3)), namespace
    ).collect()
    assert (row.total_events, row.distance) == (3, 0.0)


def test_course_difficulty_matches_closed_form_ridge_solution(spark, sample_dir):
    graded_pdf = enrolments(sample_dir).dropna()
    course_dummies = pd.get_dummies(graded_pdf.courseid)
    global_mean = graded_pdf.truth.mean()
    design_matrix = np.hstack(
        [course_dummies, pd.get_dummies(graded_pdf.userid)]
    ).astype(float)
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (graded_pdf.truth - global_mean)
    )

    actual_pdf = (
        queries.course_difficulty(spark, sample_dir).orderBy("courseid").toPandas()
    )
    assert list(actual_pdf.courseid) == list(course_dummies.columns)
    assert list(actual_pdf.students) == list(course_dummies.sum())
    assert np.allclose(
        actual_pdf.mean_grade, graded_pdf.groupby("courseid").truth.mean()
    )
    assert np.allclose(
        actual_pdf.adjusted_grade,
        global_mean + effects[: len(actual_pdf)],
        rtol=1e-9,
        atol=0,
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir, namespace):
    statement = """SELECT employee_id, list(DISTINCT knowledge_id) FROM employees
                   SEMI JOIN knowledge USING (knowledge_id)
                   WHERE employee_id IS NOT NULL GROUP BY 1"""
    known_items = dict(fetch_sql_rows(large_dir, statement))
    train_items = {
        employee: {item for item in known_items[employee] if (item - employee) % 10}
        for employee in known_items
    }
    train_items = {employee: items for employee, items in train_items.items() if items}
    item_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    baseline_hits = sum(
        candidate in known_items[employee]
        for employee in train_items
        for candidate in [
            item for item in popular_items if item not in train_items[employee]
        ][:5]
    )

    rows = recommendations.evaluate(
        SkillGraph.open(spark, large_dir), namespace
    ).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(employee, rank) for employee in train_items for rank in range(1, 6)],
    )
    assert len({(row.employee_id, row.knowledge_id) for row in rows}) == len(rows)
    for employee, _, item, hit in rows:
        assert item not in train_items[employee] and hit == (
            item in known_items[employee]
        )
    hits = sum(row.hit for row in rows)
    assert hits > baseline_hits
    assert read_quality_metrics(namespace, "recommendations") == {
        "hits": hits,
        "hits_of_most_common": baseline_hits,
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.failure_risk_model,
        queries.final_grade_model,
        queries.study_pattern_clusters,
        queries.course_activity_forecast,
        queries.course_difficulty,
        queries.knowledge_recommendations,
    ],
)
def test_results_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, query, awkward_dir, empty_dir
):
    estimates = [row[-1] for row in query(spark, awkward_dir).collect()]
    assert estimates and np.isfinite(estimates).all()
    assert query(spark, empty_dir).isEmpty()
