"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from venue_analytics.plans import reports, summaries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark, sf001):
    for job in (summaries.business_recommendation, summaries.city_category, summaries.review_summary,
                summaries.user_summary, summaries.recommendations_within_radius, reports.top_words_by_star):
        p = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, job.__name__


def test_recommendation_limits_before_the_shuffle(spark, sf001):
    df = summaries.business_recommendation(spark, sf001)
    df.collect()
    p = plan_of(df)
    assert "WindowGroupLimit" in p


def test_user_summary_needs_no_shuffle(spark, sf001):
    assert "Exchange" not in plan_of(summaries.user_summary(spark, sf001))


def test_review_summary_aggregates_reviews_before_the_join(spark, sf001):
    df = summaries.review_summary(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join")
    assert "Aggregate" in text[join_at:], "reviews should be aggregated below the join"


def test_scans_prune_columns(spark, sf001):
    p = plan_of(summaries.user_summary(spark, sf001))
    assert "ReadSchema: struct<user_id:string,name:string,useful:bigint" in p
    assert "member_since" not in p.split("ReadSchema:")[1].split("\n")[0]
