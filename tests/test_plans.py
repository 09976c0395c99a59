"""Physical plans: native code only, pruned scans, one shuffle for the report."""

from larder.plans import reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_native_and_pruned(spark, data_dir):
    df = reports.beef_difficulty_report(spark, f"{data_dir}/sf0.01")
    plan = plan_text(df)
    assert "Python" not in plan and "BatchEval" not in plan
    assert "ReadSchema: struct<ingredients:string,cookTime:string,prepTime:string>" in plan
    assert "IsNotNull(ingredients)" in plan
    assert plan.count("Exchange") <= 1 or "AdaptiveSparkPlan" in plan


def test_report_plan_has_partial_aggregate(spark, data_dir):
    df = reports.beef_difficulty_report(spark, f"{data_dir}/sf0.01")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in optimized
    assert physical.count("HashAggregate") == 2
    assert physical.count("Exchange") <= 1


def test_term_reports_never_pair_every_recipe_with_every_term(spark, data_dir):
    from larder.plans import settings, terms

    for job in (terms.ingredient_term_counts, terms.ingredient_term_report, settings.report_per_settings):
        plan = plan_text(job(spark, f"{data_dir}/sf0.01"))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "MapInPandas" in plan


def test_feed_dedup_shuffles_on_the_line_key_only(spark, data_dir):
    from larder.plans import feed

    plan = plan_text(feed.parsed_feed(spark, f"{data_dir}/sf0.01"))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1
    assert "hashpartitioning(file_name#" in exchanges[0] and "description" not in exchanges[0]
