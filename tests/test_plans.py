"""Physical-plan properties of the valuation fact."""

from lotmark.plans import valuation
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_with_map_side_top1_and_broadcast_rate(spark):
    fct = valuation.run_fct_portfolio(spark, f"{data_root()}/sf0.01")
    plan = plan_text(fct)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan


def test_scans_prune_columns_and_push_filters(spark):
    from lotmark.plans import analytics

    plan = plan_text(analytics.run_error_alarm(spark, f"{data_root()}/sf0.01"))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in plan else plan
    assert "duration_ms" not in read_schema
    assert "IsNotNull(errors)" in plan


def test_price_forecast_blends_earlier_closes(spark, sf001):
    from lotmark.plans import analytics

    closes = {}
    for r in analytics.run_item_daily_close(spark, sf001).where("close_price is not null").orderBy("day").collect():
        closes.setdefault(r.item_id, []).append((r.day, float(r.close_price)))
    found = analytics.run_price_forecast(spark, sf001).collect()
    error = naive = 0.0
    for r in found:
        earlier = [price for day, price in closes[r.item_id] if day < r.day][-10:]
        average = earlier[0]
        for price in earlier:
            average += (price - average) / 3
        assert abs(r.predicted - (0.8 * earlier[-1] + 0.2 * average)) < 1e-6
        error += abs(r.predicted - float(r.actual))
        naive += abs(earlier[-1] - float(r.actual))
    assert found and error <= 1.1 * naive
