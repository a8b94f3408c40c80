import pytest

from fibrelake.plans import market
from tests.compare import assert_same

CASES = {
    "state_month_totals": (market.run_state_month_totals, market.STATE_MONTH_TOTALS_SQL),
    "group_month_totals": (market.run_group_month_totals, market.GROUP_MONTH_TOTALS_SQL),
    "size_class_share": (market.run_size_class_share, market.SIZE_CLASS_SHARE_SQL),
    "product_type_breakdown": (market.run_product_type_breakdown, market.PRODUCT_TYPE_BREAKDOWN_SQL),
    "fiber_share_trend": (market.run_fiber_share_trend, market.FIBER_SHARE_TREND_SQL),
    "speed_band_distribution": (market.run_speed_band_distribution, market.SPEED_BAND_DISTRIBUTION_SQL),
    "technology_mix_by_region": (market.run_technology_mix_by_region, market.TECHNOLOGY_MIX_BY_REGION_SQL),
    "weighted_speed_by_state": (market.run_weighted_speed_by_state, market.WEIGHTED_SPEED_BY_STATE_SQL),
    "region_quarter_subscriptions": (
        market.run_region_quarter_subscriptions, market.REGION_QUARTER_SUBSCRIPTIONS_SQL,
    ),
    "state_mom_growth": (market.run_state_mom_growth, market.STATE_MOM_GROWTH_SQL),
    "municipality_yoy_growth": (market.run_municipality_yoy_growth, market.MUNICIPALITY_YOY_GROWTH_SQL),
    "provider_footprint": (market.run_provider_footprint, market.PROVIDER_FOOTPRINT_SQL),
    "provider_market_share": (market.run_provider_market_share, market.PROVIDER_MARKET_SHARE_SQL),
    "municipality_hhi": (market.run_municipality_hhi, market.MUNICIPALITY_HHI_SQL),
    "top_providers_per_state": (market.run_top_providers_per_state, market.TOP_PROVIDERS_PER_STATE_SQL),
    "monthly_active_providers": (market.run_monthly_active_providers, market.MONTHLY_ACTIVE_PROVIDERS_SQL),
    "provider_growth_leaders": (market.run_provider_growth_leaders, market.PROVIDER_GROWTH_LEADERS_SQL),
    "fiber_coverage_gaps": (market.run_fiber_coverage_gaps, market.FIBER_COVERAGE_GAPS_SQL),
    "technology_net_adds": (market.run_technology_net_adds, market.TECHNOLOGY_NET_ADDS_SQL),
    "technology_migration_by_provider": (
        market.run_technology_migration_by_provider, market.TECHNOLOGY_MIGRATION_BY_PROVIDER_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_expected_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    run, sql = CASES[name]
    assert assert_same(run(spark, data_dir), data_dir, sql) > 0


def test_approx_active_providers_within_five_percent(spark, sf001):
    est = market.run_approx_active_providers_by_state(spark, sf001)
    current = market.known_states(market.read_current(spark, sf001))
    exact = market.state_month_totals(current.where("cnpj IS NOT NULL")).select(
        "uf", "ano", "mes", "providers"
    )
    joined = est.join(exact, ["uf", "ano", "mes"], "full").collect()
    assert joined
    for r in joined:
        assert r.providers_estimate is not None and r.providers is not None
        assert r.providers_estimate >= 1
        assert abs(r.providers_estimate - r.providers) <= max(0.05 * r.providers, 0.5)
