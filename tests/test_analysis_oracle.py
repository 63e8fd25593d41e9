"""Analysis jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tasador.plans import analysis as A
from tasador.plans import analysis_sql as Q
from tests.compare import assert_same, duck

CASES = [
    (A.table_scan, Q.TABLE_SCAN),
    (A.normalize_listings, Q.NORMALIZED_LISTINGS),
    (A.dedupe_listings, Q.DEDUPED_LISTINGS),
    (A.require_key_and_status, Q.ROWS_WITH_KEY_AND_STATUS),
    (A.validity_flag, Q.VALIDITY_FLAGS),
    (A.valid_only, Q.VALID_LISTINGS),
    (A.build_base_layer, Q.BASE_LAYER),
    (A.geo_zone, Q.GEO_ZONES),
    (A.price_segment, Q.PRICE_SEGMENTS),
    (A.size_segment, Q.SIZE_SEGMENTS),
    (A.premium_features_count, Q.PREMIUM_FEATURE_COUNTS),
    (A.zone_metrics, Q.ZONE_METRICS),
    (A.type_metrics, Q.TYPE_METRICS),
    (A.join_zone_metrics, Q.ZONE_METRICS_PER_LISTING),
    (A.join_type_metrics, Q.TYPE_METRICS_PER_LISTING),
    (A.zone_metrics_by_operation, Q.ZONE_METRICS_BY_OPERATION),
    (A.price_deviation_zone_pct, Q.ZONE_PRICE_DEVIATIONS),
    (A.price_m2_deviation_zone_pct, Q.ZONE_PRICE_M2_DEVIATIONS),
    (A.price_deviation_type_pct, Q.TYPE_PRICE_DEVIATIONS),
    (A.competitiveness_index, Q.COMPETITIVENESS),
    (A.opportunity_classification, Q.CLASSIFICATION),
    (A.analysis_projection, Q.ANALYSIS_FRAME),
    (A.opportunities_only, Q.OPPORTUNITIES),
    (A.classification_distribution, Q.CLASS_DISTRIBUTION),
    (A.municipality_summary, Q.MUNICIPALITY_SUMMARY),
    (A.municipality_ranking, Q.MUNICIPALITY_RANKING),
    (A.features_crosstab, Q.FEATURES_CROSSTAB),
    (A.opportunity_share, Q.OPPORTUNITY_SHARE),
    (A.average_discount, Q.AVERAGE_DISCOUNT),
    (A.modal_feature_count, Q.MODAL_FEATURE_COUNT),
    (A.top_municipality, Q.TOP_MUNICIPALITY),
    (A.top_opportunities, Q.TOP_OPPORTUNITIES),
    (A.top_opportunities_report, Q.TOP_OPPORTUNITIES_REPORT),
    (A.investment_summary, Q.INVESTMENT_SUMMARY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))
