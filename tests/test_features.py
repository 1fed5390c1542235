import pytest

from shelfwatch import queries as q
from shelfwatch.plans import features as f
from tests.compare import assert_same

CASES = [
    ("period_bounds", f.PERIOD_BOUNDS_SQL),
    ("closing_quantity", f.CLOSING_QUANTITY_SQL),
    ("opening_quantity", f.OPENING_QUANTITY_SQL),
    ("first_last_price", f.FIRST_LAST_PRICE_SQL),
    ("rating_peak", f.RATING_PEAK_SQL),
    ("feature_join", f.FEATURE_JOIN_SQL),
    ("target_variable", f.TARGET_VARIABLE_SQL),
    ("top_sellers", f.TOP_SELLERS_SQL),
    ("product_features", f.PRODUCT_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_equivalent_sql(spark, duck, sf_dir, name, sql):
    assert_same(getattr(q, name)(spark, sf_dir), duck, sql)
