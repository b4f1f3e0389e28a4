import os

import pytest

from marketlens.plans import (customers, experiment, exports, films, order_book, orders, search_habits, sellers, shop_mart,
                              shoppers, shops, staff, survey)
from tests.oracle import assert_matches_sql

CASES = [
    (shoppers, "buyers_by_age"), (shoppers, "buyers_by_age_band"),
    (shoppers, "shopper_profile_counts"), (shoppers, "keyword_average_price"),
    (sellers, "seller_segments"), (sellers, "poor_seller_tenure"),
    (sellers, "seller_category_pairs"), (sellers, "seller_category_pairs_distinct"),
    (sellers, "poor_seller_tenure_poor_spread"), (experiment, "delivery_time_by_city_describe"),
    (staff, "industry_top_earner_all_ties"), (staff, "industry_bottom_earner_all_ties"),
    (staff, "industry_pay_summary"), (orders, "category_revenue_ranking"), (films, "film_summary"),
    (staff, "industry_top_earner_one"),(staff, "industry_bottom_earner_one"),
    (shops, "shop_day_totals"), (shops, "city_category_sales"), (shops, "city_category_share"),
    (shops, "top_goods_per_shop_day"), (shops, "previous_date_sales"),
    (shops, "product_dimension_check"), (exports, "csv_exports_load"), (survey, "survey_buyer_groups"),
    (order_book, "products_bought_together"), (order_book, "order_changes_between_dates"),
    (order_book, "daily_orders_in_transit"), (search_habits, "monthly_search_retention"),
    (search_habits, "next_query_suggestions"), (search_habits, "search_paths"),
    (search_habits, "search_catalog_words"), (customers, "customer_value_scores"), (shop_mart, "sales_mart_load"),
    (films, "film_gap_histogram_fixed"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_sql(spark, module, name, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(getattr(module, name)(spark, data), data,
                       getattr(module, name.upper() + "_SQL"))
