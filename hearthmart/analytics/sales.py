"""Compare the sale prices reported in broker notices with asking prices."""

from pyspark.sql import DataFrame

from hearthmart.functions.numeric import is_positive_finite
from hearthmart.marts.silver import ADDRESS, CITY, HAS_ADDRESS
from hearthmart.operators.frames import aggregate
from hearthmart.operators.quantiles import exact_quantiles
from hearthmart.sources.scratch import materialize


def get_completed_sales(notices: DataFrame) -> DataFrame:
    """Return the addresses whose latest notice reports a sale with a positive, finite `sale_price`.

    Any later notice supersedes a sale.
    """
    latest_expr = "max(struct(reported_at, notice_id, status, sale_price)) AS last"
    sold_addresses = aggregate(
        notices.filter(HAS_ADDRESS), ADDRESS, latest_expr
    ).filter("lower(trim(last.status)) = 'sold'")
    return sold_addresses.select(*ADDRESS, "last.sale_price").filter(
        is_positive_finite("sale_price")
    )


def compare_sales_to_asking(
    notices: DataFrame, current_listings: DataFrame
) -> DataFrame:
    """Summarize each city's sales and compare them with the latest asking prices from `build_current_listings`."""
    asking_prices = current_listings.filter(is_positive_finite("price")).select(
        *ADDRESS, "price"
    )
    joined = get_completed_sales(notices).join(asking_prices, list(ADDRESS), "left")
    sales = materialize(
        joined.selectExpr(
            *CITY, "sale_price", "price", "sale_price / price AS sale_to_list"
        )
    )
    city_stats = aggregate(
        sales,
        CITY,
        "count(*) AS sales",
        "count(price) AS matched_sales",
        "count_if(sale_price > price) AS above_asking",
        "count_if(sale_price < price) AS below_asking",
    )
    for metric in ("sale_price", "sale_to_list"):
        city_stats = city_stats.join(
            exact_quantiles(sales, CITY, metric, {f"median_{metric}": 0.5}),
            list(CITY),
            "left",
        )
    return city_stats.select(
        *CITY,
        "sales",
        "median_sale_price",
        "matched_sales",
        "above_asking",
        "below_asking",
        "median_sale_to_list",
    )
