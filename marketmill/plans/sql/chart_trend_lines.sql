select *, intercept + slope * x_min as y_at_min, intercept + slope * x_max as y_at_max
from (
    select 'price_vs_review' as chart, *
    from $price_review_trend, (
        select min(item_price_brl) as x_min, max(item_price_brl) as x_max
        from $pricing_distribution_by_category
    )
    union all
    select 'delivery_vs_rating', *
    from $delivery_rating_trend, (
        select min(avg_delivery_days), max(avg_delivery_days) from $delivery_time_vs_rating
    )
)
