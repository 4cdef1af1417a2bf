with banded as (
    select *,
        1 + 10 * (rank() over (partition by category order by item_price_brl) - 1)
            // count(*) over (partition by category) as price_band
    from $pricing_distribution_by_category
)
select category, price_band,
    count(*) as item_rows,
    min(item_price_brl) as min_price_brl,
    max(item_price_brl) as max_price_brl,
    avg(avg_review_score) as avg_review_score
from banded
group by all
