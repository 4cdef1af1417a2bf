-- Scores are scaled by 7! so that means of a few reviews are whole and halves stay exact.
select
    seller_id,
    sum(item_gmv_brl)::double as seller_gmv_brl,
    count(distinct order_id) as seller_orders,
    round(sum(delivery_seconds) / (864 * count(delivery_seconds))) / 100 as avg_delivery_days,
    round(100 * sum(round(score * 5040)) / (5040 * count(score))) / 100 as avg_review_score
from $scored_lines
group by seller_id
having seller_id is not null and seller_orders >= 20
order by seller_gmv_brl desc, seller_id
