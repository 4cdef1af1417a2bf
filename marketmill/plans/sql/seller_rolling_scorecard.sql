select distinct on (seller_id, day)
    seller_id,
    day as purchase_date,
    (sum(item_gmv_brl) over recent)::double as gmv_brl,
    count(distinct (order_id, day)) over recent as orders,
    avg(delivery_days) over recent as avg_delivery_days,
    avg(score) over recent as avg_review_score
from $scored_lines
where seller_id is not null and day is not null
window recent as (partition by seller_id order by day range interval 89 days preceding)
