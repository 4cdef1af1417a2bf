select
    category,
    sum(item_gmv_brl)::double as total_gmv_brl,
    sum(item_gmv_usd)::double as total_gmv_usd,
    count(distinct order_id) as order_count
from $order_lines
group by category
order by total_gmv_brl desc, category
