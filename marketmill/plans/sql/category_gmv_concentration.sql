select
    category,
    row_number() over leaders as gmv_rank,
    total::double as total_gmv_brl,
    100 * total / nullif(sum(total) over (), 0) as share_pct,
    100 * sum(total) over leaders / nullif(sum(total) over (), 0) as cumulative_share_pct
from (select category, ifnull(sum(item_gmv_brl), 0) as total from $order_lines group by category)
window leaders as (order by total desc, category)
