select
    count(distinct category) as tracked_categories,
    ifnull(sum(item_gmv_brl), 0)::double as total_gmv_brl,
    count(distinct (category, order_id)) filter (order_id is not null) as orders
from $order_lines
