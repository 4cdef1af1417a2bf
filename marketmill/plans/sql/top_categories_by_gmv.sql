select category, sum(item_gmv_brl)::double as total_gmv_brl
from $order_lines
where day is not null and order_status <> 'canceled'
group by all
order by total_gmv_brl desc, category
