select week as week_start, category, sum(item_gmv_brl)::double as weekly_gmv_brl
from $order_lines
where day is not null and order_status <> 'canceled'
group by all
order by all
