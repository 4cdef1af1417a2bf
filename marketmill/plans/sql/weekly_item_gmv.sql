-- Weekly demand from item rows alone: an order without items adds no row.
select week as week_start, category, sum(item_gmv_brl)::double as weekly_gmv_brl
from $order_lines
where day is not null and order_status <> 'canceled'
    and order_id in (select order_id from raw_order_items)
group by all
