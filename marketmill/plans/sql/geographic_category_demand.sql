select customer_state, customer_city, category,
    count(distinct order_id) as orders,
    sum(item_gmv_brl)::double as gmv_brl
from $order_lines
group by all
having customer_state is not null and orders >= 10
order by gmv_brl desc, customer_state, customer_city nulls first, category
