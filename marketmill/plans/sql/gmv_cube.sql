select
    grouping(month) = 0 as by_month,
    grouping(customer_state) = 0 as by_state,
    grouping(category) = 0 as by_category,
    left(month::varchar, 7) as order_month,
    customer_state,
    category,
    sum(item_gmv_brl)::double as gmv_brl,
    count(distinct order_id) as orders,
    count(distinct person) as customers
from $order_lines
where day is not null
group by cube (month, customer_state, category)
