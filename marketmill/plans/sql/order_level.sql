select order_id, customer_unique_id, day as purchase_date, month as purchase_month,
    sum(item_gmv_brl)::double as order_gmv_brl
from $order_lines
where person is not null and day is not null
group by all
