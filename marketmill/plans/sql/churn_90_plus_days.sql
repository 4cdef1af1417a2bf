select
    customer_unique_id,
    last_purchase_date,
    max(last_purchase_date) over () - last_purchase_date as days_since_last_order,
    lifetime_orders
from $customer_activity
qualify is_churned
order by days_since_last_order desc, customer_unique_id
