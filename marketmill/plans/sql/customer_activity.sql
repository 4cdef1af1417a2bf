select
    person as customer_unique_id,
    min(month) as cohort_month,
    max(day) as last_purchase_date,
    count(distinct order_id) as lifetime_orders,
    max(max(day)) over () - max(day) >= 90 as is_churned
from $purchases
group by person
