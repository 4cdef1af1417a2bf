select
    category,
    count(distinct entry) as orders,
    count(distinct entry) filter (order_approved_at is not null) as approved_orders,
    count(distinct entry) filter (order_status = 'canceled') as canceled_orders,
    (100000 * approved_orders // orders + 5) // 10 / 100 as approval_rate_pct,
    (100000 * canceled_orders // orders + 5) // 10 / 100 as cancellation_rate_pct
from (select *, (order_id, order_status, order_approved_at is null) as entry from $order_lines)
group by category
having orders >= 50
order by orders desc, category
