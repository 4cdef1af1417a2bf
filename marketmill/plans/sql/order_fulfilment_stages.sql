with entries as (
    select distinct order_id, customer_state, left(month::varchar, 7) as order_month,
        [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date] as times
    from $order_lines
    where order_id is not null and day is not null
), stages as (
    select order_month, customer_state, stage,
        date_diff('second', times[step], times[step + 1]) / 86400 as days
    from entries, (values (1, 'approval'), (2, 'handling'), (3, 'transit')) as steps(step, stage)
    where times[step] is not null
)
select order_month, customer_state, stage, count(*) as started, count(days) as finished,
    list(days order by days nulls last)[(finished + 1) // 2] as median_days,
    list(days order by days nulls last)[(9 * finished + 9) // 10] as p90_days
from stages
group by order_month, customer_state, stage
