with buyers as (
    select min(month) as cohort_month, list(day order by day) as days
    from (
        select person, min(day) as day, min(month) as month
        from $purchases
        where order_id is not null
        group by person, order_id
    )
    group by person
)
select
    cohort_month,
    count(*) as customers,
    count(*) filter (len(days) = 1) as one_time_customers,
    100 * one_time_customers / nullif(customers, 0) as never_reorder_pct,
    median(days[2] - days[1])::double as median_days_to_second
from buyers
group by rollup (cohort_month)
