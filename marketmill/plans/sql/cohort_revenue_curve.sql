with lines as (
    select *, min(month) over (partition by person) as cohort_month,
        max(month) over () as last_month
    from $order_lines
    where person is not null and day is not null
),
ages as (
    select cohort_month, count(distinct person) as cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, last_month))) as cohort_index
    from lines
    group by cohort_month, last_month
),
amounts as (
    select cohort_month, date_diff('month', cohort_month, month) as cohort_index,
        sum(item_gmv_brl) as amount
    from lines
    group by all
)
select cohort_month, cohort_index, cohort_size,
    ifnull(amount, 0)::double as gmv_brl,
    (sum(ifnull(amount, 0)) over (partition by cohort_month order by cohort_index))::double
        as cumulative_gmv_brl,
    cumulative_gmv_brl / cohort_size as gmv_per_customer_brl
from ages left join amounts using (cohort_month, cohort_index)
