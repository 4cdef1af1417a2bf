with members as (
    select *, count(*) over (partition by cohort_month) as cohort_size from $customer_cohorts
)
select
    cohort_month,
    date_diff('month', cohort_month, month) as cohort_index,
    cohort_size,
    count(distinct person) as retained_customers,
    (100000 * retained_customers // cohort_size + 5) // 10 / 100 as retention_rate_pct
from members join $purchases on person = customer_unique_id
group by cohort_month, month, cohort_size
order by cohort_month, month
