select
    cohort_month,
    any_value(retention_rate_pct) filter (cohort_index = 0) as m0,
    any_value(retention_rate_pct) filter (cohort_index = 1) as m1,
    any_value(retention_rate_pct) filter (cohort_index = 2) as m2,
    any_value(retention_rate_pct) filter (cohort_index = 3) as m3,
    any_value(retention_rate_pct) filter (cohort_index = 4) as m4,
    any_value(retention_rate_pct) filter (cohort_index = 5) as m5,
    any_value(retention_rate_pct) filter (cohort_index = 6) as m6,
    any_value(retention_rate_pct) filter (cohort_index = 7) as m7,
    any_value(retention_rate_pct) filter (cohort_index = 8) as m8,
    any_value(retention_rate_pct) filter (cohort_index = 9) as m9,
    any_value(retention_rate_pct) filter (cohort_index = 10) as m10,
    any_value(retention_rate_pct) filter (cohort_index = 11) as m11,
    any_value(retention_rate_pct) filter (cohort_index = 12) as m12
from $cohort_retention
group by cohort_month
order by cohort_month
