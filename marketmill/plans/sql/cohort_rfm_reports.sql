select * from (
    select 'order_level', count(*), sum(order_gmv_brl::decimal(28, 4))::double
    from $order_level
    union all
    select 'customer_cohorts', count(*), null
    from $customer_cohorts
    union all
    select 'cohort_retention', count(*), sum(retained_customers::decimal(28, 4))::double
    from $cohort_retention
    union all
    select 'churn_90_plus_days', count(*), sum(days_since_last_order::decimal(28, 4))::double
    from $churn_90_plus_days
    union all
    select 'rfm_metrics', count(*), sum(monetary::decimal(28, 4))::double
    from $rfm_metrics
    union all
    select 'rfm_segment_sizes', count(*), sum(customers::decimal(28, 4))::double
    from $rfm_segment_sizes
    union all
    select 'summary', count(*), sum(churned_customers::decimal(28, 4))::double
    from $customer_kpis
) as totals(report, row_count, total)
