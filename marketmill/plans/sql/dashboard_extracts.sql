select * from (
    select 'category_kpis', count(*), sum(total_gmv_brl::decimal(28, 4))::double
    from $category_kpis
    union all
    select 'top_n_categories', count(*), sum(total_gmv_brl::decimal(28, 4))::double
    from $top_n_categories
    union all
    select 'monthly_trend_top_categories', count(*), sum(gmv_brl::decimal(28, 4))::double
    from $category_gmv_by_month
    where category in (
        select category from $top_n_categories order by total_gmv_brl desc, category limit 5
    )
    union all
    select 'funnel_top_categories', count(*), sum(orders::decimal(28, 4))::double
    from (select * from $conversion_funnel_by_category order by orders desc, category limit 12)
    union all
    select 'customer_kpis', count(*), sum(churned_customers::decimal(28, 4))::double
    from $customer_kpis
    union all
    select 'retention_matrix', count(*), sum(m1::decimal(28, 4))::double
    from $retention_matrix
    union all
    select 'rfm_segment_sizes', count(*), sum(customers::decimal(28, 4))::double
    from $rfm_segment_sizes
    union all
    select 'longest_churned', count(*), sum(days_since_last_order::decimal(28, 4))::double
    from $longest_churned
    union all
    select 'top_sellers', count(*), sum(seller_gmv_brl::decimal(28, 4))::double
    from $top_sellers
    union all
    select 'busiest_sellers', count(*), sum(order_count::decimal(28, 4))::double
    from $busiest_sellers
    union all
    select 'price_review_sample', least(count(*), 12000), null
    from $pricing_distribution_by_category
) as totals(panel, row_count, total)
