select * from (
    select 'category_gmv_by_month', count(*), sum(gmv_brl::decimal(28, 4))::double
    from $category_gmv_by_month
    union all
    select 'top_categories_total_gmv', count(*), sum(total_gmv_brl::decimal(28, 4))::double
    from $top_categories_total_gmv
    union all
    select 'conversion_funnel_by_category', count(*), sum(orders::decimal(28, 4))::double
    from $conversion_funnel_by_category
    union all
    select 'pricing_distribution_by_category', count(*), sum(item_price_brl::decimal(28, 4))::double
    from $pricing_distribution_by_category
    union all
    select 'seller_performance', count(*), sum(seller_gmv_brl::decimal(28, 4))::double
    from $seller_performance
    union all
    select 'delivery_time_vs_rating', count(*), sum(order_count::decimal(28, 4))::double
    from $delivery_time_vs_rating
    union all
    select 'geographic_category_demand', count(*), sum(gmv_brl::decimal(28, 4))::double
    from $geographic_category_demand
    union all
    select 'summary', count(*), sum(correlation::decimal(28, 4))::double
    from $price_review_correlation
) as totals(report, row_count, total)
