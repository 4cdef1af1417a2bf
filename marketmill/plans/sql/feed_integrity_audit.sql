with links(link, value, matches) as (
    select 'raw_orders.customer_id', customer_id,
        (select count(distinct target) from raw_customers target
         where target.customer_id = source.customer_id)
    from (select distinct * from raw_orders) source
    union all
    select 'raw_order_items.order_id', order_id,
        (select count(distinct target) from raw_orders target
         where target.order_id = source.order_id)
    from (select distinct * from raw_order_items) source
    union all
    select 'raw_order_payments.order_id', order_id,
        (select count(distinct target) from raw_orders target
         where target.order_id = source.order_id)
    from (select distinct * from raw_order_payments) source
    union all
    select 'raw_order_reviews.order_id', order_id,
        (select count(distinct target) from raw_orders target
         where target.order_id = source.order_id)
    from (select distinct * from raw_order_reviews) source
    union all
    select 'raw_order_items.product_id', product_id,
        (select count(distinct target) from raw_products target
         where target.product_id = source.product_id)
    from (select distinct * from raw_order_items) source
    union all
    select 'raw_order_items.seller_id', seller_id,
        (select count(distinct target) from raw_sellers target
         where target.seller_id = source.seller_id)
    from (select distinct * from raw_order_items) source
    union all
    select 'raw_products.product_category_name', product_category_name,
        (select count(distinct target) from raw_category_translation target
         where target.product_category_name = source.product_category_name)
    from (select distinct * from raw_products) source
),
every_link(link) as (values
    ('raw_orders.customer_id'),
    ('raw_order_items.order_id'),
    ('raw_order_payments.order_id'),
    ('raw_order_reviews.order_id'),
    ('raw_order_items.product_id'),
    ('raw_order_items.seller_id'),
    ('raw_products.product_category_name')
)
select
    link,
    count(matches) as checked_rows,
    count(matches) filter (value is null) as null_rows,
    count(value) filter (matches = 0) as orphan_rows,
    count(value) filter (matches = 1) as matched_rows,
    count(value) filter (matches > 1) as ambiguous_rows
from every_link left join links using (link)
group by link
