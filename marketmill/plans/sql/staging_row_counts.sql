select * from (values
    ('stg_orders', (select count(*) from (select distinct * from raw_orders))),
    ('stg_customers', (select count(*) from (select distinct * from raw_customers))),
    ('stg_order_items', (select count(*) from (select distinct * from raw_order_items))),
    ('stg_order_payments', (select count(*) from (select distinct * from raw_order_payments))),
    ('stg_order_reviews', (select count(*) from (select distinct * from raw_order_reviews))),
    ('stg_products', (select count(*) from (select distinct * from raw_products))),
    ('stg_product_category_translation',
        (select count(*) from (select distinct * from raw_category_translation))),
    ('stg_sellers', (select count(*) from (select distinct * from raw_sellers))),
    ('stg_geolocation', (select count(*) from (select distinct * from raw_geolocation)))
) as counts(table_name, row_count)
