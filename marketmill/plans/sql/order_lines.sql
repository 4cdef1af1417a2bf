-- The rows of the fact, before payments and reviews, under the short names that reports use.
select *,
    ifnull(product_category_name_english, 'unknown') as category,
    customer_unique_id as person,
    order_purchase_timestamp::date as day,
    date_trunc('month', day)::date as month,
    date_trunc('week', day)::date as week,
    date_diff('second', order_purchase_timestamp, order_delivered_customer_date) as delivery_seconds
from $coerce_timestamps
left join (select distinct * from raw_customers) using (customer_id)
left join $fct_order_item_enriched using (order_id)
