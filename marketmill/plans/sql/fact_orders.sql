select
    orders.order_id,
    orders.customer_id,
    buyers.* exclude (customer_id, customer_zip_code_prefix),
    orders.* exclude (order_id, customer_id),
    date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400
        as delivery_days,
    order_item_id, product_id, seller_id,
    columns('^product_category_name_'),
    item_price_brl, freight_value_brl, item_gmv_brl, item_gmv_usd,
    payments.* exclude (order_id),
    reviews.* exclude (order_id)
from $coerce_timestamps orders
left join (select distinct * from raw_customers) buyers using (customer_id)
left join $fct_order_item_enriched items using (order_id)
left join $fct_order_payment_agg payments using (order_id)
left join $fct_order_review_agg reviews using (order_id)
