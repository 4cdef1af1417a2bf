select * from $delivery_time_vs_rating
order by order_count desc, seller_id
limit 30
