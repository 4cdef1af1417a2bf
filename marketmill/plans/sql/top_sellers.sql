select * from $seller_performance
order by seller_gmv_brl desc, seller_id
limit 10
