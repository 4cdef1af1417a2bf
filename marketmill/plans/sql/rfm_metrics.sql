select * exclude (days_back) from $rfm_snapshots
where days_back = 0
order by monetary desc, customer_unique_id
