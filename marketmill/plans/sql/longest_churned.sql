select * from $churn_90_plus_days
order by days_since_last_order desc, customer_unique_id
limit 50
