-- Dated orders of known buyers.
select distinct
    customer_unique_id as person,
    order_id,
    order_purchase_timestamp::date as day,
    date_trunc('month', day)::date as month
from $coerce_timestamps
join raw_customers using (customer_id)
where person is not null and day is not null
