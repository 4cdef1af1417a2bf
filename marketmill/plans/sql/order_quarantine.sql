with versions as (
    select *, count(*) over (partition by order_id) as version_count,
        [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date] as times
    from (select distinct * from raw_orders)
)
select * exclude (version_count, times),
    case
        when order_id is null or customer_id is null then 'missing_id'
        when [t for t in times if strftime(try_cast(t as timestamp), '%c') is distinct from t] <> []
            then 'unreadable_time'
        when times[1] is null then 'missing_purchase_time'
        when list_min(times[2:4]) < times[1] then 'before_purchase'
        when version_count > 1 then 'conflicting_versions'
    end as reason
from versions
where reason is not null
