with fact as (
    select *, order_purchase_timestamp as bought, max(bought) over () as latest from $order_lines
)
select period, day as purchase_date, count(*) as fact_rows, count(distinct order_id) as orders,
    sum(item_gmv_brl)::decimal(18, 2) as gmv_brl
from (
    select 'previous_month' as period, * from fact
    where month = date_trunc('month', latest) - interval 1 month
    union all
    select 'trailing_90_days', * from fact
    where bought >= latest - interval 90 day and bought < latest
    union all
    select 'undated', * from fact where bought is null
    union all
    select 'all', * from fact
)
group by all
