with known as (select distinct order_id, true as is_known from raw_orders),
costs as (
    select order_id, sum(price + freight_value)::decimal(18, 2) as gmv_brl
    from (select distinct * from raw_order_items)
    group by order_id
)
select
    order_id,
    is_known is not null as has_order,
    gmv_brl,
    payment_value_brl as paid_brl,
    (paid_brl - gmv_brl)::decimal(18, 2) as difference_brl,
    case
        when gmv_brl is null then 'no_gmv'
        when paid_brl is null then 'no_payment'
        else ['underpaid', 'matched', 'overpaid'][2 + sign(difference_brl)]
    end as outcome
from known
full join costs using (order_id)
full join $fct_order_payment_agg using (order_id)
where order_id is not null
