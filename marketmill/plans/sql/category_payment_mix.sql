with shares as (
    select order_id, product_category_name_english,
        item_gmv_brl / sum(item_gmv_brl) over (partition by order_id) as share
    from $fct_order_item_enriched
    where item_gmv_brl > 0
)
select ifnull(product_category_name_english, 'unknown') as category, payment_type,
    count(distinct order_id) as orders,
    fsum(payment_value * ifnull(share, 1)) as paid_brl,
    fsum(if(payment_installments > 1, payment_value * ifnull(share, 1), 0)) as installment_paid_brl
from (select distinct * from raw_order_payments where payment_value is not null)
left join shares using (order_id)
group by all
