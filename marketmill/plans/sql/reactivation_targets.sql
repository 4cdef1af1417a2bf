with lines as (
    select *,
        order_purchase_timestamp = max(order_purchase_timestamp) over (partition by person)
            as is_latest,
        sum(ifnull(item_gmv_brl, 0)) over (partition by person, category) as category_gmv
    from $order_lines
    where day is not null
),
profiles as (
    select customer_unique_id,
        min(customer_state) filter (is_latest) as customer_state,
        first(category order by category_gmv desc, category) as top_category
    from lines
    group by customer_unique_id
)
select customer_unique_id, recency, frequency, monetary,
    row_number() over (order by monetary desc, customer_unique_id) as priority,
    customer_state, top_category
from $rfm_metrics join profiles using (customer_unique_id)
where segment = 'At-Risk' and m_score >= 4
