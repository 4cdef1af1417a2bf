with lines as (
    select *, sum(ifnull(item_gmv_brl, 0)) over (partition by customer_state, category) as cell_gmv
    from $order_lines
)
select
    customer_state,
    ifnull(sum(item_gmv_brl), 0)::double as gmv_brl,
    100 * gmv_brl / nullif((select sum(item_gmv_brl) from lines), 0) as share_pct,
    count(distinct order_id) as orders,
    count(distinct person) as customers,
    first(category order by cell_gmv desc, category) as top_category
from lines
group by customer_state
