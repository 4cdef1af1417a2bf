select segment, category,
    count(distinct person) as customers,
    count(distinct order_id) as orders,
    ifnull(sum(item_gmv_brl), 0)::double as gmv_brl,
    100 * gmv_brl / nullif(sum(sum(item_gmv_brl)) over (partition by segment), 0)
        as segment_share_pct
from $order_lines join $rfm_metrics using (customer_unique_id)
where day is not null
group by segment, category
