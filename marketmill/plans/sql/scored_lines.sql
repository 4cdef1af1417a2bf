select *, avg_review_score as score, delivery_seconds / 86400 as delivery_days
from $order_lines
left join $fct_order_review_agg using (order_id)
