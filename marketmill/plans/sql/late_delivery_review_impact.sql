select category,
    count(*) as delivered_rows,
    count(*) filter (is_late) as late_rows,
    100 * late_rows / delivered_rows as late_pct,
    avg(score) filter (not is_late) as on_time_score,
    avg(score) filter (is_late) as late_score
from (
    select *, order_delivered_customer_date::date > order_estimated_delivery_date::date as is_late
    from $scored_lines
)
where is_late is not null
group by category
