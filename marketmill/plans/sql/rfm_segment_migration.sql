with moves as (
    select
        ifnull(any_value(segment) filter (days_back = 90), 'New') as from_segment,
        any_value(segment) filter (days_back = 0) as to_segment
    from $rfm_snapshots
    group by customer_unique_id
)
select from_segment, to_segment, count(*) as customers,
    100 * count(*) / sum(count(*)) over (partition by from_segment) as pct_of_from
from moves
group by from_segment, to_segment
