select
    (select count(*) from $churn_90_plus_days) as churned_customers,
    count(*) as segment_count,
    ifnull(first(segment order by customers desc, segment), 'N/A') as largest_segment
from $rfm_segment_sizes
