select
    count(*) as n,
    case when count(distinct x) > 1 then covar_pop(x, y) / var_pop(x) end as slope,
    avg(y) - slope * avg(x) as intercept,
    case when count(distinct y) > 1 then slope * covar_pop(x, y) / var_pop(y) end as r2
from (select avg_delivery_days as x, avg_review_score as y from $delivery_time_vs_rating)
