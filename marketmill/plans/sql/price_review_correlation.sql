select
    count(*) as n,
    case when count(distinct item_price_brl) > 1 and count(distinct avg_review_score) > 1
         then round(corr(item_price_brl, avg_review_score), 4) end as correlation
from $pricing_distribution_by_category
