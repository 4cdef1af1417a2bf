select *, row_number() over (partition by category order by week_start desc) <= 12 as is_test
from $weekly_series_filled
qualify count(*) over (partition by category) > 22
