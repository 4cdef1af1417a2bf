select person as customer_unique_id, min(month) as cohort_month
from $purchases
group by person
order by cohort_month, person
