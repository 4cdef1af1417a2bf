-- A time is readable if printing it gives back the very same text.
select order_id, customer_id, order_status,
    case when strftime(try_cast(columns('_timestamp|_at|_date') as timestamp), '%c')
            = columns('_timestamp|_at|_date')
        then try_cast(columns('_timestamp|_at|_date') as timestamp) end
from (select distinct * from raw_orders)
