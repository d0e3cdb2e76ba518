-- Over: stg_prices
-- Closing, lowest and highest price of each item and day.
select item_id, cast(fetched_at as date) as day,
       first(price_usd order by fetched_at desc, price_usd desc nulls last) as close_price,
       min(price_usd) as low_price, max(price_usd) as high_price, count(price_usd) as quotes
from stg_prices group by 1, 2
