-- Over: item_daily_close
-- Change of each close against the item's close before it.
select item_id, day, lag(day) over item as prev_day, close_price, lag(close_price) over item as prev_close,
       cast(close_price as double) / nullif(cast(lag(close_price) over item as double), 0) - 1 as day_return
from item_daily_close where close_price is not null
window item as (partition by item_id order by day)
qualify prev_day is not null
