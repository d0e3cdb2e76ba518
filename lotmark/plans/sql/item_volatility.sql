-- Over: item_price_returns
-- Spread of the daily log returns of each item.
select item_id, count(*) as n, avg(ln(cast(close_price as double) / cast(prev_close as double))) as mean_log_return,
       stddev_samp(ln(cast(close_price as double) / cast(prev_close as double))) as volatility
from item_price_returns where close_price > 0 and prev_close > 0
group by item_id having count(*) > 1
