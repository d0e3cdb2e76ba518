-- Over: fct_portfolio
-- Lots, units and value of each item.
select item_id, count(*) as lots, sum(quantity) as quantity, max(current_price_usd) as current_price_usd,
       sum(current_value_usd) as value_usd, sum(current_value_pln) as value_pln
from fct_portfolio group by item_id
