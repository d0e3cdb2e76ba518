-- Over: fct_portfolio
-- Totals over all lots; the cost is rounded once, half away from zero.
select count(*) as lots, count(current_value_pln) as valued_lots,
       round(sum(cast(buy_price_pln as decimal(24,9)) * cast(quantity as decimal(12,0))), 2) as cost_pln,
       sum(current_value_usd) as value_usd, sum(current_value_pln) as value_pln, sum(pnl_total_pln) as pnl_total_pln
from fct_portfolio
