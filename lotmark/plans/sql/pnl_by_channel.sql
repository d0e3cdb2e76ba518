-- Over: fct_portfolio
-- Value and profit of each purchase channel.
select purchase_channel, count(*) as lots, sum(current_value_pln) as value_pln, sum(pnl_total_pln) as pnl_total_pln
from fct_portfolio group by purchase_channel
