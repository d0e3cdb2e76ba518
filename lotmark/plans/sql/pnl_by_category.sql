-- Over: fct_portfolio
-- Value and profit of each category.
select category, count(*) as lots, sum(quantity) as quantity, sum(current_value_pln) as value_pln,
       sum(pnl_total_pln) as pnl_total_pln
from fct_portfolio group by category
