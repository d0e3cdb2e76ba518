-- Over: item_holdings
-- The ten most valuable items and their share of the whole value.
select row_number() over (order by value_pln desc, item_id) as rank, item_id, value_pln,
       cast(value_pln as double) / nullif(cast(sum(value_pln) over () as double), 0) as share
from item_holdings where value_pln is not null
qualify rank <= 10
