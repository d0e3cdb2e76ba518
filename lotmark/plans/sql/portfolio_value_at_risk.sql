-- Over: dim_assets, fct_portfolio, item_price_returns
-- Loss on the worst days if the lots of the newest run had been held then.
with held as (
    select item_id, sum(cast(current_value_pln as double)) as v
    from fct_portfolio join (select asset_id, last_updated from dim_assets) using (asset_id)
    where last_updated = (select max(last_updated) from assets_history) group by item_id),
outcomes as (
    select day, sum(coalesce(v * day_return, 0)) as outcome from item_price_returns left join held using (item_id)
    where day_return is not null group by day),
ranked as (select *, row_number() over (order by outcome, day) as place, count(*) over () as scenarios from outcomes)
select confidence, max(scenarios) as scenarios, -max(outcome) as var_pln, -avg(outcome) as shortfall_pln, arg_min(day, place) as worst_day
from ranked cross join (values (0.95::double, 20), (0.99::double, 100)) as tails (confidence, one_in)
where place <= ceil(scenarios / one_in) group by confidence
