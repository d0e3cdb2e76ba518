-- Over: dim_assets, fct_portfolio
-- The eight data tests of the marts.
select 'dim_assets' as model, 'asset_sk' as column_name, 'unique' as test, failures, failures = 0 as passed from (select count(*) as failures from (select asset_sk from dim_assets where asset_sk is not null group by asset_sk having count(*) > 1))
union all
select 'dim_assets' as model, 'asset_sk' as column_name, 'not_null' as test, failures, failures = 0 as passed from (select count(*) as failures from dim_assets where asset_sk is null)
union all
select 'dim_assets' as model, 'asset_id' as column_name, 'not_null' as test, failures, failures = 0 as passed from (select count(*) as failures from dim_assets where asset_id is null)
union all
select 'dim_assets' as model, 'item_id' as column_name, 'not_null' as test, failures, failures = 0 as passed from (select count(*) as failures from dim_assets where item_id is null)
union all
select 'fct_portfolio' as model, 'asset_sk' as column_name, 'unique' as test, failures, failures = 0 as passed from (select count(*) as failures from (select asset_sk from fct_portfolio where asset_sk is not null group by asset_sk having count(*) > 1))
union all
select 'fct_portfolio' as model, 'asset_sk' as column_name, 'not_null' as test, failures, failures = 0 as passed from (select count(*) as failures from fct_portfolio where asset_sk is null)
union all
select 'fct_portfolio' as model, 'current_price_usd' as column_name, 'not_null' as test, failures, failures = 0 as passed from (select count(*) as failures from fct_portfolio where current_price_usd is null)
union all
select 'fct_portfolio' as model, 'usd_pln_rate' as column_name, 'not_null' as test, failures, failures = 0 as passed from (select count(*) as failures from fct_portfolio where usd_pln_rate is null)
