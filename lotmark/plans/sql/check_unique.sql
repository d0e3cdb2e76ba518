-- Over: fct_portfolio
-- Keys of the fact that occur more than once.
select asset_sk as value, count(*) as occurrences from fct_portfolio
where asset_sk is not null group by asset_sk having count(*) > 1
