-- Over: fct_portfolio
-- Nulls in each column of the fact.
select column_name, total_rows - present as null_rows, total_rows
from (unpivot (select count(columns('(.*)')) as '\1' from fct_portfolio) on columns(*) into name column_name value present)
cross join (select count(*) as total_rows from fct_portfolio)
