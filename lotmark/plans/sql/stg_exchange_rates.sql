-- FX history staged: 9-place rate, source and time renamed.
select from_currency, to_currency, cast(rate as decimal(38,9)) as rate,
       source as rate_source, "timestamp" as fetched_at
from exchange_rates
