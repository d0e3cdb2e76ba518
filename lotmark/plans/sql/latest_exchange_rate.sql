-- Newest staged rate per exact currency pair; ties to rate, then source.
select from_currency, to_currency, rate, fetched_at as rate_fetched_at from (
    select *, row_number() over (partition by from_currency, to_currency
                                 order by fetched_at desc nulls last, rate desc nulls last,
                                          rate_source desc nulls last) as rn
    from (select from_currency, to_currency, cast(rate as decimal(38,9)) as rate,
                 source as rate_source, "timestamp" as fetched_at from exchange_rates)
) where rn = 1
