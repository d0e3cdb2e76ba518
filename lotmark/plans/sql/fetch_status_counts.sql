-- Landed calls by source, attempt and status text ('exception' for a raised call).
select source, attempt, coalesce(cast(status as varchar), 'exception') as status,
       count(*) as calls, count(body) as with_body
from (select 'price' as source, attempt, status, body from quote_responses
      union all
      select 'fx_' || endpoint, attempt, status, body from fx_responses)
group by all
