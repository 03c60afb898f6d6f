"""Expected-result SQL (DuckDB dialect) for the whole-warehouse build status.

The graph is fixed, so the status of every node follows from the six check
results: a failing tier-log check skips everything built from the tier log
and the checks on those models.
"""

from __future__ import annotations

from dimforge.plans.warehouse_sql import WITH_FACT

BUILD_WAREHOUSE_SQL = WITH_FACT + """,
acc as (select count(*) as n from (
    select tier from stg_tier_history
    where tier is not null and tier not in ('Bronze', 'Silver', 'Gold') group by 1) x),
uniq as (select count(*) as n from (
    select 1 from stg_tier_history group by crm_id, valid_from having count(*) > 1) x),
ok as (select (select n from acc) = 0 and (select n from uniq) = 0 as tiers_ok),
fct_total as (select sum(net_amount) as t from fct_orders where status != 'refunded'),
rev as (select count(*) as n from (select 1 from fct_total
    where abs((select sum(net_revenue) from agg_revenue_daily) - t) > 0.01) x),
life as (select count(*) as n from (select 1 from fct_total
    where abs((select sum(lifetime_net_revenue) from agg_customer_lifetime) - t) > 0.01) x),
ukey as (select count(*) as n from (select customer_key from agg_customer_lifetime
    where customer_key is not null group by 1 having count(*) > 1) x),
nkey as (select count(*) as n from agg_customer_lifetime where customer_key is null),
checks as (
    select 'dq_accepted_tiers' as node, 5 as pos, (select n from acc) as n, true as ran
    union all select 'dq_unique_tier_change', 6, (select n from uniq), true
    union all select 'dq_revenue_totals', 11, (select n from rev), (select tiers_ok from ok)
    union all select 'dq_unique_lifetime_key', 13, (select n from ukey), (select tiers_ok from ok)
    union all select 'dq_not_null_lifetime_key', 14, (select n from nkey), (select tiers_ok from ok)
    union all select 'dq_lifetime_totals', 15, (select n from life), (select tiers_ok from ok)
),
models as (
    select * from (values ('stg_customers', false), ('stg_orders', false),
                          ('stg_tier_history', false), ('stg_web_events', false),
                          ('dim_date', false), ('dim_customer', true), ('fct_orders', true),
                          ('agg_revenue_daily', true), ('agg_customer_lifetime', true))
        as m(node, needs_tiers)
)
select node, 'model' as kind,
       case when needs_tiers and not (select tiers_ok from ok) then 'skipped' else 'built' end
           as status,
       cast(null as bigint) as violations
from models
union all
select node, 'check',
       case when not ran then 'skipped' when n = 0 then 'pass' else 'fail' end,
       case when ran then cast(n as bigint) end
from checks"""
