"""Expected-result SQL (DuckDB dialect) for tier analytics and dimension variants."""

from __future__ import annotations

from dimforge.plans.warehouse_sql import FACT_CTES, WITH_DIMS, WITH_STAGING, utc_day

TIER_TRANSITION_COUNTS_SQL = WITH_STAGING + """,
r as (select distinct crm_id, tier, valid_from from stg_tier_history),
d as (select crm_id, valid_from,
             lead(valid_from) over (partition by crm_id order by valid_from) as nxt
      from (select distinct crm_id, valid_from from r) x)
select a.tier as from_tier, b.tier as to_tier, count(*) as transitions
from d join r a on a.crm_id = d.crm_id and a.valid_from = d.valid_from
       join r b on b.crm_id = d.crm_id and b.valid_from = d.nxt
group by 1, 2"""

DAYS_TO_FIRST_UPGRADE_SQL = WITH_STAGING + """,
b as (select crm_id, min(valid_from) as first_bronze from stg_tier_history
      where tier = 'Bronze' group by 1),
u as (select t.crm_id, b.first_bronze, min(t.valid_from) as first_upgrade
      from stg_tier_history t join b using (crm_id)
      where t.tier in ('Silver', 'Gold') and t.valid_from > b.first_bronze group by 1, 2)
select u.crm_id, u.first_bronze, u.first_upgrade,
       case when exists (select 1 from stg_tier_history g where g.crm_id = u.crm_id
                         and g.valid_from = u.first_upgrade and g.tier = 'Gold')
            then 'Gold' else 'Silver' end as upgrade_tier,
       cast(u.first_upgrade - u.first_bronze as bigint) as days_to_upgrade
from u"""

_BACKDATED = WITH_DIMS + f""",
m as (select crm_id, min(tier_valid_from) as m from dim_customer where not is_guest group by 1),
f as (select customer_email, min({utc_day('order_timestamp')}) as f from stg_orders
      where customer_email is not null group by 1),
dim_backdated as (
    select c.customer_key, c.crm_id, c.email, c.full_name, c.signup_date, c.region,
           c.acquisition_channel, c.tier,
           case when c.tier_valid_from = m.m
                     and (c.tier_valid_to is null or c.tier_valid_to >= m.m)
                then least(m.m, coalesce(f.f, m.m)) else c.tier_valid_from end as tier_valid_from,
           c.tier_valid_to, c.is_current, c.is_guest
    from dim_customer c join m using (crm_id) left join f on f.customer_email = c.email
    where not c.is_guest
    union all
    select * from dim_customer where is_guest
)"""

DIM_CUSTOMER_BACKDATED_SQL = _BACKDATED + "\nselect * from dim_backdated"

FCT_ORDERS_BACKDATED_SQL = (
    _BACKDATED + "," + FACT_CTES.replace("left join dim_customer c", "left join dim_backdated c")
    + "\nselect * from fct_orders")

FCT_ORDERS_UNKNOWN_MEMBER_SQL = WITH_DIMS + "," + FACT_CTES + """
select order_id, coalesce(customer_key, 'unknown') as customer_key, date_key, customer_email,
       order_timestamp, gross_amount, discount_amount, net_amount, channel, status
from fct_orders"""
