"""Expected-result SQL (DuckDB dialect) for identity resolution: components by
recursive reachability, a formulation independent of label propagation."""

from __future__ import annotations

from dimforge.plans.warehouse_sql import WS, WITH_STAGING, utc_day

IDENTITY_GRAPH_COMPONENTS_SQL = f"""
with recursive
links as (
    select distinct anonymous_id, nullif(lower(trim(customer_email, {WS})), '') as email
    from raw_web_events
),
edges as (
    select 'v:' || anonymous_id as a, 'e:' || email as b from links where email is not null
    union
    select 'e:' || email, 'v:' || anonymous_id from links where email is not null
),
reach(n, m) as (
    select a, b from edges
    union
    select r.n, e.b from reach r join edges e on e.a = r.m
)
select substr(n, 3) as node,
       case when n like 'v:%' then 'visitor' else 'email' end as node_type,
       min(substr(m, 3)) filter (where m like 'e:%') as component_id,
       count(distinct m) as component_size
from reach group by n"""

CRM_GOLDEN_RECORDS_SQL = WITH_STAGING + """
select first(crm_id order by signup_date nulls last, crm_id) as master_crm_id, max(email) as email,
       first(full_name order by signup_date nulls last, crm_id) filter (where full_name is not null) as full_name,
       first(signup_date order by signup_date nulls last, crm_id) as signup_date,
       first(region order by signup_date nulls last, crm_id) filter (where region is not null) as region,
       first(acquisition_channel order by signup_date nulls last, crm_id)
           filter (where acquisition_channel is not null) as acquisition_channel,
       count(*) as record_count
from stg_customers
group by case when email != '' then email end, case when coalesce(email, '') = '' then crm_id end"""

GUEST_TO_CRM_CONVERSIONS_SQL = WITH_STAGING + f""",
o as (select distinct on (order_id) * from stg_orders where status != 'refunded'),
r as (select email, min(signup_date) as registered_on from stg_customers
      where email != '' group by 1 having min(signup_date) is not null)
select r.email, (select min(c.crm_id) from stg_customers c
                 where c.email = r.email and c.signup_date = r.registered_on) as crm_id,
       r.registered_on, min(o.order_timestamp) as first_order_at, count(*) as guest_orders,
       sum(coalesce(o.net_amount, 0)) as guest_net_revenue,
       datediff('day', {utc_day('min(o.order_timestamp)')}, r.registered_on) as days_to_registration
from r join o on o.customer_email = r.email and {utc_day('o.order_timestamp')} < r.registered_on
group by r.email, r.registered_on"""
