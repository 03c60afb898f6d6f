"""Expected-result SQL (DuckDB dialect) for revenue by customer history."""

from __future__ import annotations

from dimforge.plans.warehouse_sql import WITH_STAGING, WS, utc_day

_ORDERS = """
orders as (select distinct on (order_id) * from stg_orders where status != 'refunded' and customer_email != '')"""

ORDERS_UNDER_FORMER_EMAIL_SQL = WITH_STAGING + "," + _ORDERS + f""",
log as (select trim(crm_id, {WS}) as crm_id, lower(trim(old_value, {WS})) as was,
               lower(trim(new_value, {WS})) as becomes, changed_at
        from raw_customer_changes where attribute = 'email'
          and trim(crm_id, {WS}) in (select crm_id from raw_customers)),
held as (select crm_id, was as email from log union select crm_id, becomes from log),
former as (select *, count(*) over (partition by email) as holders from held
           where email != '' and email not in (select email from stg_customers where email is not null))
select f.crm_id, f.email as former_email, count(*) as order_count, sum(coalesce(o.net_amount, 0)) as net_revenue,
       max(o.order_timestamp) as last_order_at,
       count(*) filter (where o.order_timestamp > (
           select max(changed_at) from log l
           where l.crm_id = f.crm_id and l.was = f.email and l.becomes is distinct from l.was)) as orders_after_change,
       f.holders
from former f join orders o on o.customer_email = f.email
group by f.crm_id, f.email, f.holders"""

#: Reads the customer history as the table dim_customer_full_history.
REGIONAL_REVENUE_RESTATED_SQL = WITH_STAGING + "," + _ORDERS + f""",
candidates as (
    select o.order_id, o.net_amount, {utc_day('o.order_timestamp')} as day, h.crm_id, v.region,
           row_number() over (partition by o.order_id
                              order by (v.email is not distinct from o.customer_email) desc, h.crm_id) as choice
    from orders o
    join (select distinct email, crm_id from dim_customer_full_history) h on h.email = o.customer_email
    join dim_customer_full_history v
      on v.crm_id = h.crm_id and {utc_day('o.order_timestamp')}
         between coalesce(v.valid_from, date '0001-01-01') and coalesce(v.valid_to, date '9999-12-31')
)
select cast(date_trunc('month', c.day) as date) as month_start, c.region as region_at_order, n.region as region_now,
       count(*) as order_count, sum(coalesce(c.net_amount, 0)) as net_revenue
from candidates c join dim_customer_full_history n on n.crm_id = c.crm_id and n.is_current
where c.choice = 1 group by 1, 2, 3"""

CLOSED_MONTH_REVISIONS_SQL = f"""
with dates as (select cast(range as date) as known_on from range(date '2026-04-30', date '2026-07-01', interval 1 day)),
known as (
    select d.known_on, c.order_id, arg_max(c, (c.changed_at, c.change_id)) as c
    from dates d join raw_order_changes c on {utc_day('c.changed_at')} <= d.known_on group by 1, 2
),
orders as (
    select known_on, c.order_timestamp as placed, c.net_amount as net, c.status as status from known where c.op != 'd'
    union all
    select d.known_on, o.order_timestamp, o.net_amount, o.status
    from dates d, (select distinct on (order_id) * from raw_orders) o
    where not exists (select 1 from known k where k.known_on = d.known_on and k.order_id = o.order_id)
),
months as (
    select known_on, cast(date_trunc('month', {utc_day('placed')}) as date) as order_month,
           count(*) as n, sum(coalesce(net, 0)) as net
    from orders where status not in ('test', 'refunded') group by 1, 2
),
filled as (
    select d.known_on, m.order_month, coalesce(x.n, 0) as order_count, round(coalesce(x.net, 0), 2) as net_revenue
    from dates d cross join (select distinct order_month from months) m
    left join months x on x.known_on = d.known_on and x.order_month is not distinct from m.order_month
)
select *, round(net_revenue - lag(net_revenue) over (partition by order_month order by known_on), 2) as revision
from filled"""
