"""Expected-result SQL (DuckDB dialect) for the buyer and order analytics."""

from __future__ import annotations

from dimforge.plans.warehouse_sql import WITH_DIMS, WITH_STAGING, utc_day

_BUYER_ORDERS = WITH_STAGING + f""",
bo as (select *, cast(date_trunc('month', {utc_day('order_timestamp')}) as date) as month_start,
              {utc_day('order_timestamp')} as order_date,
              case when customer_email != '' then customer_email end as buyer
       from stg_orders where status != 'refunded')"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _BUYER_ORDERS + """
select month_start, count(distinct buyer) as active_buyers, count(*) as orders,
       sum(net_amount) as net_revenue
from bo group by 1"""

COHORT_RETENTION_SQL = _BUYER_ORDERS + """,
c as (select buyer, min(month_start) as cohort_month from bo where buyer is not null group by 1),
a as (select distinct buyer, month_start from bo where buyer is not null),
s as (select cohort_month, count(*) as cohort_size from c group by 1)
select c.cohort_month,
       cast(datediff('month', c.cohort_month, a.month_start) as bigint) as month_offset,
       s.cohort_size, count(*) as active_buyers
from a join c using (buyer) join s using (cohort_month)
group by 1, 2, 3"""

NEW_VS_RETURNING_REVENUE_DAILY_SQL = _BUYER_ORDERS + """,
f as (select buyer, min(order_timestamp) as first_ts from bo where buyer is not null group by 1)
select bo.order_date,
       case when bo.buyer is null then 'unknown'
            when bo.order_timestamp = f.first_ts then 'new' else 'returning' end as buyer_type,
       sum(bo.net_amount) as net_revenue, count(*) as order_count
from bo left join f on bo.buyer = f.buyer
group by 1, 2"""

REFUND_RATE_BY_CHANNEL_SQL = WITH_STAGING + """
select channel, count(*) as orders, count(*) filter (where status = 'refunded') as refunds,
       (count(*) filter (where status = 'refunded'))::double / count(*) as refund_rate,
       coalesce(sum(net_amount) filter (where status = 'refunded'), 0) as refunded_net
from stg_orders group by 1"""

IDENTITY_MATCH_RATE_MONTHLY_SQL = WITH_STAGING + f""",
o as (select cast(date_trunc('month', {utc_day('order_timestamp')}) as date) as month_start,
             customer_email,
             customer_email in (select email from stg_customers where email is not null) as is_crm
      from stg_orders)
select month_start, count(*) as orders,
       count(*) filter (where is_crm) as crm_orders,
       count(*) filter (where customer_email is not null and not is_crm) as guest_orders,
       count(*) filter (where customer_email is null) as no_email_orders
from o group by 1"""

DEDUPE_RAW_ORDERS_SQL = """
select distinct on (order_id) * from raw_orders"""

REPEAT_GUEST_BUYERS_SQL = WITH_DIMS + """,
o as (select distinct on (order_id) * from stg_orders
      where status != 'refunded' and customer_email in (select email from guest_members))
select customer_email as email, count(*) as orders, sum(net_amount) as net_revenue,
       min(order_timestamp) as first_order_at, max(order_timestamp) as last_order_at
from o group by 1 having count(*) > 1"""
