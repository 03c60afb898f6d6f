"""Expected-result SQL (DuckDB dialect) for the reports and extra checks.

Built on the warehouse CTEs; each constant is one query's full result.
"""

from __future__ import annotations

from dimforge.plans.warehouse_sql import WITH_FACT, WITH_STAGING, utc_day

DQ_ORPHAN_ORDERS_SQL = WITH_FACT + """
select o.order_id, o.customer_email, o.order_timestamp, o.net_amount, o.status,
       case when o.customer_email is null then 'no_email'
            when not exists (select 1 from dim_customer c where c.email = o.customer_email)
                 then 'no_member'
            else 'not_covered' end as reason
from fct_orders o where o.customer_key is null"""

DQ_DUPLICATE_CRM_EMAILS_SQL = WITH_STAGING + """
select email, count(*) as crm_count, list_sort(list(crm_id)) as crm_ids
from stg_customers where email is not null group by email having count(*) > 1"""

DQ_SCD2_INTERVAL_INTEGRITY_SQL = WITH_FACT + """,
crm as (select *, row_number() over () as rid from dim_customer where not is_guest),
per as (select crm_id, count(*) as versions,
               bool_or(tier_valid_to < tier_valid_from) as has_empty,
               count(*) filter (where is_current) as n_current
        from crm group by crm_id),
ov as (select distinct a.crm_id
       from crm a join crm b on a.crm_id = b.crm_id and a.rid < b.rid
       where (a.tier_valid_to is null or a.tier_valid_to >= a.tier_valid_from)
         and (b.tier_valid_to is null or b.tier_valid_to >= b.tier_valid_from)
         and a.tier_valid_from <= coalesce(b.tier_valid_to, date '9999-12-31')
         and b.tier_valid_from <= coalesce(a.tier_valid_to, date '9999-12-31'))
select crm_id, 'empty_interval' as issue, versions from per where has_empty
union all
select p.crm_id, 'overlap', p.versions from per p join ov using (crm_id)
union all
select crm_id, 'current_count', versions from per where n_current != 1"""

DQ_FACT_FOREIGN_KEYS_SQL = WITH_FACT + """
select order_id, customer_key, date_key, 'customer_key' as missing from fct_orders o
where customer_key is not null
  and not exists (select 1 from dim_customer c where c.customer_key = o.customer_key)
union all
select order_id, customer_key, date_key, 'date_key' from fct_orders o
where date_key is not null
  and not exists (select 1 from dim_date d
                  where cast(strftime(d.date_day, '%Y%m%d') as bigint) = o.date_key)"""

DQ_FACT_GRAIN_SQL = WITH_FACT + """
select f.order_id, f.fact_rows, s.staged_rows
from (select order_id, count(*) as fact_rows from fct_orders group by 1 having count(*) > 1) f
join (select order_id, count(*) as staged_rows from stg_orders group by 1) s using (order_id)"""

REVENUE_TREND_MONTHLY_SQL = WITH_FACT + """
select cast(date_trunc('month', date_day) as date) as month_start, region,
       sum(net_revenue) as net_revenue, cast(sum(order_count) as bigint) as order_count
from agg_revenue_daily group by 1, 2"""

TIER_DISTRIBUTION_SQL = WITH_FACT + """
select current_tier, count(*) as customers,
       count(*) filter (where lifetime_order_count > 0) as buyers,
       cast(sum(lifetime_order_count) as bigint) as lifetime_order_count,
       sum(lifetime_net_revenue) as lifetime_net_revenue
from agg_customer_lifetime group by 1"""

TOP_CUSTOMERS_BY_REVENUE_SQL = WITH_FACT + """
select * from (
  select cast(row_number() over (order by round(lifetime_net_revenue, 2) desc, customer_key) as bigint) as rank,
         customer_key, crm_id, is_guest, lifetime_order_count, lifetime_net_revenue
  from agg_customer_lifetime) t
where rank <= 100"""

RFM_SCORES_SQL = WITH_FACT + """,
b as (select customer_key, days_since_last_order as r, lifetime_order_count as f,
             round(lifetime_net_revenue, 2) as m
      from agg_customer_lifetime where lifetime_order_count > 0),
n as (select count(*) as n from b)
select customer_key,
       cast(1 + floor(5 * (rank() over (order by r desc) - 1) / n.n) as bigint) as recency_score,
       cast(1 + floor(5 * (rank() over (order by f) - 1) / n.n) as bigint) as frequency_score,
       cast(1 + floor(5 * (rank() over (order by m) - 1) / n.n) as bigint) as monetary_score
from b, n"""

REVENUE_RUNNING_TOTAL_SQL = WITH_FACT + """,
d as (select region, date_day, sum(net_revenue) as daily_net_revenue
      from agg_revenue_daily where date_day is not null group by 1, 2)
select region, date_day, daily_net_revenue,
       sum(daily_net_revenue) over (partition by region order by date_day
                                    rows between unbounded preceding and current row) as running_net_revenue
from d"""

REVENUE_ROLLUP_CUBE_SQL = WITH_FACT + """,
m as (select cast(date_trunc('month', date_day) as date) as month_start, region,
             acquisition_channel, net_revenue, order_count from agg_revenue_daily)
select 0 as level, month_start, region, acquisition_channel, sum(net_revenue) as net_revenue,
       cast(sum(order_count) as bigint) as order_count from m group by 2, 3, 4
union all
select 1, month_start, region, null, sum(net_revenue), cast(sum(order_count) as bigint) from m group by 2, 3
union all
select 2, month_start, null, null, sum(net_revenue), cast(sum(order_count) as bigint) from m group by 2
union all
select 3, null, null, null, sum(net_revenue), cast(sum(order_count) as bigint) from m"""

REVENUE_BY_TIER_AT_ORDER_SQL = WITH_FACT + f""",
t as (select o.net_amount, cast(date_trunc('month', {utc_day('o.order_timestamp')}) as date) as month_start,
             case when o.customer_key is null then null
                  when (select bool_or(c.is_guest) from dim_customer c where c.customer_key = o.customer_key) then 'Guest'
                  else (select min(c.tier) from dim_customer c where c.customer_key = o.customer_key) end as tier_at_order
      from fct_orders o where o.status != 'refunded')
select month_start, tier_at_order, sum(net_amount) as net_revenue, count(*) as order_count,
       sum(net_amount) / count(*) as average_order_value
from t group by 1, 2"""

ORPHAN_REVENUE_MONTHLY_SQL = WITH_FACT + f"""
select cast(date_trunc('month', {utc_day('order_timestamp')}) as date) as month_start,
       count(*) as orders, count(*) filter (where customer_key is null) as orphan_orders,
       sum(net_amount) as net_revenue,
       coalesce(sum(net_amount) filter (where customer_key is null), 0) as orphan_net_revenue
from fct_orders where status != 'refunded' group by 1"""

CUSTOMER_TIER_AS_OF_SQL = WITH_FACT + """
select crm_id, email, tier, tier_valid_from from dim_customer
where not is_guest and tier_valid_from <= date '2025-06-30'
  and (tier_valid_to is null or date '2025-06-30' <= tier_valid_to)"""

TIER_SNAPSHOT_MONTHLY_SQL = WITH_FACT + """,
days as (select last_day(cast(range as date)) as snapshot_date
         from range(timestamp '2024-01-01', timestamp '2026-05-01', interval 1 month))
select d.snapshot_date, c.tier, count(*) as customers
from days d join dim_customer c
  on not c.is_guest and c.tier_valid_from <= d.snapshot_date
 and (c.tier_valid_to is null or d.snapshot_date <= c.tier_valid_to)
group by 1, 2"""

#: Reads the two rollups as tables.
REGIONAL_SCORECARD_SQL = """
with regions as (select region from agg_revenue_daily union select region from agg_customer_lifetime)
select r.region,
       coalesce((select sum(net_revenue) from agg_revenue_daily d where d.region is not distinct from r.region), 0)
           as net_revenue,
       coalesce((select sum(order_count) from agg_revenue_daily d where d.region is not distinct from r.region), 0)
           as order_count,
       (select count(*) from agg_customer_lifetime l where l.region is not distinct from r.region) as customers,
       (select count(*) from agg_customer_lifetime l
        where l.region is not distinct from r.region and lifetime_order_count > 0) as buyers,
       (select avg(days_since_last_order) from agg_customer_lifetime l
        where l.region is not distinct from r.region and lifetime_order_count > 0) as average_days_since_last_order
from regions r"""
