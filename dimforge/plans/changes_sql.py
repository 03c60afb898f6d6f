"""Expected-result SQL (DuckDB dialect) for the order change feed queries."""

from __future__ import annotations

from dimforge.plans.warehouse_sql import DIM_CTES, FACT_CTES, STAGING_CTES

CURRENT_ORDERS_CTE = """
snapshot as (select distinct on (order_id) * from raw_orders),
deciding as (select * from (
    select *, row_number() over (partition by order_id order by changed_at desc, change_id desc) as rn
    from raw_order_changes) x where rn = 1),
current_orders as (
    select s.* from snapshot s where s.order_id not in (select order_id from deciding)
    union all
    select order_id, customer_email, order_timestamp, gross_amount, discount_amount, net_amount,
           channel, status
    from deciding where op != 'd'
)"""

CURRENT_ORDERS_FROM_CHANGES_SQL = "with " + CURRENT_ORDERS_CTE + "\nselect * from current_orders"

STATUS_TRANSITION_COUNTS_SQL = "with " + CURRENT_ORDERS_CTE + """,
seq as (
    select c.order_id, timestamp '0001-01-01' as changed_at, -1 as change_id,
           case when s.order_id is null then '(new)' else s.status end as status
    from (select distinct order_id from raw_order_changes) c
    left join snapshot s using (order_id)
    union all
    select order_id, cast(timezone('UTC', changed_at) as timestamp), change_id,
           case when op = 'd' then '(deleted)' else status end
    from raw_order_changes
),
moves as (
    select lag(status) over (partition by order_id order by changed_at, change_id) as from_status,
           status as to_status,
           row_number() over (partition by order_id order by changed_at, change_id) as pos
    from seq
)
select from_status, to_status, count(*) as transitions
from moves where pos > 1 and from_status is distinct from to_status
group by 1, 2"""

_UPSERTED = ("with " + CURRENT_ORDERS_CTE + ","
             + STAGING_CTES.replace("from raw_orders", "from current_orders")
             + "," + DIM_CTES + "," + FACT_CTES)

FCT_ORDERS_UPSERT_SQL = _UPSERTED + "\nselect * from fct_orders"

FCT_ORDER_FULFILMENT_SQL = """
with steps as (
    select order_id, changed_at, change_id, case when op != 'd' then status end as status, op
    from raw_order_changes
    union all
    select order_id, timestamptz '0001-01-01 00:00:00+00', -1, any_value(status), null from raw_orders group by 1
),
marked as (
    select *, lag(status) over (partition by order_id order by changed_at, change_id) is distinct from status as entered,
           row_number() over (partition by order_id order by changed_at, change_id) as pos
    from steps
),
shipped as (select order_id, min(pos) as pos from marked
            where change_id >= 0 and entered and status = 'shipped' group by 1),
delivered as (select m.order_id, min(m.pos) as pos from marked m left join shipped s using (order_id)
              where m.change_id >= 0 and m.entered and m.status = 'delivered' and m.pos > coalesce(s.pos, 0) group by 1),
last as (select order_id, max(pos) as pos from marked group by 1),
result as (
    select c.order_id,
           (select m.changed_at from marked m join shipped s using (order_id, pos) where m.order_id = c.order_id) as shipped_at,
           (select m.changed_at from marked m join delivered d using (order_id, pos) where m.order_id = c.order_id) as delivered_at,
           (select m.changed_at from marked m join last l using (order_id, pos)
            where m.order_id = c.order_id and m.op = 'd') as deleted_at,
           (select m.status from marked m join last l using (order_id, pos) where m.order_id = c.order_id) as current_status
    from (select distinct order_id from raw_order_changes) c
)
select order_id, shipped_at, delivered_at, deleted_at,
       cast(floor((epoch_us(delivered_at) - epoch_us(shipped_at)) / 1000000) as bigint) as seconds_to_deliver,
       current_status
from result"""
