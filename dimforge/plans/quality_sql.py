"""Expected-result SQL (DuckDB dialect) for the validation queries."""

from __future__ import annotations

from dimforge.plans.warehouse_sql import WITH_STAGING, WS

QUARANTINE_INVALID_ORDERS_SQL = f"""
with checked as (
    select *,
           case when customer_email is null or trim(customer_email, {WS}) = '' then 'missing_email'
                when status is null or status not in ('completed', 'shipped', 'delivered', 'refunded', 'test')
                     then 'bad_status'
                when gross_amount is null or discount_amount is null or net_amount is null
                     then 'missing_amount'
                when (status = 'refunded' and (gross_amount > 0 or net_amount > 0 or discount_amount != 0))
                  or (status != 'refunded' and abs(gross_amount - discount_amount - net_amount) > 0.005)
                     then 'amount_mismatch'
           end as reason
    from raw_orders
),
passing as (
    select order_id, row_number() over (partition by order_id) as copy
    from checked where reason is null
)
select order_id, reason from checked where reason is not null
union all
select order_id, 'duplicate' from passing where copy > 1"""

QUARANTINE_INVALID_TIER_ROWS_SQL = WITH_STAGING + """,
day as (select crm_id, valid_from,
               count(distinct tier) + max(case when tier is null then 1 else 0 end) as n_tiers
        from stg_tier_history group by 1, 2),
checked as (
    select t.crm_id, t.tier, t.valid_from,
           case when t.tier is null or t.tier not in ('Bronze', 'Silver', 'Gold') then 'bad_tier'
                when t.crm_id not in (select crm_id from raw_customers) then 'unknown_customer'
                when d.n_tiers > 1 then 'conflict'
           end as reason
    from stg_tier_history t join day d
      on d.crm_id is not distinct from t.crm_id and d.valid_from is not distinct from t.valid_from
),
passing as (
    select crm_id, tier, valid_from,
           row_number() over (partition by crm_id, tier, valid_from) as copy
    from checked where reason is null
)
select crm_id, tier, valid_from, reason from checked where reason is not null
union all
select crm_id, tier, valid_from, 'duplicate' from passing where copy > 1"""
