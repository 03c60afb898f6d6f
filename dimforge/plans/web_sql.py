"""Expected-result SQL (DuckDB dialect) for the click-stream queries.

Sessions are cut with a plain `lag` window per visitor here, the simple
formulation the distributed sessionizer must agree with.
"""

from __future__ import annotations

from dimforge.plans.warehouse_sql import WITH_FACT, WITH_STAGING, WS, utc_day


def utc_ts(naive: str) -> str:
    """A naive UTC timestamp expression as an instant."""
    return f"timezone('UTC', {naive})"


DEDUPED_CTE = """
deduped as (
    select * exclude (rn) from (
        select *, row_number() over (
            partition by event_id
            order by received_at, anonymous_id nulls first, customer_email nulls first,
                     event_type nulls first, event_timestamp nulls first, session_id nulls first,
                     page_url nulls first) as rn
        from raw_web_events) x
    where rn = 1
)"""

SESSION_CTES = DEDUPED_CTE + f""",
ev as (
    select anonymous_id, event_id, event_timestamp, event_type,
           nullif(lower(trim(customer_email, {WS})), '') as email,
           lag(event_timestamp) over (partition by anonymous_id order by event_timestamp, event_id) as prev
    from deduped
),
numbered as (
    select *, sum(case when prev is null or event_timestamp - prev > interval 30 minutes then 1 else 0 end)
              over (partition by anonymous_id order by event_timestamp, event_id
                    rows between unbounded preceding and current row) as sn
    from ev
),
web_sessions as (
    select anonymous_id, min(event_timestamp) as session_start, max(event_timestamp) as session_end,
           count(*) as event_count,
           first(email order by event_timestamp, email) filter (where email is not null) as customer_email,
           bool_or(event_type = 'checkout_complete') as converted,
           bool_or(event_type = 'add_to_cart') as has_cart,
           bool_or(event_type = 'checkout_start') as has_checkout_start
    from numbered group by anonymous_id, sn
)"""

DEDUPE_WEB_EVENTS_SQL = "with " + DEDUPED_CTE + "\nselect * from deduped"

WEB_SESSIONS_SQL = "with " + SESSION_CTES + """
select anonymous_id, session_start, session_end, event_count, customer_email, converted
from web_sessions"""

SESSION_FUNNEL_DAILY_SQL = "with " + SESSION_CTES + f"""
select {utc_day('session_start')} as session_date, count(*) as sessions,
       count(*) filter (where has_cart) as with_add_to_cart,
       count(*) filter (where has_checkout_start) as with_checkout_start,
       count(*) filter (where converted) as with_checkout_complete
from web_sessions group by 1"""

STITCHED_WEB_EVENTS_SQL = "with " + DEDUPED_CTE + f""",
e as (select event_id, anonymous_id, event_timestamp,
             nullif(lower(trim(customer_email, {WS})), '') as known_email from deduped),
v as (select anonymous_id, first(known_email order by event_timestamp, event_id) as visitor_email
      from e where known_email is not null group by 1)
select e.event_id, e.anonymous_id, e.event_timestamp, e.known_email,
       coalesce(e.known_email, v.visitor_email) as resolved_email,
       e.known_email is null and coalesce(e.known_email, v.visitor_email) is not null as is_stitched
from e left join v using (anonymous_id)"""

LATE_ARRIVAL_REPORT_SQL = "with " + DEDUPED_CTE + f"""
select {utc_day('event_timestamp')} as event_date, count(*) as events,
       count(*) filter (where received_at - event_timestamp > interval 1 hour) as late_events,
       cast(floor(max(epoch_us(received_at) - epoch_us(event_timestamp)) / 1000000) as bigint)
           as max_delay_seconds
from deduped group by 1"""

WEB_EVENT_COUNTS_HOURLY_SQL = "with " + DEDUPED_CTE + f"""
select {utc_ts("date_trunc('hour', timezone('UTC', event_timestamp))")} as window_start,
       event_type, count(*) as event_count, count(distinct anonymous_id) as visitors
from deduped group by 1, 2"""

TOP_PAGES_MONTHLY_SQL = "with " + DEDUPED_CTE + f""",
v as (select cast(date_trunc('month', {utc_day('event_timestamp')}) as date) as month_start,
             split_part(page_url, '?', 1) as path, count(*) as views
      from deduped where event_type = 'page_view' and page_url is not null group by 1, 2),
r as (select *, row_number() over (partition by month_start order by views desc, path) as rank from v)
select month_start, cast(rank as bigint) as rank, path, views from r where rank <= 10"""

VISITOR_TO_CUSTOMER_MATCH_SQL = WITH_STAGING + f""",
e as (select anonymous_id, event_id, event_timestamp,
             nullif(lower(trim(customer_email, {WS})), '') as email from raw_web_events),
v as (select anonymous_id, first(email order by event_timestamp, event_id) as visitor_email,
             count(distinct email) as emails_seen
      from e where email is not null group by 1)
select v.anonymous_id, v.visitor_email, v.emails_seen,
       (select min(c.crm_id) from stg_customers c where c.email = v.visitor_email) as crm_id
from v"""

ORDER_ATTRIBUTION_LAST_SESSION_SQL = "with " + SESSION_CTES + "," + WITH_STAGING[5:] + """,
o as (select distinct on (order_id) order_id, customer_email, order_timestamp from stg_orders
      where status != 'refunded' and customer_email is not null and customer_email != ''),
c as (select o.order_id, s.anonymous_id, s.session_start,
             row_number() over (partition by o.order_id
                                order by s.session_start desc, s.anonymous_id) as rn
      from o join web_sessions s
        on s.customer_email = o.customer_email
       and s.session_start >= o.order_timestamp - interval 7 days
       and s.session_start <= o.order_timestamp)
select o.order_id, c.anonymous_id, c.session_start,
       cast(floor((epoch_us(o.order_timestamp) - epoch_us(c.session_start)) / 60000000) as bigint)
           as minutes_before_order
from o left join c on c.order_id = o.order_id and c.rn = 1"""

CUSTOMER_360_SQL = WITH_FACT + "," + SESSION_CTES + """,
w as (select customer_email as email, count(*) as session_count,
             count(*) filter (where converted) as converted_sessions,
             max(session_end) as last_session_end
      from web_sessions where customer_email is not null group by 1)
select l.customer_key, e.email, l.lifetime_order_count, l.lifetime_net_revenue,
       coalesce(w.session_count, 0) as session_count,
       coalesce(w.converted_sessions, 0) as converted_sessions, w.last_session_end
from agg_customer_lifetime l
left join (select customer_key, min(email) as email from dim_customer where is_current group by 1) e
  using (customer_key)
left join w on w.email = e.email"""

SESSIONS_BY_ACQUISITION_CHANNEL_SQL = "with " + SESSION_CTES + "," + WITH_STAGING[5:] + f""",
crm as (select email, arg_min(acquisition_channel, crm_id) as acquisition_channel
        from stg_customers where email is not null group by 1)
select {utc_day('s.session_start')} as session_date, c.acquisition_channel,
       count(*) as sessions, count(*) filter (where s.converted) as converted_sessions,
       (count(*) filter (where s.converted))::double / count(*) as conversion_rate
from web_sessions s left join crm c on c.email = s.customer_email
group by 1, 2"""

PAGE_FLOW_SQL = "with " + SESSION_CTES + """,
views as (
    select n.anonymous_id, n.sn, n.event_timestamp, n.event_id, split_part(d.page_url, '?', 1) as path
    from numbered n join deduped d using (event_id)
    where d.event_type = 'page_view' and d.page_url is not null
),
moves as (
    select coalesce(lag(path) over w, '(entry)') as from_path, path as to_path from views
    window w as (partition by anonymous_id, sn order by event_timestamp, event_id)
    union all
    select last(path order by event_timestamp, event_id), '(exit)' from views group by anonymous_id, sn
)
select from_path, to_path, count(*) as steps, count(*) / sum(count(*)) over (partition by from_path) as share
from moves group by 1, 2"""

ABANDONED_CARTS_SQL = "with " + SESSION_CTES + "," + WITH_STAGING[5:] + """,
carts as (select anonymous_id, sn, count(*) as cart_additions, min(event_timestamp) as at
          from numbered where event_type = 'add_to_cart' group by 1, 2)
select s.anonymous_id, s.session_start, s.session_end, s.customer_email, c.cart_additions
from web_sessions s join carts c on c.anonymous_id = s.anonymous_id and c.at between s.session_start and s.session_end
where s.customer_email is not null and not s.converted and not exists (
    select 1 from stg_orders o
    where o.customer_email = s.customer_email and o.status is distinct from 'refunded'
      and o.order_timestamp between s.session_start and s.session_end + interval 7 days)"""
