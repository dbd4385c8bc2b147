"""Declared schemas of the raw feeds.

Nothing is inferred: every feed is read with these types.  Times arrive
zone-less and mean UTC; they are read as ``timestamp_ntz`` and turned into
``timestamp`` under a UTC session zone by ``revlens.sources.feeds``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    "accounts": "account_id bigint, company_name string, domain string, industry string, "
    "employee_count int, country string, lifecycle_stage string, plan_name string, "
    "billing_cycle string, mrr decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz",
    "contacts": "contact_id bigint, account_id bigint, email string, first_name string, "
    "last_name string, job_title string, phone string, lead_score int, raw_source string, "
    "lifecycle_stage string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "account_snapshots": "snapshot_id bigint, account_id bigint, captured_at timestamp_ntz, "
    "status string, plan_type string, mrr decimal(18,2), employee_count int, asset_count int, "
    "updated_at timestamp_ntz",
    "product_events": "event_id bigint, distinct_id string, event string, ts timestamp_ntz, "
    "received_at timestamp_ntz, properties string, source string",
    "subscriptions": "subscription_id bigint, account_id bigint, customer_email string, "
    "plan_name string, billing_cycle string, status string, mrr decimal(18,2), trial_days int, "
    "started_at timestamp_ntz, ends_at timestamp_ntz, canceled_at timestamp_ntz, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    "billing_charges": "charge_id bigint, subscription_id bigint, customer_email string, "
    "charge_date date, amount decimal(18,2), currency string, status string, kind string, "
    "description string, attempt int, payment_method string",
    "tickets": "ticket_id bigint, email string, requester_name string, subject string, "
    "description string, priority int, status int, source int, tags array<string>, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    "crm_deals": "deal_id bigint, account_id bigint, contact_id bigint, deal_name string, "
    "amount string, deal_stage string, deal_type string, priority string, "
    "created_at timestamp_ntz, close_date date, updated_at timestamp_ntz",
    "sales_calls": "call_id bigint, deal_id bigint, call_type string, deal_stage string, "
    "outcome string, rep_name string, rep_email string, prospect_company string, "
    "duration_minutes int, call_date timestamp_ntz, transcript string, objection_raised string, "
    "buying_signal string, next_step string, created_at timestamp_ntz",
    "ad_conversions": "event_id string, event_name string, event_time bigint, "
    "action_source string, event_source_url string, "
    "user_data struct<email: string, first_name: string, last_name: string, phone: string>, "
    "custom_data struct<content_name: string, content_category: string, value: decimal(18,2), "
    "currency: string, company: string, job_title: string>",
    "gateway_requests": "request_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
    "route string, body string",
    "marketing_touches": "touch_id bigint, email string, channel string, campaign string, "
    "touched_at timestamp_ntz, cost decimal(18,2)",
}

FEEDS = tuple(_DDL)


def feed_schema(name: str) -> StructType:
    """Declared StructType of a feed as it is stored."""
    return StructType.fromDDL(_DDL[name])
