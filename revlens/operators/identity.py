"""Cross-layer identity: resolving keys to accounts, clustering, audits and the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.numbers import MONEY, amount_text
from revlens.functions.text import after_last_at, email_domain, event_domain, norm, norm_name
from revlens.sources.store import cut_lineage


def account_domains(accounts: DataFrame) -> DataFrame:
    """Distinct normalised account domains (NULL and empty left out)."""
    return accounts.select(norm("domain").alias("domain")).where(
        F.col("domain").isNotNull() & (F.col("domain") != "")
    ).distinct()


def unique_names(accounts: DataFrame, form=norm_name) -> DataFrame:
    """Company names in ``form`` that belong to exactly one domain: (name_key, domain)."""
    named = accounts.select(form("company_name").alias("name_key"), norm("domain").alias("domain")).where(
        F.col("domain").isNotNull() & (F.col("domain") != "") & F.col("name_key").isNotNull()
    )
    return (
        named.groupBy("name_key")
        .agg(F.count_distinct("domain").alias("_n"), F.min("domain").alias("domain"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def identity_crosswalk(accounts: DataFrame, layers: dict[str, F.Column | str], frames: dict[str, DataFrame]) -> DataFrame:
    """Resolve every layer's account key to one account domain and report the method.

    Each distinct key expands into its candidate values (itself, its e-mail
    domain, its derived-id domain, itself as a company name), which meet one
    resolvable-value table in a single equi-join; the best method per key
    wins.  Precedence: domain, email_domain, derived_id, name.
    """
    keys = None
    for layer, col in layers.items():
        c = F.col(col) if isinstance(col, str) else col
        k = frames[layer].select(F.lit(layer).alias("layer"), norm_name(c).alias("key_value"))
        k = k.where(F.col("key_value").isNotNull() & (F.col("key_value") != "")).distinct()
        keys = k if keys is None else keys.unionByName(k)
    kv = F.col("key_value")
    derived = F.when(kv.startswith("user_"), F.regexp_replace(F.substr(kv, F.lit(6)), "_", "."))
    def cand(rank: int, kind: str, value: F.Column, method: str) -> F.Column:
        return F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), value.alias("value"), F.lit(method).alias("method"))

    cands = F.array(
        cand(1, "d", kv, "domain"),
        cand(2, "d", after_last_at(kv), "email_domain"),
        cand(3, "d", derived, "derived_id"),
        cand(4, "n", kv, "name"),
    )
    exploded = keys.select("layer", "key_value", F.explode(cands).alias("_c")).select(
        "layer", "key_value", "_c.*"
    ).where(F.col("value").isNotNull())
    resolvable = (
        account_domains(accounts)
        .select(F.lit("d").alias("kind"), F.col("domain").alias("value"), "domain")
        .unionByName(unique_names(accounts).select(F.lit("n").alias("kind"), F.col("name_key").alias("value"), "domain"))
    )
    # Every key keeps at least its own value as a candidate, so a left join
    # keeps unresolved keys; their best match is NULL (unmatched ranks are NULL).
    matched = F.col("domain").isNotNull()
    best = exploded.join(resolvable, ["kind", "value"], "left").groupBy("layer", "key_value").agg(
        F.min_by(F.when(matched, F.struct("domain", "method")), F.when(matched, F.col("rank"))).alias("_best")
    )
    return best.select(
        "layer", "key_value", F.col("_best.domain").alias("domain"), F.col("_best.method").alias("method")
    )


CROSSWALK_KEYS = {
    "contacts": "email",
    "tickets": "email",
    "subscriptions": "customer_email",
    "billing_charges": "customer_email",
    "marketing_touches": "email",
    "ad_conversions": "user_data.email",
    "product_events": "distinct_id",
    "sales_calls": "prospect_company",
}


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component: (node, component).

    Label propagation with pointer jumping: every round each node takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Rounds are checkpointed, so a lost executor does not replay the
    whole iteration, and the loop ends when a round changes nothing (one
    count per round is the only value read on the driver).
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = cut_lineage(und.where(F.col("src") != F.col("dst")).distinct())
    labels = cut_lineage(nodes.select(F.col("node"), F.col("node").alias("label")))
    while True:
        offered = und.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        step = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (
            step.alias("a")
            .join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left")
            .select(F.col("a.node").alias("node"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def identity_clusters(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Accounts that are the same company, linked by a shared domain or shared contact e-mail.

    Each group of linked accounts contributes a star of edges to its smallest
    member (never all pairs of the group), then connected components close
    the links transitively.
    """
    ids = accounts.select(F.col("account_id").alias("node")).distinct()
    by_domain = accounts.select("account_id", norm("domain").alias("g")).where(
        F.col("g").isNotNull() & (F.col("g") != "")
    ).withColumn("_kind", F.lit("d"))
    by_email = (
        contacts.select("account_id", norm("email").alias("g"))
        .where(F.col("g").isNotNull() & (F.col("g") != "") & F.col("account_id").isNotNull())
        .join(ids.withColumnRenamed("node", "account_id"), "account_id", "left_semi")
        .withColumn("_kind", F.lit("e"))
    )
    members = by_domain.unionByName(by_email)
    hubs = members.groupBy("_kind", "g").agg(F.min("account_id").alias("hub"))
    edges = members.join(hubs, ["_kind", "g"]).select(F.col("account_id").alias("src"), F.col("hub").alias("dst"))
    comp = connected_components(ids, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def layer_diff_domains(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Domains known only to the CRM, only to the product stream, or to both."""
    crm = account_domains(accounts).withColumn("_crm", F.lit(True))
    prod = events.select(event_domain("distinct_id").alias("domain")).where(F.col("domain").isNotNull()).distinct()
    prod = prod.withColumn("_prod", F.lit(True))
    both = crm.join(prod, "domain", "full_outer")
    side = F.when(F.col("_crm") & F.col("_prod"), "both").when(F.col("_crm"), "crm_only").otherwise("product_only")
    return both.select("domain", side.alias("side"))


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    refs = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_ref"))
    keys = parent.select(F.col(parent_column).alias("_ref")).distinct()
    return refs.join(keys, "_ref", "left_anti").agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def duplicate_count(df: DataFrame, key: F.Column, name: str) -> DataFrame:
    k = df.select(key.alias("_k")).where(F.col("_k").isNotNull())
    return k.agg((F.count(F.lit(1)) - F.count_distinct("_k")).alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def integrity_audit(f) -> DataFrame:
    """Orphaned foreign keys and repeated unique keys across the feeds, one row per check."""
    checks = [
        orphan_count(f.contacts, "account_id", f.accounts, "account_id", "orphan:contacts.account_id"),
        orphan_count(f.account_snapshots, "account_id", f.accounts, "account_id", "orphan:account_snapshots.account_id"),
        orphan_count(f.subscriptions, "account_id", f.accounts, "account_id", "orphan:subscriptions.account_id"),
        orphan_count(f.crm_deals, "account_id", f.accounts, "account_id", "orphan:crm_deals.account_id"),
        orphan_count(f.crm_deals, "contact_id", f.contacts, "contact_id", "orphan:crm_deals.contact_id"),
        orphan_count(f.billing_charges, "subscription_id", f.subscriptions, "subscription_id", "orphan:billing_charges.subscription_id"),
        orphan_count(f.sales_calls, "deal_id", f.crm_deals, "deal_id", "orphan:sales_calls.deal_id"),
        duplicate_count(f.accounts, norm("domain"), "duplicate:accounts.domain"),
        duplicate_count(f.contacts, norm("email"), "duplicate:contacts.email"),
        duplicate_count(f.product_events, F.col("event_id"), "duplicate:product_events.event_id"),
        duplicate_count(f.billing_charges, F.col("charge_id"), "duplicate:billing_charges.charge_id"),
        duplicate_count(f.gateway_requests, F.col("request_id"), "duplicate:gateway_requests.request_id"),
        duplicate_count(f.ad_conversions, F.col("event_id"), "duplicate:ad_conversions.event_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check_name", F.col("violations").cast("bigint").alias("violations"))


def build_associations(contacts: DataFrame, deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Typed CRM edges (contact->company 279, deal->contact 3, deal->company 5) where both ends exist."""
    acc = accounts.select(F.col("account_id").alias("to_id")).distinct()
    con = contacts.select(F.col("contact_id").alias("to_id")).distinct()

    def edges(df, src, dst, from_type, to_type, kind, targets):
        e = df.select(F.col(src).alias("from_id"), F.col(dst).alias("to_id")).where(
            F.col("from_id").isNotNull() & F.col("to_id").isNotNull()
        )
        return e.join(targets, "to_id", "left_semi").select(
            F.lit(from_type).alias("from_type"), "from_id", F.lit(to_type).alias("to_type"), "to_id",
            F.lit(kind).cast("int").alias("association_type"),
        )

    a = edges(contacts, "contact_id", "account_id", "contact", "company", 279, acc)
    b = edges(deals, "deal_id", "contact_id", "deal", "contact", 3, con)
    c = edges(deals, "deal_id", "account_id", "deal", "company", 5, acc)
    return a.unionByName(b).unionByName(c).distinct()


def account_timeline(f) -> DataFrame:
    """One activity log across product, support, billing, sales and CRM, repeated rows kept."""
    domains = account_domains(f.accounts)
    id_domain = f.accounts.select("account_id", norm("domain").alias("domain")).where(
        F.col("domain").isNotNull() & (F.col("domain") != "")
    )
    none = F.lit(None).cast(MONEY)
    product = f.product_events.select(
        event_domain("distinct_id").alias("domain"), "ts", F.lit("product").alias("layer"),
        F.col("event").alias("activity"), none.alias("amount"),
    ).join(domains, "domain", "left_semi")
    support = f.tickets.select(
        email_domain("email").alias("domain"), F.col("created_at").alias("ts"), F.lit("support").alias("layer"),
        F.lit("ticket").alias("activity"), none.alias("amount"),
    ).join(domains, "domain", "left_semi")
    sub_domain = f.subscriptions.select("subscription_id", "account_id").join(id_domain, "account_id")
    billing = f.billing_charges.join(sub_domain, "subscription_id").select(
        "domain", F.col("charge_date").cast("timestamp").alias("ts"), F.lit("billing").alias("layer"),
        F.concat(F.lit("charge_"), F.col("status")).alias("activity"), F.col("amount").cast(MONEY).alias("amount"),
    )
    names = unique_names(f.accounts, form=norm)
    sales = f.sales_calls.select(norm("prospect_company").alias("name_key"), "call_date", "call_type").join(
        names, "name_key"
    ).select(
        "domain", F.col("call_date").alias("ts"), F.lit("sales").alias("layer"), F.col("call_type").alias("activity"),
        none.alias("amount"),
    )
    crm = f.crm_deals.join(id_domain, "account_id").select(
        "domain", F.col("created_at").alias("ts"), F.lit("crm").alias("layer"), F.lit("deal_created").alias("activity"),
        amount_text("amount").alias("amount"),
    )
    return product.unionByName(support).unionByName(billing).unionByName(sales).unionByName(crm)
