"""Marketing analytics over the silver tables.

Every aggregate here is a grouped aggregate that combines rows map-side
before its shuffle; windows only run over already-aggregated tables whose
groups are bounded (days per campaign, products per customer), and pair
statistics never enumerate pairs of rows inside a group.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.config import PRODUCT_CATALOGUE, PROMOTION_TYPES
from lodestar.functions.numbers import divide_half_up, percent_1dp
from lodestar.session import materialize
from lodestar.operators.cleanse import order_key
from lodestar.operators.stats import rank_within_groups
from lodestar.plans.silver import LATEST_SEND


def _clicked() -> Column:
    return F.col("click_status") == "yes"


def _contact_counts(interactions: DataFrame, *keys: Column | str) -> DataFrame:
    return interactions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(_clicked()).alias("clicks")
    )


def campaign_scorecard(interactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per campaign known to either table: reach (distinct
    customers), contacts, clicks, click-through ratio, budget and cost per
    click.  Silver contacts are already one per (customer, campaign), so
    reach is a plain count of rows per campaign with a distinct guard."""
    agg = interactions.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(_clicked()).alias("clicks"),
    )
    camp = campaigns.select("campaign_id", F.col("name").alias("campaign_name"), "budget")
    both = agg.join(camp, "campaign_id", "full")
    contacts = F.coalesce("contacts", F.lit(0)).cast("long")
    clicks = F.coalesce("clicks", F.lit(0)).cast("long")
    return both.select(
        "campaign_id",
        "campaign_name",
        contacts.alias("contacts"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        clicks.alias("clicks"),
        percent_1dp(clicks, contacts).alias("click_through_ratio"),
        F.col("budget").cast("decimal(12,2)").alias("budget"),
        divide_half_up("budget", clicks, 2, 14).alias("cost_per_click"),
    )


def click_through_by_promotion_type(interactions: DataFrame) -> DataFrame:
    """Contacts, clicks and click-through per promotion type (NULL a group)."""
    agg = _contact_counts(interactions, "promotion_type")
    return agg.select("promotion_type", "contacts", "clicks", percent_1dp("clicks", "contacts").alias("click_through_ratio"))


def click_through_by_month(interactions: DataFrame) -> DataFrame:
    """Contacts, clicks and click-through per send month (first day of the
    month); contacts without a send date form the NULL month."""
    agg = _contact_counts(interactions, F.trunc("sent_date", "month").alias("month"))
    return agg.select("month", "contacts", "clicks", percent_1dp("clicks", "contacts").alias("click_through_ratio"))


def response_latency_by_campaign(interactions: DataFrame) -> DataFrame:
    """Days from send to click per campaign for clicks with both dates;
    clicks dated before their send are counted, not corrected."""
    timed = interactions.filter(_clicked() & F.col("sent_date").isNotNull() & F.col("click_date").isNotNull())
    days = F.datediff("click_date", "sent_date")
    return timed.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("timed_clicks"),
        F.avg(days).cast("double").alias("mean_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(days < 0).alias("before_send"),
    )


def promotion_mix_by_campaign(interactions: DataFrame, types=PROMOTION_TYPES) -> DataFrame:
    """Contacts per campaign pivoted by promotion type: one conditional count
    per listed type, plus other and missing types, all in one aggregate."""
    t = F.col("promotion_type")
    aggs = [F.count_if(t == x).alias(x) for x in types]
    aggs.append(F.count_if(t.isNotNull() & ~t.isin(list(types))).alias("other_type"))
    aggs.append(F.count_if(t.isNull()).alias("no_type"))
    return interactions.groupBy("campaign_id").agg(*aggs)


def _daily_rolling(counts: DataFrame, key: str, day: str, spans: dict[str, int]) -> dict[str, Column]:
    """Trailing sums over calendar days: a range frame over the day number, so
    days without rows count zero.  The window runs over one row per (key,
    day), bounded by the number of days, not by the data."""
    order = F.unix_date(F.col(day))
    out = {}
    for name, days in spans.items():
        w = Window.partitionBy(key).orderBy(order).rangeBetween(-(days - 1), 0)
        out[name] = F.sum("_n").over(w).cast("long")
    return out


def campaign_daily_contacts_rolling(interactions: DataFrame) -> DataFrame:
    """Per campaign and send day: contacts, contacts over the trailing seven
    days, and clicks sent on or before that day."""
    daily = (
        interactions.filter(F.col("sent_date").isNotNull())
        .groupBy("campaign_id", "sent_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(_clicked()).alias("_c"))
    )
    cols = _daily_rolling(daily, "campaign_id", "sent_date", {"contacts_7d": 7})
    upto = Window.partitionBy("campaign_id").orderBy("sent_date").rangeBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "campaign_id",
        "sent_date",
        F.col("_n").alias("contacts"),
        cols["contacts_7d"].alias("contacts_7d"),
        F.sum("_c").over(upto).cast("long").alias("clicks_to_date"),
    )


def daily_acquisitions_rolling(holdings: DataFrame) -> DataFrame:
    """Per product and acquisition day: acquisitions, and the trailing 7-day
    and 30-day totals."""
    daily = (
        holdings.filter(F.col("acquisition_date").isNotNull())
        .groupBy("product_id", "acquisition_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cols = _daily_rolling(daily, "product_id", "acquisition_date", {"last_7d": 7, "last_30d": 30})
    return daily.select(
        "product_id", "acquisition_date", F.col("_n").alias("acquisitions"), cols["last_7d"].alias("last_7d"), cols["last_30d"].alias("last_30d")
    )


def click_to_acquisition_attribution(holdings: DataFrame, interactions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Attribute each holding to the customer's latest click dated from
    ``lookback_days`` before to the acquisition date (ties to the smallest
    campaign).

    An as-of join without a range join: clicks and holdings of a customer
    are put in one date-ordered stream and each holding takes the last click
    before it (clicks sort ahead of holdings on the same day, and ahead of
    larger campaign IDs), then the window bound is checked.  One shuffle by
    customer; a customer holds at most one click per campaign and one
    holding per product, so no group grows with the data."""
    clicks = interactions.filter(_clicked() & F.col("click_date").isNotNull()).select(
        "customer_id",
        F.col("click_date").alias("_d"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("click_date").alias("click_date"), F.col("campaign_id").alias("campaign_id")).alias("_click"),
        F.lit(None).cast("string").alias("product_id"),
        F.col("campaign_id").alias("_tie"),
    )
    holds = holdings.filter(F.col("acquisition_date").isNotNull()).select(
        "customer_id",
        F.col("acquisition_date").alias("_d"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<click_date:date,campaign_id:string>").alias("_click"),
        "product_id",
        F.lit(None).cast("string").alias("_tie"),
    )
    # Same-day clicks: larger campaign IDs first, so the smallest is the last seen.
    w = (
        Window.partitionBy("customer_id")
        .orderBy("_d", "_kind", F.desc_nulls_last("_tie"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stream = clicks.unionByName(holds).withColumn("_last", F.last("_click", ignorenulls=True).over(w))
    att = stream.filter((F.col("_kind") == 1) & F.col("_last").isNotNull()).select(
        "customer_id",
        "product_id",
        F.col("_d").alias("acquisition_date"),
        F.col("_last.campaign_id").alias("campaign_id"),
        F.col("_last.click_date").alias("click_date"),
    )
    days = F.datediff("acquisition_date", "click_date")
    return att.filter(days <= lookback_days).withColumn("days_to_acquire", days.cast("int"))


def customer_360(holdings: DataFrame, interactions: DataFrame) -> DataFrame:
    """One row per holding customer: sorted distinct products, total balance,
    contacts, clicks and last send date.  Both sides are aggregated per
    customer before the join; contacted people without holdings drop out."""
    h = holdings.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products"),
        F.sum("total_account_balance").alias("total_balance"),
    )
    i = interactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(_clicked()).alias("clicks"), F.max("sent_date").alias("last_sent_date")
    )
    j = h.join(i, "customer_id", "left")
    return j.select(
        "customer_id",
        "products",
        F.col("total_balance").cast("decimal(22,2)"),
        F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
        "last_sent_date",
    )


def product_holding_matrix(holdings: DataFrame, products=tuple(PRODUCT_CATALOGUE)) -> DataFrame:
    """One row per customer with a has-flag per catalogue product and their
    count; flags are conditional maxima of one aggregate (never NULL)."""
    flags = [F.coalesce(F.max(F.col("product_id") == p), F.lit(False)).alias(f"has_{p.lower()}") for p in products]
    m = holdings.groupBy("customer_id").agg(*flags)
    n = sum(F.col(f"has_{p.lower()}").cast("int") for p in products)
    return m.withColumn("n_products", n.cast("int"))


def _pair_counts(holdings: DataFrame, products) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Per catalogue product and product pair, the number of customers holding
    them: one aggregate over the holding matrix (conditional counts of a fixed,
    catalogue-sized list of pairs) instead of a self join per customer."""
    m = product_holding_matrix(holdings, products)
    pairs = list(itertools.combinations(sorted(products), 2))
    aggs = [F.count(F.lit(1)).alias("N")]
    aggs += [F.count_if(F.col(f"has_{p.lower()}")).alias(f"n_{p}") for p in products]
    aggs += [F.count_if(F.col(f"has_{a.lower()}") & F.col(f"has_{b.lower()}")).alias(f"n_{a}_{b}") for a, b in pairs]
    return m.agg(*aggs), pairs


def product_pair_holders(holdings: DataFrame, products=tuple(PRODUCT_CATALOGUE)) -> DataFrame:
    """Customers holding each pair of products (pairs held by nobody absent)."""
    counts, pairs = _pair_counts(holdings, products)
    rows = F.explode(
        F.array(*[F.struct(F.lit(a).alias("product_a"), F.lit(b).alias("product_b"), F.col(f"n_{a}_{b}").alias("customers")) for a, b in pairs])
    )
    return counts.select(rows.alias("r")).select("r.*").filter(F.col("customers") > 0)


def product_affinity(holdings: DataFrame, products=tuple(PRODUCT_CATALOGUE)) -> DataFrame:
    """Support, confidence and lift for every ordered product pair held
    together by at least one customer."""
    counts, pairs = _pair_counts(holdings, products)
    structs = []
    for a, b in pairs:
        both = F.col(f"n_{a}_{b}")
        for x, y in ((a, b), (b, a)):
            structs.append(
                F.struct(
                    F.lit(x).alias("antecedent"),
                    F.lit(y).alias("consequent"),
                    both.alias("nxy"),
                    F.col(f"n_{x}").alias("nx"),
                    F.col(f"n_{y}").alias("ny"),
                    F.col("N").alias("N"),
                )
            )
    r = counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*").filter(F.col("nxy") > 0)
    support = F.col("nxy") / F.col("N")
    confidence = F.col("nxy") / F.col("nx")
    lift = confidence / (F.col("ny") / F.col("N"))
    return r.select(
        "antecedent", "consequent", support.cast("double").alias("support"), confidence.cast("double").alias("confidence"), lift.cast("double").alias("lift")
    )


def next_best_product(holdings: DataFrame, products=tuple(PRODUCT_CATALOGUE)) -> DataFrame:
    """For each customer, the product they lack that holders of one of their
    products most often hold too, and ``because_of`` which.

    All pairs of catalogue products are ranked once, by exact fractions (two
    are compared by cross-multiplication; ties go to the smallest lacking,
    then held product).  A customer then takes the first pair that applies, so
    customers are never joined with pairs."""
    counts, pairs = _pair_counts(holdings, products)
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    rules = F.array(*[
        F.struct(F.lit(y).alias("lacking"), F.lit(x).alias("held"), wide(f"n_{a}_{b}").alias("both"), wide(f"n_{x}").alias("holders"))
        for a, b in pairs
        for x, y in ((a, b), (b, a))
    ])

    def order(p: Column, q: Column) -> Column:
        one, other = p["both"] * q["holders"], q["both"] * p["holders"]
        names = lambda r: F.struct(r["lacking"], r["held"])
        return F.when(one > other, -1).when(one < other, 1).when(names(p) < names(q), -1).when(names(p) > names(q), 1).otherwise(0)

    ranked = counts.select(F.array_sort(F.filter(rules, lambda r: r["both"] > 0), order)).scalar()
    held = holdings.groupBy("customer_id").agg(F.collect_set("product_id").alias("products"))
    applies = lambda r: F.array_contains("products", r["held"]) & ~F.array_contains("products", r["lacking"])
    best = held.withColumn("ranked", ranked).select("customer_id", F.get(F.filter("ranked", applies), F.lit(0)).alias("r")).filter("r IS NOT NULL")
    return best.select(
        "customer_id", F.col("r.lacking").alias("product_id"), F.col("r.held").alias("because_of"), (F.col("r.both").cast("double") / F.col("r.holders").cast("double")).alias("confidence")
    )


def tenure_cohorts(holdings: DataFrame, card_product: str = "P003") -> DataFrame:
    """Customers by join year (of their earliest join date) with mean
    products held and the share holding the card."""
    per = holdings.groupBy("customer_id").agg(
        F.year(F.min("join_date")).alias("join_year"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("product_id") == card_product).alias("_card"),
    )
    return per.groupBy(F.col("join_year").cast("int").alias("join_year")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("_rows").cast("double").alias("mean_products"),
        (F.count_if(F.col("_card")) / F.count(F.lit(1))).cast("double").alias("card_share"),
    )


def unknown_references(interactions: DataFrame, campaigns: DataFrame, holdings: DataFrame) -> DataFrame:
    """Contacts whose campaign or customer the other silver tables lack.
    Both lookups are distinct key lists joined with a marker column."""
    camp = campaigns.select("campaign_id", F.lit(True).alias("_kc")).distinct()
    cust = holdings.select("customer_id").distinct().withColumn("_ku", F.lit(True))
    j = interactions.select("customer_id", "campaign_id").join(camp, "campaign_id", "left").join(cust, "customer_id", "left")
    out = j.select(
        "customer_id",
        "campaign_id",
        F.col("_kc").isNull().alias("unknown_campaign"),
        F.col("_ku").isNull().alias("unknown_customer"),
    )
    return out.filter(F.col("unknown_campaign") | F.col("unknown_customer"))


_PAIR_SCHEMA = T.StructType(
    [T.StructField("campaign_a", T.StringType()), T.StructField("campaign_b", T.StringType()), T.StructField("shared", T.LongType())]
)


def _shared_customers(batches):
    """How many of a batch's customers each two campaigns share.

    Campaign lists lie end to end; a step of 1, 2, 3, ... pairs every entry
    with the one so many places on in the same list.  Pairs are counted every
    few million, so memory follows the pairs that occur, not the campaigns."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def counted(codes, names):
        pairs, shared = np.unique(np.concatenate(codes), return_counts=True)
        first, second = (names.take(pa.array(side)) for side in np.divmod(pairs, len(names)))
        return pa.record_batch([first, second, pa.array(shared)], names=_PAIR_SCHEMA.fieldNames())

    for batch in batches:
        lists = batch.column(0)
        names = pa.array(sorted(lists.flatten().unique().to_pylist()), pa.string())
        flat = pc.index_in(lists.flatten(), names).to_numpy().astype(np.int64)
        lengths = lists.value_lengths().to_numpy()
        ends = np.repeat(np.cumsum(lengths), lengths)
        at, step, codes, held = np.arange(len(flat)), 0, [], 0
        while len(at):
            step += 1
            at = at[at + step < ends[at]]
            codes.append(flat[at] * len(names) + flat[at + step])
            held += len(at)
            if held > 1 << 22 or (held and not len(at)):
                yield counted(codes, names)
                codes, held = [], 0


def campaign_audience_overlap(interactions: DataFrame) -> DataFrame:
    """Shared customers and Jaccard index of every two campaigns that reached
    a common customer.

    A repeated contact counts once.  Each Arrow batch of customers counts its
    campaign pairs, and the counts are summed per pair.
    """
    per_customer = interactions.groupBy("customer_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns"))
    partial = per_customer.select("campaigns").mapInArrow(_shared_customers, _PAIR_SCHEMA)
    shared = partial.groupBy("campaign_a", "campaign_b").agg(F.sum("shared").alias("shared"))
    sizes = interactions.select("customer_id", "campaign_id").distinct().groupBy("campaign_id").agg(F.count("customer_id").alias("_n"))
    sa = sizes.select(F.col("campaign_id").alias("campaign_a"), F.col("_n").alias("_na"))
    sb = sizes.select(F.col("campaign_id").alias("campaign_b"), F.col("_n").alias("_nb"))
    j = shared.join(sa, "campaign_a").join(sb, "campaign_b")
    jac = F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))
    return j.select("campaign_a", "campaign_b", F.col("shared").cast("long"), jac.cast("double").alias("jaccard"))


def customer_churn_signals(sends: DataFrame, unclicked: int = 5) -> DataFrame:
    """Customers who clicked once but left at least their last ``unclicked``
    sends unclicked.

    ``sends`` are typed contact lines, each once.  A customer's newest click is
    one map-side minimum; newer sends are then counted against it, so no
    customer's sends are ever gathered or sorted."""
    dated = sends.filter(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull() & F.col("sent_date").isNotNull())
    placed = dated.select("customer_id", "sent_date", F.coalesce(_clicked(), F.lit(False)).alias("_yes"), order_key(dated, LATEST_SEND).alias("_place"))
    clicked = lambda c: F.when(F.col("_yes"), F.col(c))
    customers = placed.groupBy("customer_id").agg(
        F.count("*").alias("sends"),
        F.count_if("_yes").alias("clicks"),
        F.max(clicked("sent_date")).alias("last_clicked_send"),
        F.max("sent_date").alias("last_send"),
        F.min(clicked("_place")).alias("_click"),
    )
    lapsed = customers.filter((F.col("clicks") > 0) & (F.col("sends") - F.col("clicks") >= unclicked))
    newer = placed.join(lapsed.select("customer_id", "_click"), "customer_id").filter("_place < _click")
    since = newer.groupBy("customer_id").agg(F.count("*").alias("unclicked_since")).filter(F.col("unclicked_since") >= unclicked)
    return lapsed.drop("_click").join(since, "customer_id")


def contact_fatigue_curve(sends: DataFrame, days: int = 30) -> DataFrame:
    """Click-through by how many sends, of any campaign, a customer had
    received in the ``days`` before (those of the same day don't count).

    ``sends`` are typed contact lines, each once.  They are counted per
    customer and day first; the window then adds up days, of which a customer
    has no more than the calendar, however many sends there are."""
    dated = sends.filter(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull() & F.col("sent_date").isNotNull())
    daily = dated.groupBy("customer_id", F.unix_date("sent_date").alias("_day")).agg(F.count("*").alias("sends"), F.count_if(_clicked()).alias("clicks"))
    before = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(-days, -1)
    prior = daily.withColumn("prior_sends", F.coalesce(F.sum("sends").over(before), F.lit(0)))
    curve = prior.groupBy("prior_sends").agg(F.sum("sends").alias("sends"), F.sum("clicks").alias("clicks"))
    return curve.withColumn("click_through_ratio", percent_1dp("clicks", "sends"))


def contact_terms_as_sent(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Each contact with its campaign's launch date, budget, channel and status
    as known on the send day (NULL if nothing was known by then).  ``history``
    is :func:`~lodestar.plans.silver.campaign_history`."""
    until = F.lead("known_from").over(Window.partitionBy("campaign_id").orderBy("known_from"))
    terms = history.select("campaign_id", "launch_date", "budget", "channel", "status", "known_from", until.alias("known_until")).alias("t")
    sent = F.col("c.sent_date")
    holds = (sent >= F.col("known_from")) & (F.col("known_until").isNull() | (sent < F.col("known_until")))
    joined = contacts.alias("c").join(terms, (F.col("c.campaign_id") == F.col("t.campaign_id")) & holds, "left")
    return joined.select("customer_id", "c.campaign_id", "sent_date", "launch_date", "budget", "channel", "status")


def stratified_contact_sample(interactions: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample of contacts stratified by campaign: from a
    campaign of n rows, exactly k = round(fraction * n) rows, at least one
    (k always lies between floor and ceil of fraction * n).

    Rows get a seeded hash score and the k lowest scores of each campaign are
    kept.  Ranking uses range-partitioned slices with prefix-summed offsets,
    so the largest campaign is spread over many tasks instead of one."""
    cols = interactions.columns
    scored = interactions.withColumn("_score", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    ranked = rank_within_groups(scored, "campaign_id", "_score")
    k = F.greatest(F.lit(1), F.round(F.col("n") * F.lit(fraction))).cast("long")
    return ranked.filter(F.col("rank") <= k).select(*cols)


def acquisition_funnel(holdings: DataFrame, interactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Per campaign: customers contacted, customers who clicked, and clickers
    who acquired any product from their click date to ``window_days``
    after it, with the click and conversion rates (percent, one decimal).

    Clicks join holdings on the customer with a date-range condition; a
    customer has at most one clean contact per campaign and one holding per
    product, so the join output is bounded by the catalogue size per click.
    """
    clicks = interactions.filter(_clicked() & F.col("click_date").isNotNull()).select("customer_id", "campaign_id", "click_date")
    acq = holdings.filter(F.col("acquisition_date").isNotNull()).select("customer_id", "acquisition_date")
    gap = F.datediff("acquisition_date", "click_date")
    converted = (
        clicks.join(acq, "customer_id")
        .filter((gap >= 0) & (gap <= window_days))
        .select("campaign_id", "customer_id")
        .distinct()
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("converters"))
    )
    base = interactions.groupBy("campaign_id").agg(
        F.count_distinct("customer_id").alias("contacted"),
        F.count_distinct(F.when(_clicked(), F.col("customer_id"))).alias("clickers"),
    )
    j = base.join(converted, "campaign_id", "left").withColumn("converters", F.coalesce("converters", F.lit(0)).cast("long"))
    return j.select(
        "campaign_id",
        "contacted",
        "clickers",
        "converters",
        percent_1dp("clickers", "contacted").alias("click_rate"),
        percent_1dp("converters", "clickers").alias("conversion_rate"),
    )


def campaign_roi_by_channel(interactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Budget, reach and cost per click by campaign channel.

    A campaign's channel list ('app, sms') is split into its distinct,
    trimmed channels; its budget is shared evenly between them (half up to
    cents), while its contacts and clicks count for every channel it runs
    on.  Campaigns without a channel form the NULL channel.  Contacts are
    counted per campaign first, so the explode only multiplies the small
    campaign table, never the contacts."""
    per_campaign = interactions.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("_contacts"), F.count_if(_clicked()).alias("_clicks")
    )
    items = F.array_distinct(F.filter(F.transform(F.split("channel", ","), lambda x: F.trim(x)), lambda x: x != ""))
    chan = campaigns.select("campaign_id", "budget", F.when(F.size(items) > 0, items).alias("_items"))
    chan = chan.select("campaign_id", "budget", F.size("_items").alias("_n"), F.explode_outer("_items").alias("channel"))
    share = F.when(F.col("_n") > 0, divide_half_up("budget", "_n", 2, 14)).otherwise(F.col("budget").cast("decimal(14,2)"))
    j = chan.withColumn("_share", share).join(per_campaign, "campaign_id", "left")
    agg = j.groupBy("channel").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("_share").cast("decimal(14,2)").alias("budget"),
        F.coalesce(F.sum("_contacts"), F.lit(0)).cast("long").alias("contacts"),
        F.coalesce(F.sum("_clicks"), F.lit(0)).cast("long").alias("clicks"),
    )
    return agg.select(
        "channel",
        "campaigns",
        "budget",
        "contacts",
        "clicks",
        percent_1dp("clicks", "contacts").alias("click_through_ratio"),
        divide_half_up("budget", "clicks", 2, 14).alias("cost_per_click"),
    )


def campaigns_to_keep(interactions: DataFrame, most: int = 20) -> DataFrame:
    """Up to ``most`` campaigns that together keep the most responding
    customers, chosen one after another: each time the one with the most
    responders that none chosen before has, ties to the smallest ID.

    Customers are stored once with the campaigns they responded to.  A round
    then scans those that no chosen campaign has and counts per campaign, so it
    shuffles counts, not customers; one row comes back from each."""
    clicked = interactions.filter(_clicked()).groupBy("customer_id").agg(F.collect_set("campaign_id").alias("campaigns"))
    customers = materialize(clicked, "responders")
    everyone, kept, chosen = customers.count(), 0, []
    while len(chosen) < most:
        lost = customers.filter(~F.arrays_overlap("campaigns", F.lit([c[0] for c in chosen]).cast("array<string>"))) if chosen else customers
        best = lost.select(F.explode("campaigns").alias("campaign_id")).groupBy("campaign_id").count().orderBy(F.desc("count"), "campaign_id").first()
        if best is None:
            break
        kept += best["count"]
        chosen.append((best.campaign_id, len(chosen) + 1, best["count"], kept))
    rows = interactions.sparkSession.createDataFrame(chosen, "campaign_id string, position int, new_responders bigint, kept bigint")
    totals = customers.select(F.explode("campaigns").alias("campaign_id")).groupBy("campaign_id").agg(F.count("*").alias("responders"))
    return totals.join(F.broadcast(rows), "campaign_id").select(
        "position", "campaign_id", "responders", "new_responders", percent_1dp("kept", F.lit(everyone)).alias("share_kept")
    )
