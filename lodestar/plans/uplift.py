"""What campaigns caused, judged by comparable customers whom they left alone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.config import AGE_BANDS, DEFAULT_AS_OF
from lodestar.functions.dates import age_band, completed_years
from lodestar.session import materialize

CELL = ["campaign_id", "stratum"]


def customer_strata(holdings: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """(customer_id, stratum): customers alike in age band, gender, marital
    status and income (to the power of two).  Within a stratum all have the same
    chance of being picked by a campaign that goes by these, so the rest of it
    shows what the contacted would have done."""
    per = holdings.groupBy("customer_id").agg(
        F.min("date_of_birth").alias("born"), F.min("gender").alias("gender"), F.min("marital_status").alias("marital"), F.avg("income").cast("double").alias("income")
    )
    traits = F.struct(age_band(completed_years("born", as_of), AGE_BANDS).alias("age"), "gender", "marital", F.floor(F.log2(F.greatest("income", F.lit(1.0)))).alias("income"))
    return per.select("customer_id", F.to_json(traits).alias("stratum"))


def campaign_uplift(holdings: DataFrame, interactions: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per campaign: ``contacted`` customers, how many products they ``acquired``
    within ``days`` after their send, how many were ``expected`` without it, the
    ``uplift`` between the two, and the range ``low`` to ``high`` that holds the
    true one in about 95 of 100 cases.

    Each contact is compared with all customers of its stratum whom the campaign
    never contacted, over the same days.  Their acquisitions are those of the
    whole stratum less those of contacted customers; both are running counts
    per day, so that no contact meets its controls one by one.  Contacts of
    customers without holdings, without a send date, or of a stratum that the
    campaign contacted whole aren't compared.  Counts of acquisitions vary
    like those of rare, separate events.
    """
    strata = materialize(customer_strata(holdings, as_of), "strata")
    bought = holdings.filter(F.col("acquisition_date").isNotNull()).select("customer_id", F.unix_date("acquisition_date").alias("bought"))
    contacts = interactions.select("campaign_id", "customer_id", F.unix_date("sent_date").alias("day")).join(strata, "customer_id")
    contacts = materialize(contacts, "contacts")
    own = contacts.join(bought, "customer_id")
    after = lambda *keys: Window.partitionBy(*keys).orderBy("day").rangeBetween(1, days)

    # Acquisitions of the contacted, and of their whole stratum, in the days after each send day.
    sends = contacts.filter("day IS NOT NULL").groupBy(*CELL, "day").agg(F.count("*").alias("sends"))
    theirs = own.groupBy(*CELL, F.col("bought").alias("day")).agg(F.count("*").alias("n"))
    cells = sends.unionByName(theirs, allowMissingColumns=True).groupBy(*CELL, "day").agg(F.sum("sends").alias("sends"), F.sum("n").alias("n"))
    cells = cells.withColumn("theirs", F.coalesce(F.sum("n").over(after(*CELL)), F.lit(0))).filter("sends > 0")
    everyone = bought.join(strata, "customer_id").groupBy("stratum", F.col("bought").alias("day")).agg(F.count("*").alias("n"))
    asked = sends.select("stratum", "day").distinct().withColumn("n", F.lit(0).cast("bigint"))
    daily = everyone.unionByName(asked.select("stratum", "day", "n")).groupBy("stratum", "day").agg(F.sum("n").alias("n"))
    daily = daily.select("stratum", "day", F.coalesce(F.sum("n").over(after("stratum")), F.lit(0)).alias("everyone"))
    others = cells.join(daily, ["stratum", "day"]).groupBy(*CELL).agg(F.sum("sends").alias("sends"), F.sum(F.col("sends") * (F.col("everyone") - F.col("theirs"))).alias("others"))

    sizes = strata.groupBy("stratum").agg(F.count("*").alias("size"))
    reached = contacts.groupBy(*CELL).agg(F.count("*").alias("reached"))
    soon = own.filter((F.col("bought") > F.col("day")) & (F.col("bought") <= F.col("day") + days)).groupBy(*CELL).agg(F.count("*").alias("acquired"))
    compared = others.join(reached, CELL).join(sizes, "stratum").join(soon, CELL, "left").withColumn("controls", F.col("size") - F.col("reached")).filter("controls > 0")
    expected = F.col("others") / F.col("controls")
    totals = compared.groupBy("campaign_id").agg(
        F.sum("sends").alias("contacted"),
        F.coalesce(F.sum("acquired"), F.lit(0)).alias("acquired"),
        F.sum(expected).alias("expected"),
        F.sqrt(F.coalesce(F.sum("acquired"), F.lit(0)) + F.sum(F.col("sends") * expected / F.col("controls"))).alias("error"),
    )
    gain = F.col("acquired") - F.col("expected")
    return totals.select("campaign_id", "contacted", "acquired", "expected", gain.alias("uplift"), (gain - 1.96 * F.col("error")).alias("low"), (gain + 1.96 * F.col("error")).alias("high"))
