"""Streaming add-on domain load: each new normalised domain name joins the hub once.

Qualifying rows are those of the repaired add-on load; the catalogue and the
hub are static sides of stream-static joins. ``dropDuplicates`` keeps the
names already emitted as keyed state in the checkpoint, so a name arriving
again in a later batch, or after a restart, is not emitted twice. Each batch's
new names get ids that the hub has set aside for them, are written to
``{out}/batch={id}`` and published as part of hub_domain. A batch that is replayed
after it was published changes nothing; one that was not is written anew.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions import norm_key
from tributary.operators import assign_keys
from tributary.plans.params import DEFAULT, FeedParams
from tributary.sources.hub import Hub


def new_domain_names(products: DataFrame, gl_ref: DataFrame, hub_domain: DataFrame,
                     params: FeedParams = DEFAULT) -> DataFrame:
    """Normalised names of qualifying rows that the hub does not hold (works on a stream)."""
    up = products.where(F.col("status_rec") == F.lit("A"))
    g = (gl_ref.where((F.col("status_rec") == F.lit("A")) & (F.col("product_family_desc") == params.domain_family))
         .select("export_group_id", "acct_code").distinct())
    hub = hub_domain.select(norm_key("fqdn").alias("__k")).where(F.col("__k").isNotNull()).distinct()
    names = (up.join(g, on=["export_group_id", "acct_code"], how="left_semi")
             .select(norm_key("virtkey").alias("fqdn")).where(F.col("fqdn").isNotNull()))
    return names.join(hub, F.col("fqdn") == F.col("__k"), "left_anti")


def new_domain_rows(spark: SparkSession, out: str) -> DataFrame:
    """All names the stream has emitted, with their ids."""
    try:
        return spark.read.parquet(out).select("domain_id", "fqdn")
    except AnalysisException:
        return spark.createDataFrame([], "domain_id bigint, fqdn string")


def start_new_domains(products: DataFrame, gl_ref: DataFrame, hub: Hub, out: str, checkpoint: str,
                      params: FeedParams = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``products`` (a streaming DataFrame of user_product rows)."""
    names = new_domain_names(products, gl_ref, hub.read("hub_domain"), params).dropDuplicates(["fqdn"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/batch={batch_id}"
        if not hub.holds("hub_domain", folder):
            rows = assign_keys(batch.select("fqdn"), "domain_id", lambda n: hub.reserve_ids("hub_domain", n))
            rows.write.mode("overwrite").parquet(folder)
            hub.append("hub_domain", folder)

    writer = names.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
