"""Identity clusters: browser ids that belong to one person.

Two browsers are linked when they share a login id, or when their events carry orders of
the same customer. Links are never materialised as browser pairs: each browser points to
"hubs" (its login ids and customers), and components of that bipartite graph are the
clusters.

A browser with more than ``max_partners`` distinct linked browsers is a shared device
(an in-store tablet) and is left unlinked. The partner count is exact without listing all
pairs: ``sum(hub size - 1)`` over a browser's hubs bounds it from above, so most browsers
are settled by that bound; a hub larger than ``max_partners + 1`` excludes all its
members; for the rest, the bound is corrected by the co-members that sit in several of the
browser's hubs, the only ones the bound counts twice.

Components are found by min-label propagation: each round, a hub takes the smallest label
of its browsers and a browser the smallest label of its hubs. Every round's labels are
saved as a table under ``work_dir``, which cuts the lineage of the iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.functions.params import param_int
from tabletrail.sources.files import join_path

MAX_PARTNERS = 1000
# A safety stop; a graph needing more rounds than this raises instead of returning labels
# that have not converged.
MAX_ROUNDS = 500


def visitor_hubs(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (v, hub) edges: login ids and customers of each browser."""
    v = F.col("user_pseudo_id")
    logins = (events.filter(v.isNotNull() & F.col("user_id").isNotNull())
              .select(v.alias("v"), F.concat(F.lit("login:"), F.col("user_id")).alias("hub")))
    carried = (events.select(v.alias("v"), param_int("myCurrentOrderId").alias("order_id"))
               .filter(F.col("v").isNotNull() & F.col("order_id").isNotNull()).distinct())
    owners = (orders.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("order_id", "customer_id").distinct())
    customers = carried.join(owners, "order_id").select(
        "v", F.concat(F.lit("customer:"), F.col("customer_id").cast("string")).alias("hub"))
    return logins.unionByName(customers).distinct()


def shared_devices(edges: DataFrame, max_partners: int = MAX_PARTNERS) -> DataFrame:
    """Browsers with more than ``max_partners`` distinct linked browsers."""
    sizes = edges.groupBy("hub").agg(F.count(F.lit(1)).alias("n"))
    sized = edges.join(sizes, "hub")
    per = sized.groupBy("v").agg(F.sum(F.col("n") - 1).alias("bound"), F.max("n").alias("largest"),
                                 F.count(F.lit(1)).alias("hubs"))
    certain = per.filter(F.col("largest") > max_partners + 1).select("v")
    open_ = per.filter((F.col("bound") > max_partners) & (F.col("largest") <= max_partners + 1))
    # Browsers in two or more hubs are the only ones the bound can count more than once.
    multi = per.filter(F.col("hubs") >= 2).select(F.col("v").alias("w"))
    cand_edges = sized.join(open_.select("v"), "v", "left_semi").select("v", "hub")
    multi_edges = edges.join(multi, edges["v"] == multi["w"], "left_semi").select(F.col("v").alias("w"), "hub")
    overlaps = (cand_edges.join(multi_edges, "hub").filter(F.col("w") != F.col("v"))
                .groupBy("v", "w").agg(F.count(F.lit(1)).alias("m"))
                .groupBy("v").agg(F.sum(F.col("m") - 1).alias("overcount")))
    exact = (open_.join(overlaps, "v", "left")
             .select("v", (F.col("bound") - F.coalesce("overcount", F.lit(0))).alias("partners"))
             .filter(F.col("partners") > max_partners).select("v"))
    return certain.unionByName(exact)


def link_visitor_identities(events: DataFrame, orders: DataFrame, work_dir: str,
                            max_partners: int = MAX_PARTNERS) -> DataFrame:
    """One row per browser id: the smallest browser id of its cluster and the cluster size."""
    spark = events.sparkSession
    visitors = events.select(F.col("user_pseudo_id").alias("v")).filter(F.col("v").isNotNull()).distinct()
    edges_path = join_path(work_dir, "edges")
    all_edges = visitor_hubs(events, orders)
    all_edges.join(shared_devices(all_edges, max_partners), "v", "left_anti").write.mode("errorifexists").parquet(edges_path)
    edges = spark.read.parquet(edges_path)

    labels_path = join_path(work_dir, "labels-0")
    visitors.select("v", F.col("v").alias("label")).write.mode("errorifexists").parquet(labels_path)
    labels = spark.read.parquet(labels_path)
    for rnd in range(1, MAX_ROUNDS + 1):
        hub_label = edges.join(labels, "v").groupBy("hub").agg(F.min("label").alias("hl"))
        offered = edges.join(hub_label, "hub").groupBy("v").agg(F.min("hl").alias("nl"))
        new = labels.join(offered, "v", "left").select(
            "v", F.least("label", F.coalesce("nl", "label")).alias("label"), (F.col("nl") < F.col("label")).alias("moved"))
        path = join_path(work_dir, f"labels-{rnd}")
        new.write.mode("errorifexists").parquet(path)
        saved = spark.read.parquet(path)
        labels = saved.select("v", "label")
        if saved.filter(F.col("moved")).limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"identity labels did not converge in {MAX_ROUNDS} rounds")
    sizes = labels.groupBy(F.col("label").alias("identity")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, labels["label"] == sizes["identity"])
            .select(F.col("v").alias("user_pseudo_id"), "identity", "cluster_size"))
