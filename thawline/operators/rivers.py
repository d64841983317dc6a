"""Graph operations on the river network, where each gage links to the next gage downstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.operators.graphs import find_connected_components, iterate_until_converged
from thawline.series import EVENT_KEY

LINK_DAYS = 2


def get_downstream_links(sites: DataFrame) -> DataFrame:
    """Return ``site_no`` and ``downstream_site_no`` for gages that link to a different gage."""
    return sites.filter(F.col("downstream_site_no") != F.col("site_no")).select(
        "site_no", "downstream_site_no"
    )


def _pointer_doubling_step(state: DataFrame, doublings: int) -> DataFrame:
    """Run one pointer-doubling iteration, doubling each gage's downstream hop limit.

    On input the limit is ``2 ** doublings``. ``target`` is the gage at that limit or at the end of the river, ``hops``
    the distance to it, ``least`` the minimum gage ID on the path, and ``n_within`` the number of gages that reach this
    one within the limit. ``on_loop`` marks gages targeted at exactly the limit; at convergence, only those on a cycle.
    """
    target_state = state.select(
        F.col("site_no").alias("target"),
        *(F.col(name).alias(f"far_{name}") for name in ("target", "hops", "least")),
    )
    at_hop_limit = state.filter(F.col("hops") == 2**doublings).groupBy(
        F.col("target").alias("site_no")
    )
    incoming_counts = at_hop_limit.agg(F.sum("n_within").alias("n_arriving"))
    is_target = F.col("n_arriving").isNotNull()
    joined = state.join(target_state, "target").join(incoming_counts, "site_no", "left")
    return joined.select(
        "site_no",
        F.col("far_target").alias("target"),
        (F.col("hops") + F.col("far_hops")).alias("hops"),
        F.least("least", "far_least").alias("least"),
        (F.col("n_within") + F.coalesce("n_arriving", F.lit(0))).alias("n_within"),
        is_target.alias("on_loop"),
        ((is_target != F.col("on_loop")) | (F.col("far_least") < F.col("least"))).alias(
            "changed"
        ),
    )


def find_outlets(sites: DataFrame) -> DataFrame:
    """Find each gage's outlet, hop count and number of upstream gages. Paths that lead into a cycle have no outlet.

    Pointer doubling takes O(log n) iterations for a longest path of n links and keeps one row per gage throughout.
    """
    site = F.col("site_no")
    downstream = F.col("below")
    linked = sites.join(
        sites.select(site.alias("below")),
        F.col("downstream_site_no") == downstream,
        "left",
    )
    initial_state = linked.select(
        site,
        F.coalesce(downstream, site).alias("target"),
        (downstream != site).eqNullSafe(True).cast("bigint").alias("hops"),
        site.alias("least"),
        F.lit(1).cast("bigint").alias("n_within"),
        F.lit(True).alias("on_loop"),
    )
    state = iterate_until_converged(initial_state, _pointer_doubling_step, "outlets")

    cycle_nodes = state.filter("on_loop").select(
        site.alias("target"), F.col("least").alias("loop")
    )
    component_sizes = (
        state.join(cycle_nodes, "target")
        .groupBy("loop")
        .agg(F.count("*").alias("n_draining"))
    )
    resolved = state.join(cycle_nodes.join(component_sizes, "loop"), "target", "left")
    has_outlet = F.col("loop").isNull()
    return resolved.select(
        site,
        F.when(has_outlet, F.col("target")).alias("outlet_site_no"),
        F.when(has_outlet, F.col("hops")).cast("int").alias("hops"),
        (~has_outlet).alias("reaches_loop"),
        (
            F.when(F.col("on_loop"), F.col("n_draining")).otherwise(F.col("n_within"))
            - 1
        ).alias("n_upstream"),
    )


def _event_node_id() -> Column:
    """Return a string node ID for an event that sorts by date, then by gage."""
    return F.concat(F.col("event_date").cast("string"), "site_no")


def assign_fronts(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Assign each event to a front, a connected component of the event graph.

    Two events share an edge if they occur within ``LINK_DAYS`` of each other at the same or adjacent gages.
    """
    date = F.col("event_date")
    neighbours = F.array_compact(F.array("site_no", "downstream_site_no"))
    candidates = (
        events.join(get_downstream_links(sites), "site_no", "left")
        .select(
            _event_node_id().alias("a"), date, F.explode(neighbours).alias("site_no")
        )
        .withColumn(
            "event_date",
            F.explode(
                F.sequence(F.date_sub(date, LINK_DAYS), F.date_add(date, LINK_DAYS))
            ),
        )
    )
    edges = candidates.join(events, EVENT_KEY).select("a", _event_node_id().alias("b"))
    with_component = events.withColumn("node", _event_node_id()).join(
        find_connected_components(edges), "node", "left"
    )
    members = with_component.select(
        *EVENT_KEY, F.coalesce("root", "node").alias("front")
    )
    front_stats = members.groupBy("front").agg(
        F.substr("front", F.lit(len("yyyy-MM-dd") + 1)).alias("front_site_no"),
        F.min(date).alias("front_date"),
        F.count("*").alias("n_events"),
        F.count_distinct("site_no").alias("n_sites"),
        F.datediff(F.max(date), F.min(date)).alias("span_days"),
    )
    return members.join(front_stats, "front").drop("front")
