"""Path reconstruction from next hops for large graphs, so that search rounds do not have to carry full paths.

Path segments are concatenated pairwise according to the bits of their hop counts, as in a parallel prefix scan
(Sklansky, "Conditional-Sum Addition Logic", 1960).
The number of joins is logarithmic in the longest path, and each join shuffles about half of the segments.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from homeward.operators.blocks import BlockSearch
from homeward.runtime.lineage import discard, frees_tables, store
from homeward.runtime.skew import skew_join

# Rounding error can hide a small improvement from upstream nodes, whose paths then still follow the superseded one.
# A superseded label is therefore retained if it is worse by at most this fraction of the maximum edge weight.
CLOSE_CALL = 2.0**-20


@frees_tables
def spliced_routes(blocks: BlockSearch, target: int) -> DataFrame | None:
    """Return ``(node, dist, path)`` as a path-tracking search would, or None if rounding could exceed the tolerance."""
    tolerance = CLOSE_CALL * (blocks.edges.agg(F.max("weight")).first()[0] or 0.0)
    raw_steps = blocks.route_steps(target, tolerance)
    steps = store(raw_steps)
    discard(raw_steps)
    max_hops, max_dist = steps.agg(F.max("hops"), F.max("dist")).first()
    if max_hops * max_dist * sys.float_info.epsilon > tolerance:
        return None
    # ``next_hop`` is the node that follows the segment stored in ``path``.
    segments = steps.withColumn("path", array("node"))
    for span in (2**bit for bit in range(max_hops.bit_length())):
        prefixes = segments.filter(f"hops & {span} <> 0").withColumn(
            "hops_left", expr(f"hops - hops % {span} - 1")
        )
        suffixes = segments.filter(f"hops % {2 * span} = {span - 1}").selectExpr(
            "node AS next_hop",
            "hops AS hops_left",
            "next_hop AS beyond",
            "path AS rest",
        )
        concatenated = skew_join(
            prefixes, suffixes, ["next_hop", "hops_left"]
        ).selectExpr(
            "node", "dist", "hops", "beyond AS next_hop", "path || rest AS path"
        )
        segments = segments.filter(f"hops & {span} = 0").unionByName(
            store(concatenated)
        )
    return segments.filter("dist IS NOT NULL").select("node", "dist", "path")
