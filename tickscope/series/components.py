"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Edges are redirected towards the minimum node until every component is a star. The number of
iterations is logarithmic in the component size, so long chains still converge quickly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.series.groups import max_group_rows
from tickscope.sources.scratch import materialize


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the minimum node ID in each node's component, given in-memory edges of 0-based IDs."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no output row of their own.
    """
    endpoint_cols = links.columns
    links = links.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links = materialize(links.where(F.col("node") != F.col("root")))
    while links.count() > max_group_rows(links.sparkSession):
        links = _small_star(_large_star(links))
        if _is_star_forest(links):
            return links
    # The count above guarantees that the remaining edges fit in one task.
    return links.groupBy().applyInPandas(_local_components, links.schema)


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    new_links = links.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root")
    )
    return materialize(new_links.toDF("node", "root").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(links)
    other_neighbours = links.join(min_neighbours, "node").where(
        F.col("root") != F.col("lowest")
    )
    new_links = min_neighbours.union(other_neighbours.select("root", "lowest"))
    return materialize(new_links.toDF("node", "root").distinct())


def _min_neighbours(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(links: DataFrame) -> bool:
    """Check that no node has multiple roots and no root points to another root."""
    nodes_and_roots = links.select("node").union(links.select("root").distinct())
    return nodes_and_roots.groupBy("node").count().where(F.col("count") > 1).isEmpty()


def _local_components(links: pd.DataFrame) -> pd.DataFrame:
    codes, labels = pd.factorize(pd.concat([links["node"], links["root"]]), sort=True)
    roots = find_component_roots(*np.split(codes, 2), len(labels))
    non_roots = np.flatnonzero(roots != np.arange(len(labels)))
    return pd.DataFrame({"node": labels[non_roots], "root": labels[roots[non_roots]]})
