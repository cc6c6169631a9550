"""Persist the package graph in one folder, so that inference needs neither the raw export nor the baskets.

The folder contains the tables written by ``loading.load_graph``, the ``graph`` written by
``association_graph.mine_graph``, or both. ``build_stored_graph`` writes both, then combines the two
sets of associations in ``merged``.
"""

from pyspark.sql import DataFrame

from stackmine.operators import graph
from stackmine.operators.baskets import DEFAULT_THRESHOLD, SupportThreshold
from stackmine.operators.graph import PackageGraph
from stackmine.operators.rules import DEFAULT_MIN_CONFIDENCE
from stackmine.plans import loading
from stackmine.plans.association_graph import AssociationGraph, upsert_edges, mine_graph
from stackmine.plans.concurrency import run_concurrently
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize


def read_stored_graph(folder: Folder) -> tuple[PackageGraph, AssociationGraph]:
    """Read the graph in ``folder``. A mined-only graph has no modules, so imports match packages by name only."""
    is_loaded = (folder / "packages").is_published()
    is_mined = (folder / "graph").is_published()
    if not is_loaded and not is_mined:
        raise FileNotFoundError(f"no graph has been stored in {folder.path}")
    if not is_loaded:
        return PackageGraph.empty(folder.spark), AssociationGraph.read(folder / "graph")
    package_graph, associations = loading.read_loaded_graph(folder)
    if (folder / "merged").is_published():
        return package_graph, AssociationGraph.read(folder / "merged")
    association_graph = AssociationGraph(package_graph.packages, associations)
    if is_mined:
        mined_edges = graph.rules_to_edges(
            AssociationGraph.read(folder / "graph").named_edges()
        )
        association_graph = upsert_edges(association_graph, materialize(mined_edges))
    return package_graph, association_graph


def build_stored_graph(
    exported_graph: PackageGraph,
    associations: DataFrame,
    basket_sets: DataFrame,
    output: str,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> None:
    """Load the export, mine ``basket_sets`` and merge the results. Fails if ``output`` was mined with other thresholds."""
    output_dir = Folder(basket_sets.sparkSession, output)
    run_concurrently(
        output_dir.spark,
        lambda: mine_graph(basket_sets, output, threshold, min_confidence),
        lambda: loading.load_graph(exported_graph, associations, output),
    )
    (output_dir / "merged").publish(
        lambda path: read_stored_graph(output_dir)[1].write(path)
    )
