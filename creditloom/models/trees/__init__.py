"""Gini decision trees and random forests whose size may grow with the data.

MLlib assembles the whole model on the driver, but an unpruned tree is as large as its training
data, so this package stores such models as DataFrames. The top levels of a tree are split using
class histograms aggregated across the cluster, and each remaining subtree is built by a single task
(as in PLANET; Panda, Herbach, Basu and Bayardo, 2009). A pruned tree stays small regardless of
data size and is held on the driver.

The root is node 1, and the children of node n are 2n and 2n + 1.
"""

from creditloom.models.trees.forest import Forest
from creditloom.models.trees.pruned import PrunedTree
from creditloom.models.trees.unpruned import decision_tree, random_forest

__all__ = ["Forest", "PrunedTree", "decision_tree", "random_forest"]
