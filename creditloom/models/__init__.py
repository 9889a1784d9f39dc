"""Classification, principal component analysis and clustering.

Jobs rarely fit a single model: they fit 36 regressions, 100 k-means initialisations or 18 neural networks
on the same rows. The models in such a batch are trained together, sharing each pass over the data.
"""
