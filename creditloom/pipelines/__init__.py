"""``pyspark.ml`` pipeline stages for the library's scalers and classifiers.

Models are shared as fitted pipelines. Each one holds the feature list, the scaling parameters and the
tuned hyperparameter, scores unscaled rows, and can be loaded with the standard ``PipelineModel.load``.
"""
