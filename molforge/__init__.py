"""molforge: bioactivity curation, multi-task modelling and compound screening on Spark.

The package turns raw compound-target assay tables into a multi-task training set,
trains and cross-validates a multi-task network across executors, and screens whole
compound libraries against every modelled target. Every step is a DataFrame
transformation, so Catalyst plans and Spark distributes the work.
"""

__version__ = "0.1.0"
