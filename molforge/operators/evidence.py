"""Why targets are or aren't modelled, and how far their labels can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molforge.operators import curation as C


def label_conflicts(labelled: DataFrame, quality: DataFrame, parents: DataFrame) -> DataFrame:
    """Per target, how often repeated measurements of a molecule disagree about its activity.

    ``pairs``, ``remeasured`` (two measurements or more), ``conflicting`` (one at or below the threshold of activity
    and another above it) and ``median_inactive``: pairs that count as active because the lowest value is kept,
    although their median is above the threshold. Copies of a measurement and further class paths of a target
    count once. The measurements of a pair are few, so exact medians are no problem for a much-measured target.
    """
    family = parents.select("molregno", "parent_molregno").distinct()
    values = (quality.filter(F.col("standard_value").isNotNull()).select("activity_id", "molregno", "tid", "standard_value").join(family, "molregno")
              .select("activity_id", F.col("parent_molregno").alias("molregno"), "tid", "standard_value").distinct())
    measured = values.groupBy("molregno", "tid").agg(F.count("*").alias("n"), F.min("standard_value").alias("low"), F.max("standard_value").alias("high"),
                                                     F.median("standard_value").alias("middle"))
    pairs = labelled.select("molregno", "tid", "target_public_id", "active", C.threshold_column().alias("limit"))
    return pairs.join(measured, ["molregno", "tid"], "left").groupBy("target_public_id").agg(
        F.count("*").alias("pairs"), F.count_if(F.col("n") >= 2).alias("remeasured"),
        F.count_if((F.col("low") <= F.col("limit")) & (F.col("high") > F.col("limit"))).alias("conflicting"),
        F.count_if((F.col("active") == 1) & (F.col("middle") > F.col("limit"))).alias("median_inactive"))


def explain_targets(targets: DataFrame, classes: DataFrame, activities: DataFrame, labelled: DataFrame,
                    min_active: int = 100, min_inactive: int = 100, min_docs: int = 2) -> DataFrame:
    """What data each target has at every step of curation, and the first ``reason`` why it isn't modelled (null if it is).

    ``activities`` is the table of activities with their targets. Targets with the same public id count together.
    """
    name = F.col("public_id").alias("target_public_id")
    listed = targets.groupBy(name).agg(F.bool_or(F.coalesce(F.col("target_type") == C.SINGLE_PROTEIN, F.lit(False))).alias("single"))
    classed = classes.select("target_public_id").distinct().withColumn("classed", F.lit(True))
    measured = activities.groupBy("target_public_id").agg(F.count_distinct("activity_id").alias("activities"),
                                                          F.count_distinct(F.when(C.quality_predicate(), F.col("activity_id"))).alias("good_activities"))
    found = listed.join(classed, "target_public_id", "left").join(measured, "target_public_id", "left").join(C.target_evidence(labelled), "target_public_id", "left")
    counts = ["activities", "good_activities", "actives", "inactives", "documents"]
    reason = (F.when(~F.col("single"), "not_single_protein").when(F.col("classed").isNull(), "no_class")
              .when(F.col("activities") == 0, "no_activities").when(F.col("good_activities") == 0, "no_good_activities")
              .when(F.col("actives") + F.col("inactives") == 0, "no_pairs").when(F.col("actives") < max(min_active, 1), "few_actives")
              .when(F.col("inactives") < max(min_inactive, 1), "few_inactives").when(F.col("documents") < max(min_docs, 1), "few_documents"))
    return found.fillna(0, counts).select("target_public_id", *counts, reason.alias("reason"))
