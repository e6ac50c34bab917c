"""Curation: join measurements to targets, classes and parent structures, filter by quality,
keep the best measurement per molecule and target, label activity, pick eligible targets.

All steps are declarative DataFrame plans. Filters on one table are pushed to its scan by
Catalyst; joins are left to adaptive execution, which broadcasts a side only once its
measured size is under the broadcast threshold and otherwise shuffles both sides,
splitting the partitions of skewed keys (one assay, its document and its target can hold
a tenth of all activities).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Measurement quality rules: unit, accepted activity types, accepted relations, minimum
# assay confidence and the target type kept.
QUALITY_UNITS = "nM"
QUALITY_TYPES = ["EC50", "IC50", "Ki", "Kd", "XC50", "AC50", "Potency"]
QUALITY_RELATIONS = ["=", "<"]
MIN_CONFIDENCE = 8
SINGLE_PROTEIN = "SINGLE PROTEIN"

# Protein family path fragments (levels joined by two spaces) used to restrict a dataset.
FAMILY_PATHS = {
    "kinase": "enzyme  kinase  protein kinase",
    "gpcr": "membrane receptor  7tm",
}

# Potency thresholds in nM by protein class path fragment, first match wins; the last
# value is the default for every other class.
ACTIVITY_THRESHOLDS = [
    ("enzyme  kinase  protein kinase", 30.0),
    ("transcription factor  nuclear receptor", 100.0),
    ("membrane receptor  7tm", 100.0),
    ("ion channel", 10000.0),
]
DEFAULT_THRESHOLD = 1000.0

ACTIVITY_COLUMNS = [
    "activity_id", "molregno", "doc_id", "standard_value", "standard_units", "standard_type",
    "standard_relation", "data_validity_comment", "potential_duplicate",
]
MEASUREMENT_COLUMNS = [
    "doc_id", "standard_value", "molregno", "canonical_smiles", "tid", "target_public_id",
    "protein_class_desc",
]


def activity_targets(activities: DataFrame, assays: DataFrame, targets: DataFrame) -> DataFrame:
    """Attach each activity row to its assay and the assay's target (inner joins)."""
    acts = activities.select("assay_id", *ACTIVITY_COLUMNS)
    asy = assays.select("assay_id", "tid", "confidence_score")
    tgt = targets.select("tid", F.col("public_id").alias("target_public_id"), "target_type")
    return (acts.join(asy, "assay_id").join(tgt, "tid")
                .select(*ACTIVITY_COLUMNS, "confidence_score", "tid", "target_public_id", "target_type"))


def quality_predicate() -> Column:
    """The seven measurement tests; a null in a tested column fails, a null value passes."""
    return ((F.col("standard_units") == QUALITY_UNITS)
            & F.col("standard_type").isin(QUALITY_TYPES)
            & F.col("data_validity_comment").isNull()
            & F.col("standard_relation").isin(QUALITY_RELATIONS)
            & (F.col("potential_duplicate") == 0)
            & (F.col("confidence_score") >= MIN_CONFIDENCE)
            & (F.col("target_type") == SINGLE_PROTEIN))


def quality_filter(df: DataFrame) -> DataFrame:
    """Keep rows passing every quality test. Catalyst pushes each test to its own scan."""
    return df.filter(quality_predicate())


def target_classes(targets: DataFrame, components: DataFrame, component_class: DataFrame,
                   classification: DataFrame) -> DataFrame:
    """Each target's class paths through its components; one row per (tid, component, class)."""
    tgt = targets.select("tid", F.col("public_id").alias("target_public_id"), "target_type")
    return (tgt.join(components.select("tid", "component_id"), "tid")
               .join(component_class.select("component_id", "protein_class_id"), "component_id")
               .join(classification.select("protein_class_id", "protein_class_desc"), "protein_class_id")
               .select("tid", "target_public_id", "target_type", "component_id",
                       "protein_class_id", "protein_class_desc"))


def parent_structures(molecules: DataFrame, hierarchy: DataFrame, structures: DataFrame) -> DataFrame:
    """Map every registered molecule to its parent and the parent's SMILES."""
    return (molecules.select("molregno")
            .join(hierarchy.select("molregno", "parent_molregno"), "molregno")
            .join(structures.select(F.col("molregno").alias("parent_molregno"), "canonical_smiles"),
                  "parent_molregno")
            .select("molregno", "parent_molregno", "canonical_smiles"))


def joined_measurements(quality: DataFrame, classes: DataFrame, parents: DataFrame) -> DataFrame:
    """Quality-filtered activities with the parent's id and SMILES and the class path.

    A target with several class chains repeats its rows; the best-measurement step then
    keeps one row per molecule and target.
    """
    q = quality.select("molregno", "doc_id", "standard_value", "tid", "target_public_id")
    c = classes.select("tid", "protein_class_desc")
    p = parents.select("molregno", "parent_molregno", "canonical_smiles")
    return (q.join(c, "tid").join(p, "molregno")
             .select("doc_id", "standard_value", F.col("parent_molregno").alias("molregno"),
                     "canonical_smiles", "tid", "target_public_id", "protein_class_desc"))


def measurements_from_tables(tables, family: str | None = None) -> DataFrame:
    """Measurement rows straight from the nine source tables, optionally one family only."""
    acts = activity_targets(tables["activities"], tables["assays"], tables["target_dictionary"])
    classes = target_classes(tables["target_dictionary"], tables["target_components"],
                             tables["component_class"], tables["protein_classification"])
    parents = parent_structures(tables["molecule_dictionary"], tables["molecule_hierarchy"],
                                tables["compound_structures"])
    rows = joined_measurements(quality_filter(acts), classes, parents)
    if family is not None:
        rows = family_filter(rows, family)
    return rows


def family_predicate(family: str) -> Column:
    """Path contains the family fragment, ignoring the case of ASCII letters only."""
    fragment = FAMILY_PATHS[family]
    return ascii_lower(F.col("protein_class_desc")).contains(fragment)


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; every other character, non-ASCII letters included, is kept."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def family_filter(df: DataFrame, family: str | None) -> DataFrame:
    """Restrict measurement rows to one protein family (``kinase`` or ``gpcr``)."""
    if family is None:
        return df
    return df.filter(family_predicate(family))


def family_measurements(df: DataFrame, families=("kinase", "gpcr")) -> DataFrame:
    """Rows of every family, tagged; a row may appear under several families."""
    tagged = F.filter(F.array(*[F.when(family_predicate(f), F.lit(f)) for f in families]),
                      lambda x: x.isNotNull())
    return (df.withColumn("family", F.explode(tagged))
              .select("family", *MEASUREMENT_COLUMNS))


def best_measurement(df: DataFrame, by=("molregno", "tid")) -> DataFrame:
    """Keep the whole row with the lowest value per molecule and target.

    Null values rank after every number; ties go to the lowest document, then the
    smallest class path in code-point order, nulls last. Spark turns the
    ``row_number() == 1`` filter into a partial top-1 before the shuffle, so repeated
    measurements of a pair are reduced map-side.
    """
    w = Window.partitionBy(*by).orderBy(F.col("standard_value").asc_nulls_last(),
                                        F.col("doc_id").asc_nulls_last(),
                                        F.col("protein_class_desc").asc_nulls_last())
    cols = [c for c in df.columns]
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1).select(*cols))


def threshold_column(class_col: str = "protein_class_desc", rules=None,
                     default: float = DEFAULT_THRESHOLD) -> Column:
    """Potency threshold in nM of a class path: first case-sensitive substring match."""
    rules = ACTIVITY_THRESHOLDS if rules is None else rules
    expr = None
    for fragment, value in rules:
        cond = F.col(class_col).contains(fragment)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def label_activity(df: DataFrame, rules=None, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``active``: 1 when the value is at or below its class threshold; null is inactive."""
    thr = threshold_column("protein_class_desc", rules, default)
    active = F.when(F.col("standard_value").isNotNull() & (F.col("standard_value") <= thr), 1).otherwise(0)
    return df.withColumn("active", active.cast("int"))


def target_activity_thresholds(classes: DataFrame) -> DataFrame:
    """Threshold per single-protein target and class path, with the target's path count."""
    single = (classes.filter(F.col("target_type") == SINGLE_PROTEIN)
                     .select("tid", "target_public_id", "protein_class_desc").distinct())
    n_paths = F.count(F.lit(1)).over(Window.partitionBy("tid")).cast("int")
    return single.select("tid", "target_public_id", "protein_class_desc",
                         threshold_column().alias("threshold_nm"), n_paths.alias("n_paths"))


def _floor1(n: int) -> int:
    return max(int(n), 1)


def target_evidence(labelled: DataFrame) -> DataFrame:
    """Actives, inactives and distinct documents per target, in one grouped pass.

    Aggregation is partial (map-side) and then final, so a hot target costs one row per
    map task in the shuffle. Distinct documents are exact.
    """
    return labelled.groupBy("target_public_id").agg(
        F.count_if(F.col("active") == 1).alias("actives"),
        F.count_if(F.col("active") == 0).alias("inactives"),
        F.count_distinct("doc_id").alias("documents"),
    )


def targets_with_actives(labelled: DataFrame, n: int = 100) -> DataFrame:
    return (labelled.groupBy("target_public_id")
            .agg(F.count_if(F.col("active") == 1).alias("actives"))
            .filter(F.col("actives") >= _floor1(n)))


def targets_with_inactives(labelled: DataFrame, n: int = 100) -> DataFrame:
    return (labelled.groupBy("target_public_id")
            .agg(F.count_if(F.col("active") == 0).alias("inactives"))
            .filter(F.col("inactives") >= _floor1(n)))


def targets_with_documents(labelled: DataFrame, n: int = 2) -> DataFrame:
    return (labelled.groupBy("target_public_id")
            .agg(F.count_distinct("doc_id").alias("documents"))
            .filter(F.col("documents") >= _floor1(n)))


def eligible_targets(labelled: DataFrame, min_active: int = 100, min_inactive: int = 100,
                     min_docs: int = 2) -> DataFrame:
    """Targets passing all three minimums (a minimum below 1 acts as 1)."""
    return target_evidence(labelled).filter(
        (F.col("actives") >= _floor1(min_active))
        & (F.col("inactives") >= _floor1(min_inactive))
        & (F.col("documents") >= _floor1(min_docs)))


def keep_targets(labelled: DataFrame, eligible: DataFrame) -> DataFrame:
    """Rows of eligible targets only (semi join on the target id)."""
    return (labelled.join(eligible.select("target_public_id"), "target_public_id", "left_semi")
                    .select(*labelled.columns))


def labelled_pairs(tables, family: str | None = None) -> DataFrame:
    """Best measurement per parent molecule and target, labelled active or inactive."""
    return label_activity(best_measurement(measurements_from_tables(tables, family)))
