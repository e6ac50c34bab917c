"""Declared schemas of the source tables; tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "activities": _struct(
        ("activity_id", L), ("assay_id", L), ("doc_id", L), ("molregno", L),
        ("standard_relation", S), ("standard_value", D), ("standard_units", S),
        ("standard_type", S), ("data_validity_comment", S), ("potential_duplicate", I),
        ("activity_comment", S)),
    "assays": _struct(
        ("assay_id", L), ("doc_id", L), ("tid", L), ("confidence_score", I),
        ("assay_type", S), ("src_id", I), ("description", S)),
    "target_dictionary": _struct(
        ("tid", L), ("public_id", S), ("target_type", S), ("pref_name", S),
        ("organism", S), ("tax_id", L)),
    "target_components": _struct(("tid", L), ("component_id", L), ("relationship", S)),
    "component_class": _struct(("component_id", L), ("protein_class_id", L)),
    "protein_classification": _struct(
        ("protein_class_id", L), ("parent_id", L), ("pref_name", S), ("short_name", S),
        ("protein_class_desc", S), ("definition", S), ("class_level", I)),
    "molecule_dictionary": _struct(
        ("molregno", L), ("public_id", S), ("pref_name", S), ("max_phase", I),
        ("molecule_type", S)),
    "molecule_hierarchy": _struct(("molregno", L), ("parent_molregno", L), ("active_molregno", L)),
    "compound_structures": _struct(("molregno", L), ("canonical_smiles", S), ("standard_inchi_key", S)),
    "screen_compounds": _struct(
        ("compound_id", L), ("library", S), ("external_ref", S), ("smiles", S),
        ("submitted_at", T.TimestampType())),
    "external_fingerprints": _struct(("compound_id", L), ("fp_size", I), ("radius", I), ("bits", S)),
    "release_files": _struct(
        ("file_id", L), ("release", I), ("kind", S), ("file_name", S), ("body", S)),
}

# The nine tables the curation reads, in link order.
CURATION_TABLES = [
    "activities", "assays", "target_dictionary", "target_components", "component_class",
    "protein_classification", "molecule_dictionary", "molecule_hierarchy", "compound_structures",
]
