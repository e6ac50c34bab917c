"""Structure jobs: validation, atoms, bonds, rings, neighbourhoods and fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.operators import fingerprints as FP
from molforge.operators.chemistry import MoleculeGraphs
from molforge.plans.curation_jobs import output_dir
from molforge.sources.tables import Tables


def _graphs(spark: SparkSession, location: str) -> MoleculeGraphs:
    return MoleculeGraphs(Tables(spark, location)["compound_structures"], "molregno", "canonical_smiles")


def structure_validation(spark: SparkSession, location: str) -> DataFrame:
    return _graphs(spark, location).validation


def library_validation_report(spark: SparkSession, location: str) -> DataFrame:
    return FP.library_validation_report(Tables(spark, location)["screen_compounds"])


def molecule_atoms(spark: SparkSession, location: str) -> DataFrame:
    return _graphs(spark, location).atoms


def molecule_bonds(spark: SparkSession, location: str) -> DataFrame:
    return _graphs(spark, location).bonds.select("molregno", "src", "dst", "order")


def ring_atoms(spark: SparkSession, location: str) -> DataFrame:
    return _graphs(spark, location).rings


def atom_neighbourhoods(spark: SparkSession, location: str, radius: int = 2) -> DataFrame:
    return _graphs(spark, location).neighbourhoods(radius)


def circular_fingerprints(spark: SparkSession, location: str, radius: int = 2,
                          fp_size: int = 1024) -> DataFrame:
    """Fingerprints of every valid stored structure and every valid library compound."""
    t = Tables(spark, location)
    stored = MoleculeGraphs(t["compound_structures"], "molregno", "canonical_smiles")
    library = FP.library_graphs(t["screen_compounds"])
    return (stored.fingerprints(radius, fp_size)
            .select(F.lit("compound_structures").alias("source"), F.col("molregno").alias("id"), "on_bits")
            .unionByName(library.fingerprints(radius, fp_size)
                         .select(F.lit("screen_compounds").alias("source"), F.col("compound_id").alias("id"),
                                 "on_bits"))
            .select("source", "id", F.lit(fp_size).alias("fp_size"), F.lit(radius).alias("radius"),
                    "on_bits", F.size("on_bits").cast("int").alias("n_on")))


def fingerprint_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Parsed external fingerprints; malformed rows are written aside with their reason."""
    raw = Tables(spark, location)["external_fingerprints"]
    good, bad = FP.parse_bit_strings(raw)
    bad.write.mode("overwrite").parquet(output_dir(spark, "fingerprint_quarantine"))
    return good
