"""Jobs over the wide export that a builder splits into per-form records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators import builder as ops
from panelwise.sources.tables import read_table

WELLBEING_ITEMS = [f"bw_wbeing_{i}" for i in range(1, 8)]
STRESS_ITEMS = ["bw_stress_1", "bw_stress_2"]


def _wide(spark, base_dir):
    return read_table(spark, base_dir, "wide_responses")


def stable_hash(spark: SparkSession, base_dir: str, modulus: int = 97) -> DataFrame:
    """Stable 64-bit hash of (school, uid, wave) of each wide line and its bucket."""
    return ops.line_hashes(_wide(spark, base_dir), modulus)


def instance_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deterministic submission id of each wide line's wellbeing record."""
    return ops.wellbeing_instance_ids(_wide(spark, base_dir))


def hash_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide lines kept by the hash-based attrition rules."""
    return ops.hash_sample(_wide(spark, base_dir))


def index_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """(school, uid, wave) -> the last line carrying that key."""
    return ops.index_rows(_wide(spark, base_dir))


def shift_values(spark: SparkSession, base_dir: str, delta: int = -1) -> DataFrame:
    """The wellbeing scale of each line shifted by ``delta``."""
    return ops.shift_columns(_wide(spark, base_dir), WELLBEING_ITEMS, delta)


def rescale_int(spark: SparkSession, base_dir: str, old_max: int = 3, new_max: int = 4) -> DataFrame:
    """The stress items of each line rescaled from 0..old_max to 0..new_max, half to even."""
    return ops.rescale_columns(_wide(spark, base_dir), STRESS_ITEMS, old_max, new_max)


def topk_per_group(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Per school the first ``k`` pupils in stable hash order."""
    return ops.top_per_school(_wide(spark, base_dir), k)


def split_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each wide line split into wellbeing, mood-screen and demographics records with adjusted scales."""
    return ops.split_lines(_wide(spark, base_dir), WELLBEING_ITEMS, STRESS_ITEMS)
