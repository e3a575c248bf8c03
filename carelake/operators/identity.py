"""Patient identity: exact fingerprint keys, one-edit fuzzy matches and
connected identity clusters.

None of these emits all pairs inside a group.  A group of records that share
a match key is reduced to its lowest id with an aggregate, and each record is
compared with that one value, so a very large group costs linear work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.ordering import Materialize, dense_numbering


def identity_keys(
    df: DataFrame,
    fingerprint_col: str,
    id_col: str,
    materialize: Materialize,
    key_col: str = "patient_key",
) -> DataFrame:
    """One row per distinct fingerprint: its dense key (1..N in byte order of
    the text), the number of records sharing it and the lowest record id."""
    groups = df.groupBy(fingerprint_col).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(id_col).alias("first_patient_id"),
    )
    keyed = dense_numbering(groups, fingerprint_col, key_col, materialize)
    return keyed.select(fingerprint_col, key_col, "n_records", "first_patient_id")


def flag_duplicates(df: DataFrame, id_col: str, first_id_col: str, out: str = "is_duplicate") -> DataFrame:
    """0 for the record with the lowest id of its fingerprint, else 1."""
    return df.withColumn(out, F.when(F.col(id_col) == F.col(first_id_col), F.lit(0)).otherwise(F.lit(1)))


def _deletions(name: Column) -> Column:
    """Array of (pos, text) for every way to delete one character."""
    idx = F.sequence(F.lit(0), F.length(name) - 1)
    variants = F.transform(
        idx,
        lambda i: F.struct(
            i.alias("pos"),
            F.concat(name.substr(F.lit(1), i), name.substr(i + 2, F.length(name))).alias("variant"),
        ),
    )
    return F.when(F.length(name) > 0, variants).otherwise(
        F.array().cast("array<struct<pos:int,variant:string>>")
    )


def one_edit_candidates(
    df: DataFrame,
    id_col: str,
    block_cols: Sequence[str],
    name_col: str,
) -> DataFrame:
    """Pairs (id, candidate) where candidate is the lowest id of a group of
    records whose names are all within one edit of this record's name.

    Two names are within Levenshtein distance 1 exactly when they are equal,
    when deleting one character from the longer gives the shorter, or when
    deleting the same position from both gives the same text.  Each of these
    is an equality on a derived key, so the candidates come from equi-joins
    against per-key minimum ids; no group is expanded into pairs.  Rows with a
    NULL block column or name take no part.
    """
    blocks = list(block_cols)
    base = df.select(F.col(id_col).alias("_id"), *[F.col(b) for b in blocks], F.col(name_col).alias("_name"))
    for b in blocks:
        base = base.filter(F.col(b).isNotNull())
    base = base.filter(F.col("_name").isNotNull())

    dels = base.select(
        "_id", *blocks, "_name", F.explode(_deletions(F.col("_name"))).alias("_d")
    ).select("_id", *blocks, F.col("_d.pos").alias("_pos"), F.col("_d.variant").alias("_var"))

    exact = base.groupBy(*blocks, "_name").agg(F.min("_id").alias("_cand"))
    by_deletion = dels.groupBy(*blocks, "_var").agg(F.min("_id").alias("_cand"))
    by_position = dels.groupBy(*blocks, "_var", "_pos").agg(F.min("_id").alias("_cand"))

    same = base.join(exact, [*blocks, "_name"]).select("_id", "_cand")
    longer = base.join(by_deletion.withColumnRenamed("_var", "_name"), [*blocks, "_name"]).select("_id", "_cand")
    shorter = dels.join(exact.withColumnRenamed("_name", "_var"), [*blocks, "_var"]).select("_id", "_cand")
    substituted = dels.join(by_position, [*blocks, "_var", "_pos"]).select("_id", "_cand")
    return (
        same.unionByName(longer)
        .unionByName(shorter)
        .unionByName(substituted)
        .withColumnRenamed("_id", id_col)
        .withColumnRenamed("_cand", "candidate_id")
    )


def lowest_lower_match(candidates: DataFrame, id_col: str, out: str = "matched_patient_id") -> DataFrame:
    """Per id, the lowest candidate id that is lower than the id itself."""
    best = candidates.groupBy(id_col).agg(F.min("candidate_id").alias("_best"))
    return best.select(id_col, F.when(F.col("_best") < F.col(id_col), F.col("_best")).alias(out))


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    id_col: str,
    materialize: Materialize,
) -> DataFrame:
    """Label each vertex with the lowest id of its connected component.

    Min-label propagation over an undirected edge list (``src``, ``dst``) with
    pointer jumping: after each round a vertex also takes the label of its
    label, so a chain of n links needs about log2(n) rounds.  Every round is
    materialised to cut lineage, and the loop ends when no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.filter(F.col("src") != F.col("dst")).distinct(), "edges")
    labels = materialize(vertices.select(F.col(id_col).alias("v")).distinct().withColumn("label", F.col("v")), "labels")
    while True:
        proposals = (
            both.join(labels.withColumnRenamed("v", "src"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.min("label").alias("proposed"))
        )
        updated = labels.join(proposals, "v", "left").select(
            "v",
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"),
            (F.col("proposed") < F.col("label")).alias("_changed"),
        )
        updated = materialize(updated, "labels")
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
        above = labels.select(F.col("v").alias("label"), F.col("label").alias("_above"))
        labels = labels.join(above, "label").select("v", F.col("_above").alias("label"))
    return labels.withColumnRenamed("v", id_col).withColumnRenamed("label", "cluster_id")
