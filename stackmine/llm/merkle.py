"""Commit to a dataset with a Merkle root and verify individual rows against it with inclusion proofs.

Each row is a leaf. The leaves of a group, such as a language, are sorted by id and form a Merkle tree whose
root is the group's *subroot*. The subroots, sorted by group, form a top-level tree with the dataset *root*.

A tree is stored in *tiers*. The lowest tier partitions the leaves into the aligned blocks of ``merkle_blocks``,
each built by one task, and the block roots become the leaves of the next tier. A proof is a leaf's path
within its block, followed by the proof of that block's root. A manifest is a directory of Parquet tables:
``entries`` holds each leaf's position, ``tier=N`` holds the blocks, and ``summary`` holds one metadata row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from stackmine.functions.arrays import flat_map
from stackmine.llm.batches import cogroup_with_header
from stackmine.llm.merkle_blocks import Block, tree_height
from stackmine.operators.joins import rank_rows, skew_join, union_all
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_STEP_TYPE = pa.struct([("before", pa.string()), ("after", pa.string())])
_BLOCKS_SCHEMA = "tree string, block bigint, n_blocks bigint, n_leaves bigint, height bigint, nodes binary, root binary"
_BLOCK_KEYS = ["tree", "block"]
_MAX_BLOCK_LEAVES = 1 << 20


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the hex SHA-256 of ``columns``, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in columns)
    fields = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from ``leaf`` and the sibling hashes in ``proof``, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling hashes, concatenated bottom-up and left to right."""
    return sha2(
        array_join(
            flat_map(proof, lambda step: array(step["before"], step["after"])), ""
        ),
        256,
    )


def _assign_blocks(positions_df: DataFrame, block_size: int) -> DataFrame:
    return positions_df.withColumn("block", expr(f"position div {block_size}"))


def _build_tier(positions_df: DataFrame, arity: int, block_height: int) -> DataFrame:
    """Build one tier of blocks from ``(tree, position, tree_size, digest)`` rows.

    A block can be shorter than ``block_height`` only if it is the only block of its tree.
    """
    block_size = arity**block_height

    def build_block(leaves: pa.Table) -> pa.Table:
        tree, block_id, tree_size = (
            leaves[name][0].as_py() for name in (*_BLOCK_KEYS, "tree_size")
        )
        digests = b"".join(leaves.sort_by("position")["digest"].to_pylist())
        block = Block.build(
            digests, min(tree_height(tree_size, arity), block_height), arity
        )
        location = {
            "tree": tree,
            "block": block_id,
            "n_blocks": -(-tree_size // block_size),
        }
        payload = {"nodes": block.nodes.tobytes(), "root": block.nodes[0].tobytes()}
        return pa.Table.from_pylist(
            [location | {"n_leaves": block.n_leaves, "height": block.height} | payload]
        )

    leaves_df = _assign_blocks(
        positions_df.select("tree", "position", "tree_size", "digest"), block_size
    )
    return leaves_df.groupBy(*_BLOCK_KEYS).applyInArrow(build_block, _BLOCKS_SCHEMA)


def _position_struct(tree: Column, position: Column, tree_size: Column) -> Column:
    return struct(
        tree.alias("tree"), position.alias("position"), tree_size.alias("tree_size")
    )


def write_manifest(
    df: DataFrame,
    path: str,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    id_column: str = "doc_id",
    group_column: str = "lang",
    arity: int = 8,
    block_height: int = 4,
) -> "Manifest":
    """Write a manifest over ``columns`` of ``df`` to ``path``, unless one already exists, and open it.

    On each level with more than one node, every ``arity`` consecutive nodes are hashed into a parent, even
    if the last parent has only one child. A group with a single leaf uses it as its subroot. Null groups
    and null ids sort first, and nulls hash differently from empty strings. Rows with the same id are
    sorted by leaf digest, and each duplicate row gets its own leaf. An empty table has a null root.
    Values of any length are read once and never shuffled.
    """
    if arity < 2 or not 1 < arity**block_height <= _MAX_BLOCK_LEAVES:
        raise ValueError(
            f"arity must be 2 or more, and a block must hold 2 to {_MAX_BLOCK_LEAVES} leaves"
        )
    spark = df.sparkSession
    block_size = arity**block_height
    rank = col("rank_no") - 1

    def write_tables(staging_path: str) -> None:
        def save_table(table_df: DataFrame, name: str) -> DataFrame:
            return (Folder(spark, staging_path) / name).table(lambda: table_df)

        tree = coalesce(concat(lit(":"), col(group_column).cast("string")), lit(""))
        # The row id is a tiebreaker, so even identical rows can be split across tasks.
        leaves = df.select(
            tree,
            col(id_column),
            unhex(leaf_digest(columns)),
            monotonically_increasing_id(),
        )
        ranked = rank_rows(
            materialize(leaves.toDF("tree", "id", "digest", "row")),
            ["tree"],
            ["id", "digest", "row"],
        )
        position = _position_struct(col("tree"), rank, col("group_size")).alias("seat")
        positions_df = save_table(
            ranked.select("id", "digest", position), "entries"
        ).select("seat.*", "digest")

        groups = positions_df.where(col("position") == 0)
        n_groups, n_rows, max_size = (
            groups.agg(count("*"), F.sum("tree_size"), F.max("tree_size"))
            .fillna(0)
            .first()
        )
        # A group that reaches its subroot early is carried through the remaining tiers as a single-node block.
        n_group_tiers = max(1, tree_height(max_size, block_size))
        n_tiers = n_group_tiers + tree_height(n_groups, block_size)
        for tier in range(n_tiers):
            blocks = _build_tier(positions_df, arity, block_height)
            parent = _position_struct(col("tree"), col("block"), col("n_blocks"))
            if tier == n_group_tiers - 1:
                blocks = rank_rows(blocks, [], ["tree"])
                parent = _position_struct(lit(""), rank, col("group_size"))
            blocks = blocks.withColumn("parent", parent).drop(
                "n_blocks", "rank_no", "group_size"
            )
            positions_df = save_table(blocks, f"tier={tier}").select(
                "parent.*", col("root").alias("digest")
            )

        metadata = {
            "n_rows": n_rows,
            "columns": list(columns),
            "id_column": id_column,
            "arity": arity,
        }
        metadata |= {
            "block_height": block_height,
            "n_group_tiers": n_group_tiers,
            "n_tiers": n_tiers,
        }
        root_df = positions_df.agg(_to_hex(first("digest")).alias("root"))
        save_table(
            root_df.withColumns({name: lit(value) for name, value in metadata.items()}),
            "summary",
        )

    Folder(spark, path).publish(write_tables)
    return Manifest.open(spark, path)


def _to_hex(digest: Column) -> Column:
    return lower(F.hex(digest))


@dataclass(frozen=True)
class Manifest:
    """A published Merkle manifest. ``root`` is the digest to sign or distribute."""

    folder: Folder
    root: str | None
    n_rows: int
    columns: Sequence[str]
    id_column: str
    arity: int
    block_height: int
    n_group_tiers: int
    n_tiers: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        return cls(
            Folder(spark, path),
            **spark.read.parquet(f"{path}/summary").first().asDict(),
        )

    def _table(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)

    def entries(self) -> DataFrame:
        """Return ``(id, leaf)`` for every committed row. Anti-join it with a table to find missing rows."""
        return (
            self._table("entries")
            .select("id", _to_hex(col("digest")))
            .toDF(self.id_column, "leaf")
        )

    def _leaves_apart_from(self, other: "Manifest") -> DataFrame:
        """Return ``(id, digest)`` per leaf, skipping blocks that have the same position and root in ``other``."""
        entries = self._table("entries")
        join_keys = [*_BLOCK_KEYS, "height", "root"]
        is_aligned = (self.arity, self.block_height) == (
            other.arity,
            other.block_height,
        )
        # Matching roots imply matching ids only if the id column is part of the leaf digest.
        if is_aligned and self.id_column in self.columns:
            changed = (
                self._table("tier=0")
                .join(other._table("tier=0"), join_keys, "left_anti")
                .select(_BLOCK_KEYS)
            )
            leaves = _assign_blocks(
                entries.select("id", "digest", "seat.*"), self.arity**self.block_height
            )
            entries = leaves.join(materialize(changed), _BLOCK_KEYS, "left_semi")
        return entries.select("id", "digest")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return ``(id, change, n_added, n_removed)`` for each id whose rows differ from the ``previous`` manifest.

        An id is ``added`` if it only gained rows, ``removed`` if it only lost rows, and ``changed``
        otherwise. Duplicate rows are counted individually, and a null id is treated like any other id.
        Neither dataset is read. Blocks with matching roots are pruned before the shuffle, so updates and
        appends only cost the blocks they touch. Any other insert or delete shifts the rest of its group,
        whose leaves are then compared individually.
        """
        if (list(self.columns), self.id_column) != (
            list(previous.columns),
            previous.id_column,
        ):
            raise ValueError("the manifests commit to different columns")
        leaves_by_sign = {
            1: self._leaves_apart_from(previous),
            -1: previous._leaves_apart_from(self),
        }
        signed_df = union_all(
            leaves.withColumn("gain", lit(sign))
            for sign, leaves in leaves_by_sign.items()
        )
        delta = col("gain")
        n_added = col("n_added")
        n_removed = col("n_removed")
        deltas_df = (
            signed_df.groupBy("id", "digest")
            .agg(F.sum(delta).alias("gain"))
            .where(delta != 0)
        )
        counts_df = deltas_df.groupBy("id").agg(
            F.sum(greatest(delta, lit(0))).alias("n_added"),
            F.sum(greatest(-delta, lit(0))).alias("n_removed"),
        )
        change = (
            when(n_removed == 0, "added")
            .when(n_added == 0, "removed")
            .otherwise("changed")
        )
        return counts_df.select(
            col("id").alias(self.id_column), change.alias("change"), n_added, n_removed
        )

    def _proved(self, leaves_df: DataFrame, tier: int) -> DataFrame:
        """Return ``(item, subroot, proof)`` for the ``(tree, position, item)`` rows identifying leaves of ``tier``."""
        blocks = self._table(f"tier={tier}")
        arity = self.arity
        block_size = self.arity**self.block_height
        if tier + 1 < self.n_tiers:
            parent_proofs = self._proved(
                blocks.select("parent.*", struct(*_BLOCK_KEYS).alias("item")), tier + 1
            )
            blocks = blocks.join(
                parent_proofs.select("item.*", "subroot", "proof"), _BLOCK_KEYS
            )
        if tier == self.n_group_tiers - 1:
            blocks = blocks.withColumn("subroot", _to_hex(col("root")))

        def make_prover(block_row: dict) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
            block = Block.load(
                block_row["nodes"], block_row["n_leaves"], block_row["height"], arity
            )
            parent_steps = pa.array(block_row.get("proof", []), _PROOF_STEP_TYPE)
            subroot = pa.scalar(block_row.get("subroot"), pa.string())

            def build_proofs(batch: pa.RecordBatch) -> pa.RecordBatch:
                steps, paths = block.siblings(batch["position"].to_numpy() % block_size)
                paths = np.hstack(
                    [
                        paths,
                        np.tile(
                            len(steps) + np.arange(len(parent_steps)), (len(batch), 1)
                        ),
                    ]
                )
                flat_steps = pa.concat_arrays(
                    [pa.array(steps, _PROOF_STEP_TYPE), parent_steps]
                ).take(paths.ravel())
                proofs = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * paths.shape[1], flat_steps
                )
                columns = [batch["item"], pa.repeat(subroot, len(batch)), proofs]
                return pa.record_batch(columns, names=["item", "subroot", "proof"])

            return build_proofs

        proof_type = from_arrow_type(pa.list_(_PROOF_STEP_TYPE))
        schema = (
            StructType([leaves_df.schema["item"]])
            .add("subroot", "string")
            .add("proof", proof_type)
        )
        return cogroup_with_header(
            blocks,
            _assign_blocks(leaves_df, block_size),
            _BLOCK_KEYS,
            make_prover,
            schema,
        )

    def audit(self, df: DataFrame, trusted_root: str | None = None) -> DataFrame:
        """Verify each distinct row of ``df`` against the manifest.

        Returns ``(id, leaf, subroot, root, proof, folded_root, verified, n_rows)``. ``leaf``, ``subroot``
        and ``proof`` are looked up in the manifest by id. ``folded_root`` is recomputed from the row's
        current values, and the row is ``verified`` if it equals ``root``. Pass ``trusted_root`` if the
        manifest itself may have been tampered with.

        If several leaves share an id, a row matches the first with an equal digest, falling back to the first
        with that id. A null id is treated like any other id. Rows with an unknown id have no proof and are not
        verified. Duplicate rows are reported once, with their count in ``n_rows``. Proofs are never shuffled.
        """
        entries = self._table("entries").select(
            "id", "digest", struct("seat", "digest").alias("entry")
        )
        digests_df = df.select(
            col(self.id_column), unhex(leaf_digest(self.columns))
        ).toDF("id", "digest")
        joined_df = digests_df.groupBy("id", "digest").agg(count("*").alias("n_rows"))
        for name, keys in {"equal": ["id", "digest"], "first": ["id"]}.items():
            joined_df = skew_join(
                joined_df,
                entries.groupBy(*keys).agg(F.min("entry").alias(name)),
                keys,
                "left",
            )
        entry = coalesce("equal", "first")
        item = struct("id", "digest", "n_rows", entry["digest"].alias("leaf"))
        joined_df = materialize(
            joined_df.select(entry["seat"].alias("seat"), item.alias("item"))
        )

        proofs_df = self._proved(
            joined_df.where(isnotnull("seat")).select("seat.*", "item"), 0
        )
        unmatched_df = joined_df.where(isnull("seat")).select("item")
        audit_df = proofs_df.unionByName(
            unmatched_df, allowMissingColumns=True
        ).withColumns(
            {
                "root": lit(trusted_root or self.root).cast("string"),
                "folded_root": root_from_proof(
                    _to_hex(col("item.digest")), col("proof")
                ),
            }
        )
        return audit_df.select(
            col("item.id").alias(self.id_column),
            _to_hex(col("item.leaf")).alias("leaf"),
            "subroot",
            "root",
            "proof",
            "folded_root",
            coalesce(col("folded_root") == col("root"), lit(False)).alias("verified"),
            "item.n_rows",
        )
